"""PII detection and redaction, including identifiers that no detector recognizes.

Regex detectors find e-mail addresses, IP addresses, card numbers and phone numbers, used as seeds.
The tokens around each identifier in the corpus form context patterns, such as ``call me _``.
Patterns and identifiers form a bipartite graph that is scored iteratively (Agichtein and Gravano,
"Snowball", 2000): a pattern is scored from the identifiers it matches, and an identifier from its
patterns. High-confidence identifiers are added to the seeds and may promote further patterns.

Only built-in expressions, joins and aggregations are used. The graph counts distinct texts, values
and contexts, so duplicates do not affect scores. A null or empty text has no spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    forall,
    format_string,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    fixed_width_substring,
    fingerprint,
    encode_fixed_width,
    let,
    replace_spans,
    prefix_scan,
    sanitize_text,
)
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.operators.shaping import unused_column_name
from tallyhouse.sources.scratch import materialize


class Detector(NamedTuple):
    """A detector for the leftmost non-overlapping matches of ``regex`` that pass ``valid``.

    Texts that do not contain the substring ``hint`` are skipped.
    """

    regex: str
    hint: str = ""
    valid: Callable[[Column], Column] = lambda value: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip(value: Column) -> Column:
    octet_regex = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"
    return forall(split(value, r"\."), lambda part: part.rlike(octet_regex))


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Span kind for identifiers discovered from their context alone.
DISCOVERED_KIND = "identifier"

# Lookbehinds and possessive quantifiers keep matching linear and stack-safe on any input.
DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    "ip": Detector(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", ".", _is_ip),
    "card": Detector(r"[0-9](?:[\x20-]?[0-9]){11,}+", "", _is_card),
    "phone": Detector(r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone),
}

# A group ends at a word boundary and must not start an e-mail address or a decimal number.
_GROUP_REGEX = r"[A-Za-z0-9]++(?:[/-][A-Za-z0-9]++)*+(?!@|\.[0-9])"
_BRACKETED_REGEX = r"\(\+?[0-9]++\)[\x20-]?"
_SEPARATOR_REGEX = rf"(?<=[0-9])(?:[\x20-]?{_BRACKETED_REGEX}|\x20(?:-\x20)?)"

# Candidate identifiers have at least six characters and are either a single token containing a
# digit or an @, or groups whose digits are joined by single spaces, brackets or dashes. A token
# within such groups is also a candidate, so that an adjacent number does not hide it.
_CANDIDATE_DETECTORS = [
    Detector(regex, valid=lambda value: length(value) >= 6)
    for regex in (
        r"(?<![A-Za-z_.+-])[A-Za-z_.+-]*+[0-9@][A-Za-z0-9_.+:/@-]*(?<=[A-Za-z0-9@])",
        r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][/-]|[0-9]\.)"
        rf"(?:{_BRACKETED_REGEX}|\+?{_GROUP_REGEX}{_SEPARATOR_REGEX})(?=[0-9]){_GROUP_REGEX}(?:{_SEPARATOR_REGEX}(?=[0-9]){_GROUP_REGEX})*+",
    )
]

_KINDS = (*DETECTORS, DISCOVERED_KIND)

# Size of the context window on each side of a mention, in characters.
_CONTEXT_CHARACTERS = 48

# Scores are fixed-point integers with this scale, so that sums do not depend on row order.
_MAX_SCORE = 1_000_000


class BootstrapSettings(NamedTuple):
    """Thresholds and the iteration limit for bootstrapping.

    A pattern is used once it matches ``support`` known identifiers, and an identifier is accepted
    once its score reaches ``confidence``. Scoring stops when no new identifier is found, or after
    ``iterations``, which limits semantic drift from the seeds.
    """

    confidence: float = 0.7
    support: int = 3
    iterations: int = 3


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Add PII ``spans``, each with a ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start, then by detector order. Spans from different detectors may overlap.
    ``seeds`` optionally provides additional known personal identifiers in a ``value`` column.
    """
    df, spans_col = _with_spans(docs, seeds, settings)
    return df.withColumn("spans", col(spans_col)).drop(spans_col)


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace the spans found by :func:`find_personal_data` with tags such as ``[EMAIL]``."""
    df, spans_col = _with_spans(docs, seeds, settings)
    redacted_text = replace_spans(
        col("text"),
        col(spans_col),
        lambda span: format_string("[%s]", upper(span.kind)),
    )
    return df.withColumn("text", redacted_text).drop(spans_col)


def _may_hold_identifier() -> Column:
    return sanitize_text().rlike("[0-9@]")


def _with_spans(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> tuple[DataFrame, str]:
    join_key = unused_column_name(docs, "_text")
    spans_col = unused_column_name(docs)
    candidate_docs = docs.where(_may_hold_identifier()).withColumn(
        join_key, fingerprint(sanitize_text())
    )
    mentions = materialize(
        candidate_docs.select(
            join_key, inline(_find_mentions(sanitize_text()))
        ).distinct()
    )
    known_values = _bootstrap(mentions, seeds, settings)

    def to_span(mention: Column) -> Column:
        kind = lit(list(_KINDS))[mention.detector]
        return struct(
            kind.alias("kind"), mention.start.alias("start"), mention.end.alias("end")
        )

    sorted_mentions = sort_array(collect_list(struct("start", "detector", "end")))
    spans = materialize(
        join_lookups(mentions.drop("patterns"), Lookup.unique(known_values, "value"))
        .where(_is_detected() | col("score").isNotNull())
        .groupBy(join_key)
        .agg(transform(sorted_mentions, to_span).alias(spans_col))
    )
    annotated_docs = join_lookups(candidate_docs, Lookup.unique(spans, join_key)).drop(
        join_key
    )
    skipped_docs = docs.where(~_may_hold_identifier()).withColumn(spans_col, lit(None))
    return (
        annotated_docs.union(skipped_docs).withColumn(
            spans_col, coalesce(spans_col, array())
        ),
        spans_col,
    )


def _is_detected() -> Column:
    return col("detector") < len(DETECTORS)


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame | None, settings: BootstrapSettings
) -> DataFrame:
    """Return each seed or discovered ``value`` with its ``score``."""
    seed_values = mentions.where(_is_detected()).select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value"))
    seed_values = materialize(
        seed_values.distinct().withColumn("score", lit(_MAX_SCORE).cast("bigint"))
    )
    contexts = join_lookups(
        mentions.select("value", "patterns").distinct(),
        Lookup.unique(seed_values, "value"),
    )
    context_hash = xxhash64("patterns").alias("context")
    edges = materialize(
        contexts.select(
            "value", "score", context_hash, explode("patterns").alias("pattern")
        )
    )

    # The seeds' contribution to each pattern is constant, so iterate over non-seed edges only.
    matches = edges.select("pattern", "value", "score").distinct()
    seed_stats = materialize(
        _aggregate_pattern_matches(matches, F.count("*")).where("known < matched")
    )
    edges = edges.where("score IS NULL").drop("score")
    discovered = seed_values.limit(0)
    pattern_stats = seed_stats
    count = 0
    for _ in range(settings.iterations):
        patterns = materialize(_score_patterns(pattern_stats, settings))
        discovered = materialize(_score_values(edges, patterns, settings))
        previous_count, count = count, discovered.count()
        if count == previous_count:
            break
        matches = join_lookups(
            edges.drop("context"), Lookup.unique(discovered, "value")
        )
        pattern_stats = seed_stats.union(
            _aggregate_pattern_matches(matches.dropna().distinct(), lit(0))
        )
    return seed_values.union(discovered)


def _aggregate_pattern_matches(matches: DataFrame, match_count: Column) -> DataFrame:
    totals = F.count("score").alias("known"), F.sum("score").alias("total")
    return matches.groupBy("pattern").agg(match_count.alias("matched"), *totals)


def _score_patterns(pattern_stats: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Score patterns by mean value score, smoothed with one extra zero to penalize rare ones."""
    return (
        pattern_stats.groupBy("pattern")
        .agg(
            F.sum("known").alias("known"),
            expr("sum(total) DIV (sum(matched) + 1) AS score"),
        )
        .where(col("known") >= settings.support)
        .drop("known")
    )


def _score_values(
    edges: DataFrame, patterns: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Score each value by averaging the highest pattern score of each of its contexts.

    This prevents a single high-scoring context from flagging a common term as PII.
    """
    return (
        join_lookups(edges, Lookup.unique(patterns, "pattern"))
        .groupBy("value", "context")
        .agg(F.max("score").alias("best"))
        .groupBy("value")
        .agg(expr("sum(best) DIV count(*) AS score"))
        .where(col("score") >= round(settings.confidence * _MAX_SCORE))
    )


def _find_mentions(text: Column) -> Column:
    """Return the detector matches in a text, plus the candidates that overlap none of them."""

    def find_all_matches(text: Column) -> Column:
        def with_candidates(detected: Column) -> Column:
            candidate_arrays = (
                _find_matches(text, len(DETECTORS), detector)
                for detector in _CANDIDATE_DETECTORS
            )
            return concat(
                detected,
                *(
                    _drop_overlapping_candidates(candidates, detected)
                    for candidates in candidate_arrays
                ),
            )

        detected = (
            _find_matches(text, *entry) for entry in enumerate(DETECTORS.values())
        )
        return let(concat(*detected), with_candidates)

    def with_patterns(mentions: Column, encoded_text: Column) -> Column:
        return transform(
            mentions,
            lambda m: m.withField("patterns", _context_patterns(encoded_text, m)),
        )

    def extract_mentions(text: Column) -> Column:
        return let(
            find_all_matches(text),
            lambda mentions: when(
                size(mentions) > 0,
                let(
                    encode_fixed_width(text),
                    lambda encoded_text: with_patterns(mentions, encoded_text),
                ),
            ),
        )

    return let(text, extract_mentions)


def _drop_overlapping_candidates(candidates: Column, detected: Column) -> Column:
    """Drop candidates that overlap a detector match. Candidates must not overlap each other."""

    def filter_candidates(mentions: Column, max_ends: Column) -> Column:
        def is_disjoint_candidate(mention: Column, i: Column) -> Column:
            previous_end = get(max_ends, i - 1)
            next_start = get(mentions, i + 1).start
            overlaps = (previous_end > mention.start) | (next_start < mention.end)
            return (mention.detector == len(DETECTORS)) & ~coalesce(
                overlaps, lit(False)
            )

        return F.filter(mentions, is_disjoint_candidate)

    return let(
        sort_array(concat(detected, candidates)),
        lambda mentions: let(
            prefix_scan(mentions["end"], greatest),
            lambda max_ends: filter_candidates(mentions, max_ends),
        ),
    )


def _find_matches(text: Column, detector_index: int, detector: Detector) -> Column:
    """Return a detector's valid matches with their offsets.

    Spark does not report match positions, so they are a prefix sum of the gap and match lengths.
    """

    def with_offsets(values: Column) -> Column:
        def to_mention(end: Column, i: Column) -> Column:
            start = (end - length(values[i])).alias("start")
            return struct(
                start,
                lit(detector_index).alias("detector"),
                end.alias("end"),
                values[i].alias("value"),
            )

        offset_deltas = let(
            when(size(values) > 0, split(text, detector.regex)),
            lambda gaps: transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            ),
        )
        return transform(prefix_scan(offset_deltas, operator.add), to_mention)

    values = regexp_extract_all(text, lit(detector.regex), 0)
    values = when(text.contains(detector.hint), values).otherwise(array())
    return F.filter(
        let(values, with_offsets), lambda mention: detector.valid(mention.value)
    )


def _context_patterns(encoded_text: Column, mention: Column) -> Column:
    """Return the one- and two-token patterns around a mention, normalizing case and digits."""

    def tokenize(start: Column, end: Column) -> Column:
        normalized = translate(
            lower(fixed_width_substring(encoded_text, start, end)), "123456789", "0" * 9
        )
        return regexp_extract_all(normalized, lit(r"(?U)\w+|[^\w\s]+"), 0)

    def build_patterns(before: Column, after: Column) -> Column:
        far_left, left = (
            try_element_at(before, lit(position)) for position in (-2, -1)
        )
        right = get(after, 0)
        far_right = get(after, 1)
        patterns = (
            concat(left, lit(" _")),
            concat(far_left, lit(" "), left, lit(" _")),
            concat(left, lit(" _ "), right),
            concat(lit("_ "), right, lit(" "), far_right),
        )
        lexical_patterns = F.filter(
            array(*patterns), lambda pattern: pattern.rlike(r"\p{L}")
        )
        # Emit a null pattern so that an uninformative context still lowers the value's score.
        return when(size(lexical_patterns) > 0, lexical_patterns).otherwise(
            array(lit(None))
        )

    before = tokenize(
        greatest(mention.start - _CONTEXT_CHARACTERS, lit(0)), mention.start
    )
    after = tokenize(mention.end, mention.end + _CONTEXT_CHARACTERS)
    return let(
        before, lambda before: let(after, lambda after: build_patterns(before, after))
    )
