"""Heuristic quality rules, with results stored in a ledger so policy changes need no text rescan.

A single pass computes each document's metrics and sets a bit for each failed rule. A policy is a
bitmask over those rules, so evaluating another policy or running an ablation reads only the ledger.

Metrics use only row-level built-in expressions and need no shuffle. Words are split on ASCII
whitespace. A null or empty text has 0 for every metric and fails only ``too_few_words``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    count,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyhouse.llm.columns import evaluate_once, let, sanitize_text, with_fields
from tallyhouse.sources import files

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"

# The failure predicate of each rule, given a document's metrics. A rule's position determines its
# bit in stored ledgers, so new rules must be appended. Several thresholds come from Rae et al.,
# "Scaling Language Models", 2021.
QUALITY_RULES = {
    "too_few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 2 * m.n_repeat_words > m.n_words,
    "repeated_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "short_words": lambda m: m.word_chars < 3 * m.n_words,
    "long_words": lambda m: m.word_chars > 10 * m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "few_letters": lambda m: 2 * m.n_letters < m.word_chars,
    "shouting": lambda m: 2 * m.n_capitals > m.n_letters,
    "bullet_list": lambda m: 10 * m.n_bullet_lines > 9 * m.n_lines,
    "teasers": lambda m: 10 * m.n_ellipsis_lines > 3 * m.n_lines,
    "unfinished_lines": lambda m: 8 * m.n_sentence_lines < m.n_lines,
    "too_many_words": lambda m: m.n_words > 100_000,
}

RULE_BITS = {rule: 1 << position for position, rule in enumerate(QUALITY_RULES)}


class Policy(NamedTuple):
    """The rules that a document must pass. Published versions are immutable."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def keeps(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) == 0


MINIMAL = Policy("minimal-1", ("too_few_words", "repeated_words"))
STANDARD = Policy(
    "standard-1",
    (
        *MINIMAL.rules,
        *("repeated_lines", "short_words", "long_words", "many_symbols"),
        *("few_letters", "shouting", "bullet_list", "teasers"),
    ),
)
PROSE_ONLY = Policy(
    "prose-only-1", (*STANDARD.rules, "unfinished_lines", "too_many_words")
)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add each document's quality metrics and a ``failures`` bitmask of its failed rules."""
    return with_fields(docs, _ledger_entry())


def write_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Write ``doc_id``, metrics and failures to a new directory and return the stored ledger."""
    ledger = add_quality_metrics(docs.select("doc_id", "text")).drop("text")
    files.write_parquet(ledger, path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(files.literally(path))


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the ``failed_rules`` of each document."""
    failures = col("failures")
    failed_rules = (
        when(failures.bitwiseAND(RULE_BITS[rule]) != 0, rule) for rule in policy.rules
    )
    result_columns = {
        "policy": lit(policy.version),
        "kept": policy.keeps(failures),
        "failed_rules": concat_ws(",", *failed_rules),
    }
    return ledger.withColumns(result_columns)


def filter_by_policy(docs: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the documents that pass a policy, unchanged."""
    df, entry_col = evaluate_once(docs, _ledger_entry())
    return df.where(policy.keeps(col(entry_col)["failures"])).drop(entry_col)


def ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """For each rule, count the documents and words kept if only that rule were toggled.

    ``enforced`` is whether the policy includes the rule, and ``n_failed`` counts documents failing it.
    An empty ledger returns no rows.
    """
    variants = (
        struct(
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("enforced"),
            lit(bit).alias("bit"),
            lit(policy.mask ^ bit).alias("mask"),
        )
        for rule, bit in RULE_BITS.items()
    )
    n_failed = F.sum(when(_fails("bit"), col("n_docs")).otherwise(0)).alias("n_failed")
    return (
        _failure_histogram(ledger, variants)
        .groupBy("rule", "enforced")
        .agg(n_failed, *_kept_totals())
    )


def compare_policies(ledger: DataFrame, policies: Iterable[Policy]) -> DataFrame:
    """Count the documents and words that each policy keeps. An empty ledger returns no rows."""
    variants = (
        struct(lit(policy.version).alias("policy"), lit(policy.mask).alias("mask"))
        for policy in policies
    )
    return _failure_histogram(ledger, variants).groupBy("policy").agg(*_kept_totals())


def _failure_histogram(ledger: DataFrame, variants: Iterable[Column]) -> DataFrame:
    """Count documents and words per failure bitmask, repeated for each policy variant."""
    totals = count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    return ledger.groupBy("failures").agg(*totals).select("*", inline(array(*variants)))


def _fails(mask_col: str) -> Column:
    return col("failures").bitwiseAND(col(mask_col)) != 0


def _kept_totals() -> list[Column]:
    return [
        F.sum(when(_fails("mask"), 0).otherwise(col(f"n_{unit}"))).alias(f"kept_{unit}")
        for unit in ("docs", "words")
    ]


def _ledger_entry() -> Column:
    def split_text(text: Column) -> Column:
        words = regexp_extract_all(text, lit(f"{_NOT_SPACE}+"), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
        return struct(words.alias("words"), lines.alias("lines"))

    def build_entry(parts: Column, joined_words: Column) -> Column:
        metrics = _quality_metrics(parts.words, parts.lines, joined_words)
        entry = struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )
        return let(entry, lambda m: m.withField("failures", _failure_bitmask(m)))

    return let(
        let(sanitize_text(), split_text),
        lambda parts: let(
            concat_ws("", parts.words),
            lambda joined_words: build_entry(parts, joined_words),
        ),
    )


def _failure_bitmask(metrics: Column) -> Column:
    bits = (
        when(fails(metrics), RULE_BITS[rule]).otherwise(0)
        for rule, fails in QUALITY_RULES.items()
    )
    return sum(bits, lit(0).cast("bigint"))


def _quality_metrics(
    words: Column, lines: Column, joined_words: Column
) -> dict[str, Column]:
    """Build the metric columns from the words, non-blank lines and whitespace-free text."""

    def count_matching_lines(regex: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(regex)))

    def count_lines_ending_with(regex: str) -> Column:
        # Anchoring at the start lets the regex skip to the end of the line and match backwards.
        return count_matching_lines(rf"(?s)\A(?>.*{_NOT_SPACE})(?<={regex})")

    return {
        "n_words": size(words),
        "word_chars": length(joined_words),
        "n_symbols": regexp_count(joined_words, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_letters": length(joined_words)
        - regexp_count(joined_words, lit(r"[^\p{L}\p{M}]")),
        "n_capitals": regexp_count(joined_words, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_bullet_lines": count_matching_lines(rf"\A{_SPACE}*+[-*•‣◦]{_SPACE}"),
        "n_ellipsis_lines": count_lines_ending_with(r"\.\.\.|…"),
        "n_sentence_lines": count_lines_ending_with("[.!?\"'”»。！？]"),
    }


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is far cheaper than sorting strings, so trigrams are first sorted by hash
    and only those with equal hashes are compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def encode_key(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("bigint"), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(lit(3), start - get(starts, i - 1))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    keys = transform(sequence(lit(0), size(words) - 3), encode_key)
    candidates = _elements_with_duplicate_keys(keys, lambda key: shiftright(key, 32))
    repeated = _elements_with_duplicate_keys(
        transform(candidates, decode_key), lambda entry: entry.window
    )
    return when(
        size(words) > 3, let(sort_array(repeated["start"]), count_covered_words)
    ).otherwise(0)


def _elements_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements with a duplicate ``key``. Sorting elements must also order their keys."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda x, i: (key(x) == key(get(sorted_values, i - 1)))
            | (key(x) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), filter_adjacent_duplicates)
