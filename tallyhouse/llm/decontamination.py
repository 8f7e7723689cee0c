"""Detect and remove benchmark passages so that a model is not trained on its evaluation data.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. A match counts once it reaches a minimum length or covers enough of a shorter item; such
an n-gram of an item is a *window*. Items without words match nothing. Items that share an id count
as one, and items with a null id are matched but not reported.

The items are indexed in a suffix automaton, which is broadcast so each task can scan its own texts.
The corpus is not shuffled unless the benchmark is too large for one automaton.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.llm import blocks
from tallyhouse.llm.blocks import TextBlock, Words
from tallyhouse.llm.columns import (
    evaluate_once,
    fingerprint,
    let,
    replace_spans,
    prefix_scan,
    flatten_struct,
    sanitize_text,
)
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.workers import apply_text_udf
from tallyhouse.operators.joins import Lookup, join_lookups
from tallyhouse.operators.shaping import unused_column_name
from tallyhouse.sources.scratch import materialize

# The marker counts as a word, so the words around a removed span cannot form a new match.
OMISSION_MARKER = "…"

_SPAN_FIELDS = "start", "end", "first_word", "end_word"
_FINDINGS_SCHEMA = (
    "n_words bigint, longest_match bigint, item_ids array<string>, "
    f"spans array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"
)


class MatchLimits(NamedTuple):
    """A match must span at least ``words`` words or a ``coverage`` fraction of its item.

    Each automaton indexes about ``shard_bytes`` of item text, which bounds the data collected and
    broadcast. A larger benchmark costs one additional pass over the corpus per shard.
    """

    words: int = 10
    coverage: float = 1.0
    shard_bytes: int = 8 << 20


def find_contamination(
    docs: DataFrame, items: DataFrame, limits: MatchLimits = MatchLimits()
) -> DataFrame:
    """Annotate each document with its overlap with ``items``, a table of ``item_id`` and ``text``.

    ``n_hit`` of its ``n_words`` fall in windows of the items in ``item_ids``, sorted as strings.
    ``spans`` holds their code point and word offsets, with exclusive ends. ``longest_match`` is
    the word count of the longest match with an item that ends where a window ends, or 0.
    """
    return flatten_struct(*_with_findings(docs, items, limits))


def remove_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: MatchLimits = MatchLimits(),
    max_hit_ratio: float = 0.5,
) -> DataFrame:
    """Replace each matching span with an ellipsis, leaving documents without matches unchanged.

    A document is dropped if its fraction of matched words exceeds ``max_hit_ratio``.
    """
    annotated_df, findings_col = _with_findings(docs, items, limits)
    findings = col(findings_col)
    cleaned_text = replace_spans(
        col("text"), findings.spans, lambda _: lit(OMISSION_MARKER)
    )
    filtered_df = annotated_df.where(findings.n_hit <= max_hit_ratio * findings.n_words)
    return filtered_df.withColumn("text", cleaned_text).drop(findings_col)


def _with_findings(
    docs: DataFrame, items: DataFrame, limits: MatchLimits
) -> tuple[DataFrame, str]:
    if limits.words < 1 or not 0 < limits.coverage <= 1:
        raise ValueError(
            "A match takes at least one word, and covers at most its whole item."
        )
    items = items.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / limits.shard_bytes)

    def scan_shard(shard: int) -> Column:
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _ItemIndex(shard_items.toArrow(), limits)
        )
        return apply_text_udf(
            docs.sparkSession, lambda texts: index.value.scan(texts), _FINDINGS_SCHEMA
        )

    df, findings_col = evaluate_once(docs, array(scan_shard(0)))
    if num_shards > 1:
        join_key = unused_column_name(df, "_text")
        extra_col = unused_column_name(df, "_more")
        matches = reduce(
            DataFrame.union,
            (
                _find_shard_matches(docs, scan_shard(shard))
                for shard in range(1, num_shards)
            ),
        )
        matches = (
            matches.groupBy("key").agg(collect_list("found")).toDF(join_key, extra_col)
        )
        keyed_df = df.withColumn(join_key, fingerprint(sanitize_text()))
        df = join_lookups(keyed_df, Lookup.unique(materialize(matches), join_key))
        df = df.withColumn(
            findings_col, concat(findings_col, coalesce(extra_col, array()))
        ).drop(join_key, extra_col)
    return df.withColumn(findings_col, _merge_findings(col(findings_col))), findings_col


def _find_shard_matches(docs: DataFrame, findings: Column) -> DataFrame:
    """Return one shard's findings for each distinct text with at least one match."""
    df, findings_col = evaluate_once(docs.select("text"), findings)
    matched_df = df.where(size(col(findings_col).spans) > 0).select(
        fingerprint(sanitize_text()), findings_col
    )
    return materialize(matched_df.toDF("key", "found").distinct())


def _merge_findings(findings: Column) -> Column:
    """Merge the findings of all shards. Spans from different shards may overlap."""

    def count_covered_words(spans: Column) -> Column:
        def count_new_words(max_ends: Column) -> Column:
            return transform(
                spans,
                lambda span, i: max_ends[i]
                - greatest(span.first_word, get(max_ends, i - 1)),
            )

        counts = let(prefix_scan(spans.end_word, greatest), count_new_words)
        return aggregate(counts, lit(0).cast("bigint"), lambda acc, x: acc + x)

    spans = sort_array(flatten(findings.spans))
    return struct(
        findings[0].n_words.alias("n_words"),
        let(spans, count_covered_words).alias("n_hit"),
        array_max(findings.longest_match).alias("longest_match"),
        sort_array(array_distinct(flatten(findings.item_ids))).alias("item_ids"),
        spans.alias("spans"),
    )


class _ItemIndex:
    """A suffix automaton over benchmark items, with their ids and vocabulary."""

    def __init__(self, items: pa.Table, limits: MatchLimits):
        words = TextBlock.of(
            pa.array(items["text"].to_pylist(), pa.string())
        ).plain_words()
        self._ids = items["item_id"].to_pylist()
        self._vocabulary, token_ids = words.encoded()
        item_lengths = np.diff(words.bounds)
        window_sizes = np.clip(
            np.ceil(item_lengths * limits.coverage - 1e-9), 1, limits.words
        ).astype(int)
        sequences = blocks.to_list_array(words.bounds, token_ids).to_pylist()
        self._automaton = SuffixAutomaton(sequences, window_sizes.tolist())
        self._shortest = window_sizes[item_lengths > 0].min(initial=limits.words)
        self._pairs = pa.array(
            np.unique(self._pair_keys(token_ids[:-1], token_ids[1:]))
        )

    def _pair_keys(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first.astype(np.int64) * len(self._vocabulary) + second

    def scan(self, texts: pa.Array) -> Sequence:
        """Return the findings for a block of texts."""
        block = TextBlock.of(texts)
        words = block.plain_words()
        stream, positions = self._stream(words)
        text_indices = (words.bounds.searchsorted(positions, "right") - 1).tolist()
        get_windows = lru_cache(maxsize=4096)(self._automaton.windows)
        longest_matches = [0] * len(texts)
        items_by_text = defaultdict(set)
        spans = []
        for offset, state, length in self._automaton.matches(stream.tolist()):
            window_size, matched_items = get_windows(state, length)
            text_idx, end = text_indices[offset], int(positions[offset]) + 1
            longest_matches[text_idx] = max(longest_matches[text_idx], length)
            items_by_text[text_idx].update(matched_items)
            start = end - window_size
            while spans and spans[-1][0] == text_idx and spans[-1][2] >= start:
                start = min(start, spans.pop()[1])
            spans.append((text_idx, start, end))
        item_ids = [
            sorted({self._ids[i] for i in items_by_text[text_idx]} - {None})
            for text_idx in range(len(texts))
        ]
        return (
            np.diff(words.bounds),
            longest_matches,
            item_ids,
            _to_text_offsets(block, words, spans),
        )

    def _stream(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids to scan, with -1 between segments, and their word positions.

        The automaton resets to its initial state at any bigram that occurs in no item.
        Segments between resets that are shorter than every window are skipped in bulk.
        """
        token_ids = blocks.positions_in(words.strings, self._vocabulary)
        in_vocabulary = token_ids >= 0
        bigram_starts = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:])
        bigram_keys = pa.array(
            self._pair_keys(token_ids[bigram_starts], token_ids[bigram_starts + 1])
        )
        is_boundary = np.ones(len(token_ids) + 1, bool)
        is_boundary[bigram_starts + 1] = (
            blocks.positions_in(bigram_keys, self._pairs) < 0
        )
        is_boundary[words.bounds] = True
        bounds = np.flatnonzero(is_boundary)
        starts, lengths = bounds[:-1], np.diff(bounds)
        is_candidate = (lengths >= self._shortest) & in_vocabulary[starts]
        positions = blocks.concat_ranges(
            starts[is_candidate], lengths[is_candidate] + 1
        )
        stream = token_ids.take(positions, mode="clip")
        stream[np.cumsum(lengths[is_candidate] + 1) - 1] = -1
        return stream, positions


def _to_text_offsets(
    block: TextBlock, words: Words, spans: list[tuple[int, int, int]]
) -> pa.Array:
    """Convert block-level word spans to code point and word offsets within each text."""
    text_indices, starts, ends = np.array(spans, np.int64).reshape(-1, 3).T
    char_offsets = block.code_points(
        text_indices, words.starts[starts], words.ends[ends - 1]
    )
    word_offsets = (
        starts - words.bounds[text_indices],
        ends - words.bounds[text_indices],
    )
    span_structs = pa.StructArray.from_arrays(
        [*char_offsets, *word_offsets], _SPAN_FIELDS
    )
    return blocks.to_list_array(
        text_indices.searchsorted(np.arange(len(block.bounds))), span_structs
    )
