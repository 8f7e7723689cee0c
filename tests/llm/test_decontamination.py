"""Test benchmark decontamination against a brute-force n-gram search."""

import math
import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    MatchLimits,
    find_contamination,
    remove_contamination,
)
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_strings,
    random_words,
    stored,
    with_conflicting_columns,
)
from tests.support import physical_plan, table

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def make_searcher(items, limits=MatchLimits()):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        size = max(1, min(limits.words, math.ceil(limits.coverage * len(words))))
        for i in range(len(words) - size + 1):
            ngram_index[tuple(words[i : i + size])].add(item_id)
    sizes = set(map(len, ngram_index))

    def search(text):
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[i : i + size])):
                    hit_positions.update(range(i, i + size))
                    item_ids |= matched_ids
        return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))

    return search


@pytest.mark.parametrize("seed", range(20))
def test_automaton_tracks_the_longest_match(seed):
    rng = random.Random(seed)
    items = [rng.choices(range(3), k=rng.randint(0, 12)) for _ in range(6)]
    text = rng.choices(range(4), weights=[5, 5, 5, 1], k=200)
    ngrams = {
        tuple(item[i:j])
        for item in items
        for j in range(len(item) + 1)
        for i in range(j)
    }
    expected = {
        end - 1: end - start
        for end in range(1, len(text) + 1)
        for start in reversed(range(end))
        if tuple(text[start:end]) in ngrams
    }
    automaton = SuffixAutomaton(items, [1] * len(items))
    assert {
        position: length for position, _, length in automaton.matches(text)
    } == expected


@pytest.mark.parametrize(
    "limits", [MatchLimits(), MatchLimits(6, 0.7), MatchLimits(shard_bytes=300)]
)
def test_hits_match_brute_force_ngram_search(large_scale, limits):
    fragments = ["a ", "A, ", "b-", "é\n"]
    item_texts = [
        text for text in random_strings(fragments, 30, 16, seed=1) if len(text) > 10
    ]
    items = [
        *enumerate(item_texts),
        (3, "b b b b"),
        (None, "twice"),
        (90, None),
        (91, "?"),
        (92, "½"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings([*fragments * 6, "other "], 400, 60),
        "b " * 50_000,
    ]
    benchmark_df = table(large_scale, ITEMS_SCHEMA, items + items[:3])
    actual = collect_by_id(
        find_contamination(make_documents(large_scale, texts), benchmark_df, limits)
    )
    search = make_searcher(items, limits)
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == search(text), text


def test_removes_contaminated_spans_and_leaves_no_matches(spark):
    item_words = random_words(1, 12)
    clean_text = " ".join(random_words(2, 40))
    leaked_text = " ".join(item_words)
    texts = [
        f"😀 {clean_text} ({leaked_text.upper()}) \ufeffé",
        f"{clean_text} {' '.join(item_words[:6])} {leaked_text} {' '.join(item_words[6:])}",
        f"{clean_text} {' '.join(item_words[:9])}",
        None,
        f"Answer: {leaked_text}",
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "spans", "n_hit")
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, leaked_text)])
    cleaned_df = remove_contamination(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert {doc_id: row.text for doc_id, row in collect_by_id(cleaned_df).items()} == {
        0: f"😀 {clean_text} (…) \ufeffé",
        1: f"{clean_text} {' '.join(item_words[:6])} … {' '.join(item_words[6:])}",
        2: texts[2],
        3: None,
    }
    assert {
        row.n_hit for row in find_contamination(cleaned_df, benchmark_df).collect()
    } == {0}


def test_handles_empty_corpus_and_empty_benchmark(spark):
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "a")])
    empty_df = table(spark, ITEMS_SCHEMA, [])
    assert find_contamination(make_documents(spark, []), benchmark_df).collect() == []
    (row,) = find_contamination(make_documents(spark, ["a b"]), empty_df).collect()
    assert (row.n_words, row.n_hit, row.longest_match, row.item_ids) == (2, 0, 0, [])


def test_query_digests_match_reference(spark, medium_folder):
    search = make_searcher(item.values() for item in stored(medium_folder, "benchmark"))
    result_df = queries.benchmark_overlap(spark, medium_folder)
    assert "Exchange" not in physical_plan(result_df)
    actual = collect_by_id(result_df)
    assert any(row.contaminated for row in actual.values())
    for doc in stored(medium_folder, "documents"):
        n_words, n_hit, item_ids = search(doc["text"])
        digest = sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc["doc_id"]][1:6] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
