"""Test near-duplicate clustering against exact pairwise similarity."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.near_duplicates import (
    DeduplicationSettings,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tallyhouse.llm.probminhash import Shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_strings,
    random_words,
    with_conflicting_columns,
)
from tests.support import table


def shingle_weights(text, size=5, weight=lambda count: 1 + math.log(count)):
    tokens = re.findall(r"[^\x00-\x20]+", (text or "").lower())
    words = [
        w
        for t in tokens
        for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t) or [t]
    ]
    shingles = (
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )
    return {shingle: weight(count) for shingle, count in Counter(shingles).items()}


def probability_jaccard(x, y):
    pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(a / x_weight, b / y_weight) for (a, b), n in pairs.items())
        for (x_weight, y_weight), count in pairs.items()
        if x_weight and y_weight
    )


def brute_force_clusters(texts):
    weights, cluster_ids = list(map(shingle_weights, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        is_exact_duplicate = (texts[i] or "") == (texts[j] or "")
        if (
            is_exact_duplicate
            or probability_jaccard(weights[i], weights[j]) >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def make_near_duplicates(seed, count, n_words=120):
    """Generate texts by replacing a few words of an earlier variant, so edits accumulate."""
    rng = random.Random(seed)
    variants = [random_words(seed, n_words)]
    while len(variants) < count:
        edited = list(rng.choice(variants))
        for position in rng.sample(range(n_words), rng.randint(1, 3)):
            edited[position] = f"edit{len(variants)}"
        variants.append(edited)
    return [" ".join(variant) for variant in variants]


@pytest.mark.parametrize("seed", range(5))
def test_similarity_is_exact_and_signatures_estimate_it(seed):
    rng = random.Random(seed)
    words = random_words(seed, 40) + ["x" * n for n in range(7, 20)]
    texts = [" ".join(rng.choices(words, range(len(words)), k=n)) for n in (60, 300)]
    exact_similarity = probability_jaccard(
        *(shingle_weights(text, 1, float) for text in texts)
    )
    shingles = Shingles.of(pa.array(texts), 1, "count")
    candidates = np.array([1])
    assert len(shingles.similar_to(0, candidates, exact_similarity)) == 1
    assert len(shingles.similar_to(0, candidates, exact_similarity + 1e-6)) == 0
    signature_a, signature_b = shingles.signatures(4096)
    assert np.mean(signature_a == signature_b) == pytest.approx(
        exact_similarity, abs=0.03
    )


def test_shingle_weights_match_reference():
    texts = random_strings(["a", "B", "|", ".", " ", " ", "\n", "É"], 2000, 12)
    shingles = Shingles.of(pa.array(texts), 2, "count")
    for text, weights in zip(texts, np.split(shingles.weights, shingles.bounds[1:-1])):
        counts = sorted(shingle_weights(text, 2, float).values())
        assert sorted(weights * sum(counts)) == pytest.approx(counts), repr(text)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "one",
        "",
        *make_near_duplicates(1, 200),
        " ".join(random_words(2, 30_000)),
    ]
    batch_signatures = DeduplicationSettings().shingles(pa.array(texts)).signatures(160)
    for i in 0, 1, 2, 50, -1:
        assert (
            DeduplicationSettings().shingles(pa.array([texts[i]])).signatures(160)
            == batch_signatures[i]
        ).all()


@pytest.mark.parametrize("tile_texts", [1024, 4])
def test_clusters_match_brute_force(spark, tile_texts):
    shared_prefix = " ".join(random_words(3, 100))
    borderline_words = random_words(4, 24)
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicates(1, 70),
        *make_near_duplicates(2, 5) * 8,
        *(f"{shared_prefix} {' '.join(random_words(10 + n, n))}" for n in range(5, 35)),
        *(
            " ".join(borderline_words),
            " ".join(borderline_words[:20]),
            " ".join(borderline_words[5:]),
            "Twice, TWICE!",
        ),
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts)
    assert 30 < len(set(expected.values())) < 90
    clusters_df = find_duplicate_clusters(
        make_documents(spark, texts), DeduplicationSettings(tile_texts=tile_texts)
    )
    assert {
        doc_id: row.class_id for doc_id, row in collect_by_id(clusters_df).items()
    } == expected


def test_large_cluster_is_verified_in_bounded_tiles(large_scale, monkeypatch):
    tile_sizes = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles_df, settings):
        tile_sizes.extend(
            row["count"] for row in tiles_df.groupBy("tile").count().collect()
        )
        return original_verify(tiles_df, settings)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    texts = [" ".join([*random_words(1, 200), str(n)]) for n in range(1500)]
    clusters_df = find_duplicate_clusters(
        make_documents(large_scale, texts), DeduplicationSettings(tile_texts=50)
    )
    assert {row.class_id for row in clusters_df.collect()} == {0}
    assert max(tile_sizes) < 100
    assert sum(tile_sizes) < 4 * len(texts)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    words = random_words(1, 100_000)
    short_text = " ".join(random_words(2, 30))
    rows = [
        (7, " ".join(words)),
        (5, " ".join(words[50:])),
        (None, " ".join(words[99:])),
    ]
    rows += [
        (5, short_text),
        (5, short_text),
        (9, short_text),
        (None, "alone"),
        (2, None),
        (3, ""),
    ]
    docs_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows), "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [
        (row.doc_id, row.text, row.fingerprint, row["_rank"])
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter((*rows[i], "mine", "mine") for i in (1, 3, 6, 7))


def test_empty_input_produces_no_clusters(spark):
    assert find_duplicate_clusters(make_documents(spark, [])).collect() == []
