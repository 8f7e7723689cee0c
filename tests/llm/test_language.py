"""Test CRF forward-backward against brute force, and language identification on held-out data."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import crf, queries
from tallyhouse.llm.language import identify_languages, train_language_model
from tallyhouse.llm.sampling import balanced_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    stored,
    with_conflicting_columns,
)
from tests.support import assert_rows, table


@pytest.fixture(scope="module")
def model(spark, medium_folder):
    return train_language_model(
        queries.read_table(spark, medium_folder, "documents").where("doc_id >= 200")
    )


@pytest.mark.parametrize("lane", [2, 3, 64])
def test_forward_backward_matches_brute_force_enumeration(monkeypatch, lane):
    monkeypatch.setattr(crf, "_LANE", lane)
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 1, 8, 12])
    scores = rng.normal(size=(3, 12))
    transitions = 3 * rng.normal(size=(3, 3))
    marginals = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(np.unique(bounds)):
        positions = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = np.exp(
            scores[paths, positions].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        np.add.at(marginals, (paths, positions), (weights / weights.sum())[:, None])
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
    posterior = crf.forward_backward(crf.potentials(scores), transitions, bounds)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_moves() == pytest.approx(transition_counts)


def test_segments_mixed_language_text(spark, medium_folder, model):
    held_out_docs = [
        doc for doc in stored(medium_folder, "documents") if doc["doc_id"] < 200
    ]
    segments = [
        (doc["lang"], " ".join(doc["text"].split()[-25:]) + " ")
        for doc in held_out_docs
    ]
    labels = [lang for lang, text in segments for _ in text]
    text = "".join(text for _, text in segments)
    (row,) = identify_languages(make_documents(spark, [text]), model).collect()
    n_correct = sum(labels[start:end].count(lang) for lang, start, end in row.segments)
    assert n_correct > 0.93 * len(text)
    assert row.score == pytest.approx(
        labels.count(row.lang_pred) / len(labels), abs=0.1
    )
    assert (model.transitions.argmax(axis=1) == range(len(model.languages))).all()


def test_handles_edge_case_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "123 \u0301",
        "x" * 300_000,
        "der und die das " * 100_000,
    ]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "score", "lang")
    predictions = collect_by_id(identify_languages(docs_df, model))
    for doc_id, text in enumerate(texts):
        has_letter = any(map(str.isalpha, text or ""))
        row = predictions[doc_id]
        assert row.lang_pred in (model.languages if has_letter else ["und"])
        assert (0 < row.score <= 1) == has_letter == bool(row.segments)
    assert predictions[len(texts) - 1].lang_pred == "de"
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_usable_training_data(spark):
    train_df = table(
        spark, "lang string, text string", [(None, "words"), ("en", None), ("en", "1")]
    )
    predictions_df = identify_languages(
        make_documents(spark, ["words"]), train_language_model(train_df)
    )
    assert predictions_df.select("lang_pred", "score").collect() == [("und", 0)]


def test_samples_are_bounded_balanced_and_deterministic(spark):
    rows = (
        [("common", n) for n in range(3000)]
        + [("common", 0)] * 3000
        + [("rare", 1), (None, 2)]
    )
    sample_df = balanced_sample(table(spark, "label string, n int", rows), "label", 100)
    assert_rows(sample_df.groupBy("label").count(), [("common", 50), ("rare", 1)])
    assert sum(row.weight for row in sample_df.collect()) == pytest.approx(
        3001, rel=0.2
    )
    shuffled_df = table(spark, "label string, n int", rows[::-1]).repartition(5)
    assert_rows(balanced_sample(shuffled_df, "label", 100), sample_df)


def test_query_is_accurate_on_held_out_documents(spark, medium_folder):
    predictions = collect_by_id(queries.document_languages(spark, medium_folder))
    docs = stored(medium_folder, "documents")
    for doc in docs:
        assert predictions[doc["doc_id"]].held_out == (
            zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2
        )
    is_correct = [
        predictions[d["doc_id"]].lang_pred == d["lang"]
        for d in docs
        if predictions[d["doc_id"]].held_out
    ]
    assert np.mean(is_correct) > 0.97
