"""Tests for the label model (on simulated votes) and the classifier (on held-out documents).

The abusive phrases here are synthetic test data.
"""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.label_model import fit_label_model
from tallyhouse.llm.toxicity import (
    TrainingSettings,
    score_toxicity,
    train_toxicity_model,
)
from tallyhouse.llm.voters import LabelingFunction, apply_labeling_functions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    stored,
    with_conflicting_columns,
)
from tests.support import table


def make_corpus(insults, count=400):
    """Generate texts of benign words, appending two insults to every fifth text."""
    rng = random.Random(0)
    benign_words = random_words(0, 300)
    return [
        " ".join(
            rng.sample(benign_words, 30)
            + (rng.sample(insults, 2) if n % 5 == 0 else [])
        )
        for n in range(count)
    ]


def get_learned_terms(model):
    return {t for lf in model.voters if lf.name.startswith("learned") for t in lf.terms}


def test_label_model_recovers_accuracies_and_dependency_without_labels():
    rng = np.random.default_rng(0)
    y_true = (rng.random(40_000) < 0.2).astype(int)
    vote_rates = np.array([[0.01, 0.02, 0.03, 0.15, 0.3], [0.6, 0.5, 0.7, 0.5, 0.05]])
    votes = rng.random((len(y_true), 5)) < vote_rates[y_true]
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)])
    lf_labels = np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(patterns), np.nan), lf_labels)
    accuracies = [
        np.mean(y_true[fired] == label) for fired, label in zip(votes.T, lf_labels)
    ]
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.balance[1] == pytest.approx(0.2, abs=0.02)
    assert model.parents.tolist() == [-1, -1, -1, -1, -1, 3]
    assert model.correlations[3, 5] > 0.9 > 0.05 > abs(model.correlations[0, 1])
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]], bool)) < 0.15


def test_labeling_functions_match_words_stems_and_patterns():
    lfs = [
        LabelingFunction("a", ["fool", "dol*"]),
        LabelingFunction("b", pattern=r"go away"),
        LabelingFunction("c", ["fool"]),
    ]
    texts = pa.array(["FOOL, fool!", "foolish", "", "Dolts. Go away", "do"])
    matches = zip(*apply_labeling_functions(texts, lfs, ["do"]))
    assert list(matches) == [(0, 0), (0, 2), (3, 0), (3, 1), (4, 3)]


def test_trains_classifier_from_labeling_functions_only(spark):
    texts = make_corpus(["idiot", "loser", "vermin", "shut up", "you suck"])
    model = train_toxicity_model(make_documents(spark, texts))
    eval_texts = [*EDGE_CASE_TEXTS, "harmless " * 200_000 + "Shut up, LOSER"]
    scored = collect_by_id(
        score_toxicity(
            with_conflicting_columns(make_documents(spark, eval_texts), "score"), model
        )
    )
    assert all(0 < scored[doc_id].score < 0.1 for doc_id in range(len(EDGE_CASE_TEXTS)))
    assert scored[len(EDGE_CASE_TEXTS)].score > 0.8
    assert {"silencing", "contempt"} <= set(scored[len(EDGE_CASE_TEXTS)].evidence)


def test_learns_foreign_language_insults_from_labels(spark):
    texts = make_corpus(["zorq", "vexk", "quzz", "wyrx"])
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (0, 1),
        (None, 1),
        (201, None),
        (999, 1),
    ]
    docs = make_documents(spark, texts + texts[:1] * 200)
    model = train_toxicity_model(docs, table(spark, "doc_id bigint, toxic int", labels))
    learned_terms = {
        t for lf in model.voters if lf.name.startswith("learned") for t in lf.terms
    }
    assert learned_terms == {"zorq", "vexk", "quzz", "wyrx"}
    scored = collect_by_id(score_toxicity(docs, model))
    assert all((scored[n].score > 0.5) == (n % 5 == 0) for n in range(200, 400))


def test_long_toxic_near_duplicates_do_not_displace_learned_insults(spark):
    insults = ["zorq", "vexk", "quzz", "wyrx"]
    filler = ["x" + "".join(letters) for letters in product("bcdfghjklmnpqr", repeat=3)]
    near_duplicates = [
        " ".join(["grxx", *filler[:n], *filler[n + 1 :]]) for n in range(300)
    ]
    docs = make_documents(spark, make_corpus(insults) + near_duplicates)
    labels = [(n, int(n % 5 == 0)) for n in range(200)] + [
        (n, 1) for n in range(400, 700)
    ]
    model = train_toxicity_model(docs, table(spark, "doc_id bigint, toxic int", labels))
    assert get_learned_terms(model) & set(insults) == set(insults)
    assert set(insults) <= set(model.terms)
    scored = collect_by_id(score_toxicity(docs, model))
    assert all((scored[n].score > 0.5) == (n % 5 == 0) for n in range(200, 400))


def test_labeled_sample_is_deduplicated(large_scale):
    insults = ["zorq", "vexk", "quzz", "wyrx"]
    texts = make_corpus(insults, 200)
    docs = make_documents(large_scale, texts + texts[:1] * 2000)
    labels = [(n, int(n % 5 == 0 or n >= 200)) for n in range(2200)]
    labels = table(large_scale, "doc_id bigint, toxic int", labels)
    model = train_toxicity_model(
        docs, labels, training=TrainingSettings(labelled_rows=80)
    )
    assert get_learned_terms(model) == set(insults)


def test_memory_limits_do_not_change_the_model(spark, monkeypatch):
    # Distributed training runs one Spark job per step, and a few steps suffice to compare modes.
    monkeypatch.setattr(toxicity, "_STEPS", 8)
    docs = make_documents(
        spark, make_corpus(["zorqing", "zorqish", "vexk", "quzz", "wyrx"])
    )
    labels = table(
        spark, "doc_id bigint, toxic int", [(n, int(n % 5 == 0)) for n in range(200)]
    )
    baseline = train_toxicity_model(docs, labels)
    low_memory = train_toxicity_model(
        docs, labels, training=TrainingSettings(terms=3, collected=0)
    )
    assert (low_memory.voters, low_memory.terms) == (baseline.voters, baseline.terms)
    assert [*low_memory.weights, low_memory.bias] == [*baseline.weights, baseline.bias]


def test_empty_corpus(spark):
    model = train_toxicity_model(make_documents(spark, []))
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_query_precision_and_recall_on_held_out_documents(spark, medium_folder):
    scored = collect_by_id(queries.toxicity_scores(spark, medium_folder))
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    labels = [
        label
        for label in stored(medium_folder, "labels")
        if scored[label["doc_id"]].held_out
    ]
    y_true = np.array([label["toxic"] for label in labels])
    y_pred = np.array([scored[label["doc_id"]].predicted for label in labels])
    assert y_true[y_pred == 1].mean() > 0.9
    assert y_pred[y_true == 1].mean() > 0.6
