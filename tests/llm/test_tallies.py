"""Test label model fitting on vote tables and the size limit on the collected training sample."""

import numpy as np
import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.label_model import pair_counts
from tallyhouse.llm.tallies import fit_vote_model, unpack_votes
from tests.support import table

VOTES_SCHEMA = "votes bigint, toxic double, weight double"


def test_pair_counts_match_hand_computed_values():
    votes = unpack_votes(np.array([0b01, 0b11]), 2)
    counts = pair_counts(
        votes, np.array([10, 4]), np.array([0, np.nan]), lambda rows: 0.75
    )
    assert counts[:, 0, 1].tolist() == [[[0, 0], [10, 1]], [[0, 0], [0, 3]]]
    assert counts[:, 1, 0].tolist() == [[[0, 10], [0, 1]], [[0, 0], [0, 3]]]


@pytest.mark.parametrize("labelled", [0, 300])
def test_distributed_fit_matches_driver_fit(spark, labelled):
    rng = np.random.default_rng(0)
    vote_classes = np.ones(10, int)
    is_toxic = rng.random(2000) < 0.3
    votes = rng.random((2000, 10)) < np.where(is_toxic, 0.8, 0.02)[:, None]
    rows = [
        (int(mask), *((float(label), 2.0) if n < labelled else (None, None)))
        for n, (mask, label) in enumerate(zip(votes @ (1 << np.arange(10)), is_toxic))
    ]
    votes_df = table(spark, VOTES_SCHEMA, rows)
    driver_model, distributed_model = (
        fit_vote_model(votes_df, vote_classes, limit) for limit in (2000, 0)
    )
    assert distributed_model.balance[1] == pytest.approx(0.3, abs=0.05)
    for driver_param, distributed_param in zip(driver_model, distributed_model):
        np.testing.assert_allclose(driver_param, distributed_param, atol=1e-9)


def test_labelled_sample_keeps_one_text_per_doc_id(spark):
    rows = [(1, f"text {n}", n) for n in range(500)] + [(2, "other", 500)]
    texts_df = table(spark, "doc_id bigint, text string, key bigint", rows).repartition(
        3
    )
    labels_df = table(spark, "doc_id bigint, toxic int", [(1, 1), (1, 0), (2, 0)])
    sample_df = toxicity._sample_labelled_texts(texts_df, labels_df, 10)
    assert sorted(sample_df.select("text", "toxic").collect()) == [
        ("other", 0),
        ("text 0", 0.5),
    ]
