"""Fitting the label model to the votes on a whole corpus.

Texts are first counted per combination of votes. Few voters leave few combinations, which are then
fitted in one place. Many voters can leave nearly one per text; these stay on the executors, and
each step of the fit is a job. Both ways take in every text and give the same model.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.llm import label_model
from tallyhouse.llm.label_model import Belief, LabelModel
from tallyhouse.llm.workers import ship_library
from tallyhouse.sources.scratch import materialize


def unpack_votes(masks: np.ndarray, voters: int) -> np.ndarray:
    """One row of booleans for each number whose bits are votes."""
    return (masks[:, None] >> np.arange(voters)) & 1 == 1


def fit_vote_model(
    ballots: DataFrame, votes_for: np.ndarray, most_collected: int = 50_000
) -> LabelModel:
    """Fit the model to one row of ``votes`` per text, collecting at most ``most_collected`` rows.

    A labelled text has its label in ``toxic`` and stands for ``weight`` texts; both are null for
    the others. ``votes_for`` is the class that each voter means by firing.
    """
    tally = materialize(
        ballots.groupBy("votes", "toxic").agg(
            F.count("*").alias("texts"), F.round(F.sum("weight"), 6).alias("weight")
        )
    )
    combinations = _reweight_counts(tally)
    if tally.count() > most_collected:
        count = partial(_pair_counts, combinations, len(votes_for))
        return label_model.fit_to_pair_counts(count, votes_for)
    rows = combinations.toArrow().sort_by(
        [("votes", "ascending"), ("toxic", "ascending")]
    )
    return label_model.fit_label_model(*_as_arrays(rows, len(votes_for)), votes_for)


def _reweight_counts(tally: DataFrame) -> DataFrame:
    """However large the corpus, it may not outweigh the labels that tell the classes apart."""
    known = col("toxic").isNotNull()
    texts = col("texts").cast("double")
    totals = F.sum(when(known, texts)), F.sum(texts), F.round(F.sum("weight"), 6)
    labelled, everything, weight = tally.agg(*totals).first()
    if labelled:
        texts = when(known, col("weight") * min(1, labelled / weight)).otherwise(
            texts * min(1, labelled / max(everything - labelled, 1))
        )
    return tally.select("votes", texts.alias("texts"), "toxic")


def _as_arrays(rows: pa.Table | pa.RecordBatch, voters: int) -> tuple[np.ndarray, ...]:
    masks, texts, labels = map(np.asarray, rows.columns)
    return unpack_votes(masks, voters), texts, labels


def _pair_counts(combinations: DataFrame, voters: int, belief: Belief) -> np.ndarray:
    """The label model's counts, summed per task first. What is collected depends only on voters."""
    ship_library(combinations.sparkSession)
    shape = 2, voters, voters, 2, 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(shape)
        for batch in batches:
            pairs += label_model.pair_counts(*_as_arrays(batch, voters), belief)
        yield pa.record_batch({"cell": np.arange(pairs.size), "texts": pairs.ravel()})

    per_task = combinations.mapInArrow(count, "cell bigint, texts double")
    cells = (
        per_task.groupBy("cell")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
        .sort_by("cell")
    )
    return np.asarray(cells["texts"]).reshape(shape)
