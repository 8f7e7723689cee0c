"""Scoring toxicity by weak supervision: cheap voters label the corpus, and a classifier learns.

1. Labelled documents, if there are any, yield further lexicons: terms that are nearly always toxic.
   This carries the method over to languages that no given voter speaks.
2. All voters vote on every document. A generative model, anchored by the labels, estimates their
   accuracies and correlations, and from them how likely each document is toxic.
3. A logistic regression on terms and votes is fitted to these probabilities. It also learns terms
   that no voter knows, and it alone scores documents.

Only texts are evidence. The corpus is read but never shuffled: what moves is the bounded samples of
steps 1 and 3, and per document 16 bytes of id and hash and 16 bytes of votes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, desc, lit, sqrt, xxhash64

from tallyhouse.llm import blocks
from tallyhouse.llm.columns import sanitize_text, with_fields
from tallyhouse.llm.label_model import LabelModel
from tallyhouse.llm.sampling import balanced_sample
from tallyhouse.llm.tallies import fit_vote_model, unpack_votes
from tallyhouse.llm.voters import (
    ENGLISH_LABELING_FUNCTIONS,
    STEM_LENGTHS,
    LabelingFunction,
    apply_labeling_functions,
    find_term_occurrences,
)
from tallyhouse.llm.workers import BLOCK_BYTES, apply_text_udf, ship_library
from tallyhouse.operators.ordering import top_n_per_group
from tallyhouse.sources.scratch import materialize

# Votes are the bits of one number.
_MAX_VOTERS = 63

_STEPS = 400

# Errors are whole numbers of this many parts, so that sums do not depend on their order.
_ERROR_SCALE = 2**32


class TrainingSettings(NamedTuple):
    """How the model is fitted.

    At most ``labelled_rows`` labels are used, half of them toxic, and the classifier is fitted on
    these and at most ``voted_rows`` more documents, half of them with a vote for toxic. All their
    telling terms are considered. A term enters one of the ``lexicons`` learned voters if it
    explains ``support`` toxic documents and is at least ``precision`` toxic. ``l1`` and ``l2``
    penalise the classifier's weights.

    Two settings bound memory and do not change the model. Lexicons are learned from ``terms`` terms
    at a time. If the sample has more than ``collected`` pairs of a text and a feature, they stay on
    the executors, and each step of the fit is a job.
    """

    labelled_rows: int = 8000
    voted_rows: int = 8000
    terms: int = 2000
    lexicons: int = 8
    support: int = 3
    precision: float = 0.85
    l1: float = 0.2
    l2: float = 0.2
    collected: int = 16_000_000


class ToxicityModel(NamedTuple):
    """The classifier has a weight for each voter and then for each term, and a ``bias``."""

    voters: Sequence[LabelingFunction]
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[LabelingFunction] = ENGLISH_LABELING_FUNCTIONS,
    training: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Fit a model on a corpus and, if given, on ``labels`` of ``doc_id`` and ``toxic`` (0 or 1).

    Null labels and those of unknown documents are left out. Copies of a text count once, with the
    mean of their labels. Of different texts that share an id, the one with the lowest hash gets
    its label. The same rows give the same model.
    """
    ship_library(docs.sparkSession)
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "key", xxhash64("text")
    )
    labelled = materialize(
        _sample_labelled_texts(texts, labels, training.labelled_rows)
    )
    voters = [*voters, *_learn_lexicons(labelled, training)]
    if not 0 < len(voters) <= _MAX_VOTERS:
        raise ValueError(
            f"It takes 1 to {_MAX_VOTERS} voters, the learned ones included."
        )

    ballots = materialize(_with_votes(texts, voters).select("key", "votes").distinct())
    ballots = ballots.join(broadcast(labelled.drop("text")), "key", "left")
    label_model = fit_vote_model(
        ballots, np.array([int(voter.toxic) for voter in voters])
    )
    voted = _sample_weakly_labelled_texts(
        ballots.where("toxic IS NULL"), voters, label_model, training.voted_rows
    )
    voted = texts.drop("doc_id").join(broadcast(voted), "key").dropDuplicates(["key"])

    sample = labelled.unionByName(materialize(voted))
    terms = _rank_toxic_terms(sample, training)
    featured = _with_features(sample, voters, terms)
    weights, bias = _fit_classifier(featured, len(voters) + len(terms), training)
    used = np.flatnonzero(weights[len(voters) :])
    weights = np.concatenate([weights[: len(voters)], weights[len(voters) + used]])
    return ToxicityModel(voters, label_model, [terms[i] for i in used], weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, and the voters and terms that raised it as ``evidence``.

    A term counts once, so a long text does not dilute an insult. A null or empty text gets the
    score of any text without evidence.
    """
    names = pa.array([*(voter.name for voter in model.voters), *model.terms])

    def score(texts: pa.Array) -> Sequence:
        text, feature = apply_labeling_functions(texts, model.voters, model.terms)
        margins = np.bincount(text, model.weights[feature], len(texts)) + model.bias
        raised = model.weights[feature] > 0
        bounds = text[raised].searchsorted(np.arange(len(texts) + 1))
        return _sigmoid(margins), blocks.to_list_array(
            bounds, names.take(feature[raised])
        )

    fields = "score double, evidence array<string>"
    return with_fields(docs, apply_text_udf(docs.sparkSession, score, fields))


class _Examples(NamedTuple):
    """A sample's targets and weights, and pairs of one of its rows and a feature that it has."""

    toxic: np.ndarray
    weight: np.ndarray
    row: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(cls, featured: pa.Table) -> _Examples:
        rows = featured.sort_by("key")
        features = rows["features"].combine_chunks()
        columns = (
            rows["toxic"],
            rows["weight"],
            features.value_parent_indices(),
            features.flatten(),
        )
        return cls(*map(np.asarray, columns))

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """The slope of the log loss. The last weight is the bias, which every row has."""
        margins = (
            np.bincount(self.row, weights[self.feature], len(self.toxic)) + weights[-1]
        )
        errors = (
            np.round((_sigmoid(margins) - self.toxic) * _ERROR_SCALE) / _ERROR_SCALE
        )
        slopes = np.bincount(self.feature, errors[self.row], len(weights) - 1)
        return np.append(slopes, errors.sum())


def _with_features(
    sample: DataFrame, voters: Sequence[LabelingFunction], terms: Sequence[str]
) -> DataFrame:
    """The sample, stored, with the numbers of each text's voters and terms in place of the text."""

    def find(texts: pa.Array) -> Sequence[pa.Array]:
        text, feature = apply_labeling_functions(texts, voters, terms)
        return [
            blocks.to_list_array(text.searchsorted(np.arange(len(texts) + 1)), feature)
        ]

    found = with_fields(
        sample, apply_text_udf(sample.sparkSession, find, "features array<int>")
    )
    return materialize(found.drop("text"))


def _collect_training_examples(featured: DataFrame, start: int, stop: int) -> _Examples:
    """All rows, with only the features from ``start`` to before ``stop``."""
    wanted = F.filter("features", lambda feature: (feature >= start) & (feature < stop))
    return _Examples.of(featured.withColumn("features", wanted).toArrow())


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame | None, size: int
) -> DataFrame:
    """``key``, ``text``, ``toxic`` and ``weight`` of at most ``size`` distinct labelled texts."""
    if labels is None:
        labels = texts.select("doc_id", lit(0).alias("toxic")).limit(0)
    labels = labels.select("doc_id", col("toxic").cast("boolean").cast("int")).dropna()
    keys = texts.groupBy("doc_id").agg(F.min("key").alias("key"))
    by_text = materialize(
        labels.distinct()
        .join(keys, "doc_id")
        .groupBy("key")
        .agg(avg("toxic").alias("toxic"))
    )
    drawn = balanced_sample(
        by_text.withColumn("mostly", col("toxic") >= 0.5), "mostly", size
    )
    sample = texts.join(broadcast(drawn), "key").select(
        "key", "text", "toxic", "weight"
    )
    return sample.dropDuplicates(["key"])


def _sample_weakly_labelled_texts(
    ballots: DataFrame, voters: Sequence[LabelingFunction], model: LabelModel, size: int
) -> DataFrame:
    """``key`` and ``weight`` of at most ``size`` texts, and how likely each is to be ``toxic``."""
    accusing = sum(1 << i for i, voter in enumerate(voters) if voter.toxic)
    accused = (col("votes").bitwiseAND(accusing) != 0).alias("accused")
    drawn = balanced_sample(
        ballots.select("key", "votes", accused), "accused", size
    ).toArrow()
    toxic = model.posterior(unpack_votes(np.asarray(drawn["votes"]), len(voters)))
    judged = pa.table({"key": drawn["key"], "toxic": toxic, "weight": drawn["weight"]})
    return ballots.sparkSession.createDataFrame(judged)


def _rank_toxic_terms(sample: DataFrame, training: TrainingSettings) -> list[str]:
    """All terms that are surely more toxic than the sample as a whole, best first."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            toxic = batch["toxic"].to_numpy()
            for part in blocks.slices_by_size(texts, BLOCK_BYTES):
                text, term, terms = find_term_occurrences(
                    pc.utf8_lower(texts[part]), STEM_LENGTHS
                )
                mass = np.bincount(term, toxic[part][text]).astype(float)
                yield pa.record_batch(
                    {"term": terms, "toxic": mass, "texts": np.bincount(term)}
                )

    totals = F.round(F.sum("toxic"), 6).alias("toxic"), F.sum("texts").alias("texts")
    best = (
        sample.select("text", "toxic")
        .mapInArrow(count_terms, "term string, toxic double, texts bigint")
        .groupBy("term")
        .agg(*totals)
        .withColumn("share", _wilson_lower_bound(col("toxic"), col("texts")))
        .where(col("share") > F.round(sample.agg(avg("toxic")).scalar(), 6))
        .where(col("texts") >= training.support)
        .orderBy(desc("share"), col("term").endswith("*"), "term")
    )
    return best.select("term").toArrow()["term"].to_pylist()


def _wilson_lower_bound(hits: Column, trials: Column) -> Column:
    """The lower end of the Wilson interval of a share, at two standard deviations."""
    return (hits + 2 - 2 * sqrt(hits * (trials - hits) / trials + 1)) / (trials + 4)


def _learn_lexicons(
    labelled: DataFrame, training: TrainingSettings
) -> list[LabelingFunction]:
    chosen = _select_covering_terms(
        labelled, _rank_toxic_terms(labelled, training), training
    )
    lexicons = range(min(training.lexicons, len(chosen)))
    return [
        LabelingFunction(f"learned_{i + 1}", chosen[i :: training.lexicons])
        for i in lexicons
    ]


def _select_covering_terms(
    labelled: DataFrame, terms: Sequence[str], training: TrainingSettings
) -> list[str]:
    """Take terms, best first, that are precise on the documents which those before leave open.

    A toxic document is settled by two words. So one that merely keeps bad company, such as any
    word of a much copied toxic text, is passed over. A word and its stems count as one.
    """
    featured = _with_features(labelled, (), terms)
    hits, chosen = np.zeros(featured.count(), int), {}
    for start in range(0, len(terms), training.terms):
        stop = min(start + training.terms, len(terms))
        toxic, _, row, feature = _collect_training_examples(featured, start, stop)
        order = feature.argsort(kind="stable")
        rows_of = np.split(
            row[order], feature[order].searchsorted(np.arange(start + 1, stop))
        )
        for term, all_rows in zip(terms[start:stop], rows_of, strict=True):
            rows = all_rows
            for other, its_rows in chosen.items():
                if _stem_matches(term, other) or _stem_matches(other, term):
                    rows = np.setdiff1d(rows, its_rows)
            explained = toxic[rows] @ (hits[rows] < 2)
            wrong = (1 - toxic[rows]).sum()
            if explained >= max(
                training.support, training.precision * (explained + wrong)
            ):
                hits[rows] += 1
                chosen[term] = all_rows.copy()
    return list(chosen)


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _with_votes(texts: DataFrame, voters: Sequence[LabelingFunction]) -> DataFrame:
    def vote(block: pa.Array) -> Sequence[np.ndarray]:
        text, voter = apply_labeling_functions(block, voters)
        votes = np.zeros(len(block), np.int64)
        np.add.at(votes, text, 1 << voter)
        return [votes]

    return with_fields(texts, apply_text_udf(texts.sparkSession, vote, "votes bigint"))


def _make_gradient_fn(
    featured: DataFrame, training: TrainingSettings
) -> Callable[[np.ndarray], np.ndarray]:
    """The slope of the whole sample's log loss, as a function of the weights."""
    if (featured.agg(F.sum(F.size("features"))).first()[0] or 0) <= training.collected:
        return _Examples.of(featured.toArrow()).gradient

    def on_executors(weights: np.ndarray) -> np.ndarray:
        def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slopes = (
                _Examples.of(pa.table(batch)).gradient(weights) for batch in batches
            )
            slope = sum(slopes, np.zeros(len(weights)))
            yield pa.record_batch(
                {"feature": np.flatnonzero(slope), "slope": slope[slope != 0]}
            )

        parts = featured.mapInArrow(of_task, "feature bigint, slope double")
        total = parts.groupBy("feature").agg(F.sum("slope").alias("slope")).toArrow()
        return np.bincount(total["feature"], total["slope"], len(weights))

    return on_executors


def _fit_classifier(
    featured: DataFrame, features: int, training: TrainingSettings
) -> tuple[np.ndarray, float]:
    """Penalised logistic regression on soft labels, by resilient propagation (Rprop).

    The sample is fitted as drawn, with its many toxic rows. The bias is then moved to the corpus.
    """
    toxic, weight, *_ = _collect_training_examples(featured, 0, 0)
    gradient = _make_gradient_fn(featured, training)
    weights = np.zeros(features + 1)
    steps = np.full(features + 1, 0.1)
    before = 0
    for _ in range(_STEPS):
        slope = gradient(weights) + training.l2 * weights
        # A weight leaves zero only if that gains more than its penalty, and stops on its way back.
        at_zero = np.clip(-slope, -training.l1, training.l1)
        direction = -np.sign(
            slope + np.where(weights, training.l1 * np.sign(weights), at_zero)
        )
        steps = np.clip(steps * np.where(direction * before > 0, 1.2, 0.6), 1e-4, 1)
        moved = weights + direction * steps
        before = direction
        weights = np.where(moved * weights < 0, 0, moved)

    def log_odds(weight: np.ndarray) -> float:
        return np.log((weight @ toxic + 1) / (weight @ (1 - toxic) + 1))

    return weights[:-1], float(
        weights[-1] + log_odds(weight) - log_odds(np.ones(len(toxic)))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
