"""Word-level language identification, including for texts that switch between languages.

A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) labels the words,
which are runs of letters. A word's features are its affixes, character n-grams and lexicon
membership; learned transition weights use neighbouring words to resolve ambiguous cases.

The model is trained on a bounded sample of labelled documents. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, substring

from tallyhouse.llm import blocks, crf
from tallyhouse.llm.blocks import TextBlock, Words
from tallyhouse.llm.columns import sanitize_text, with_fields
from tallyhouse.llm.sampling import balanced_sample
from tallyhouse.llm.workers import BLOCK_BYTES, apply_text_udf

UNDETERMINED = "und"

_HASH_BITS = 18
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4

# Knuth's multiplier for 32-bit hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)

_PREDICTION_SCHEMA = "lang_pred string, score double, segments array<struct<lang: string, start: int, end: int>>"


class TrainingSettings(NamedTuple):
    """Sampling settings and hyperparameters for training.

    The sample has at most ``passages`` passages of at most ``passage_characters``, balanced across
    languages, each from a random offset in a different document. Labels are per document, so
    mixed-language chains are spliced together: after any word, a chain jumps to a random position
    with probability ``jump_rate``. A language's lexicon is its top ``lexicon_words`` by frequency.
    """

    passages: int = 2000
    passage_characters: int = 1500
    lexicon_words: int = 500
    jump_rate: float = 0.05
    steps: int = 100
    chains_per_step: int = 128
    chain_words: int = 32
    learning_rate: float = 0.2


class LanguageModel(NamedTuple):
    """Per-language feature weights and the transition weights between languages.

    Words in ``lexicon`` share a feature if they appear in the lexicons of the same languages.
    """

    languages: list[str]
    lexicon: pa.Array
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature ids of lowercase words and the offsets delimiting each word's ids."""
        padded_text = f" {' '.join(words.to_pylist())} {' ' * _LONGEST_AFFIX}"
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
        bounds = blocks.lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        num_chars = bounds[-1]
        is_space = code_points == ord(" ")
        # Each word includes its leading space. N-grams that start or end with a space are affixes.
        feature_ids = np.empty((num_chars, _LONGEST_AFFIX + 1), np.uint32)
        is_feature = np.empty(feature_ids.shape, bool)
        hashes = np.zeros(num_chars, np.uint32)
        in_word = np.ones(num_chars, bool)
        for offset in range(_LONGEST_AFFIX + 1):
            hashes = (
                hashes + code_points[offset : offset + num_chars]
            ) * _HASH_MULTIPLIER
            ends_word = is_space[offset : offset + num_chars] & (offset > 0)
            feature_ids[:, offset] = hashes >> (32 - _HASH_BITS)
            is_feature[:, offset] = in_word & (
                is_space[:num_chars] | ends_word | (offset < _LONGEST_NGRAM)
            )
            in_word &= ~ends_word
        # The space unigram is uninformative, so reuse its slot for the lexicon feature.
        feature_ids[bounds[:-1], 0] = self.lexicon_features[
            blocks.positions_in(words, self.lexicon)
        ]
        selected = np.flatnonzero(is_feature)
        return feature_ids.ravel()[selected].astype(np.intp), selected.searchsorted(
            bounds * feature_ids.shape[1]
        )

    def evidence(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the emission potential of each word for each language."""
        scores = [
            np.add.reduceat(weights[features], bounds[:-1]) for weights in self.weights
        ]
        return crf.potentials(np.array(scores))


def train_language_model(
    labelled_docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of a sample of documents.

    Rows with no language or no letters are excluded. Training is deterministic for the same rows.
    """
    text = sanitize_text()
    length = settings.passage_characters
    start = pmod(F.hash(text), greatest(F.length(text) - length, lit(0)) + 1) + 1
    passages = labelled_docs.select(
        col("lang").cast("string"), substring(text, start, length)
    )
    passages = passages.toDF("lang", "text").where(col("text").rlike(r"\p{L}"))
    sample = sorted(balanced_sample(passages, "lang", settings.passages).collect())

    languages = sorted({row.lang for row in sample})
    words = TextBlock.of(
        pa.array([row.text for row in sample], pa.string())
    ).letter_words()
    vocabulary, token_ids = words._replace(
        strings=pc.utf8_lower(words.strings)
    ).encoded()
    passage_labels = np.array([languages.index(row.lang) for row in sample], int)
    labels = passage_labels[blocks.segment_ids(words.bounds)]
    model = _init_model(
        languages, vocabulary, token_ids, labels, settings.lexicon_words
    )
    if len(token_ids):
        _fit(model, vocabulary, token_ids, labels, settings)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the dominant language, and ``score``, its expected fraction of the words.

    ``segments`` lists the runs of words with the same ``lang``, from ``start`` to the exclusive
    ``end`` in code points. Ties are broken alphabetically. If a text has no letters or the model
    has no languages, the prediction is ``und`` with a score of 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    # The memory used by a block's forward-backward messages grows with the number of languages.
    block_bytes = BLOCK_BYTES * 4 // max(len(model.languages), 4)
    predictions = apply_text_udf(
        docs.sparkSession,
        lambda texts: _predict_languages(broadcast_model.value, texts),
        _PREDICTION_SCHEMA,
        block_bytes,
    )
    return with_fields(docs, predictions)


def _predict_languages(model: LanguageModel, texts: pa.Array) -> Sequence:
    block = TextBlock.of(texts)
    words = block.letter_words()
    if not model.languages or not len(words.starts):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)
    vocabulary, token_ids = words.encoded()
    emissions = model.evidence(*model.features(pc.utf8_lower(vocabulary))).take(
        token_ids, axis=1
    )
    marginals = crf.forward_backward(
        emissions, model.transitions, words.bounds
    ).marginals()

    lengths = np.diff(words.bounds)
    totals = np.zeros((len(marginals), len(texts)))
    totals[:, lengths > 0] = np.add.reduceat(
        marginals, words.bounds[:-1][lengths > 0], axis=1
    )
    scores = np.round(totals / np.maximum(lengths, 1), 6)
    language_names = pa.array([*model.languages, UNDETERMINED])
    predicted_labels = np.where(
        lengths > 0, scores.argmax(axis=0), len(model.languages)
    )
    segments = _segments(block, words, marginals.argmax(axis=0), language_names)
    return language_names.take(predicted_labels), scores.max(axis=0), segments


def _segments(
    block: TextBlock, words: Words, labels: np.ndarray, language_names: pa.Array
) -> pa.Array:
    bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.bounds)
    first_words = bounds[:-1]
    last_words = bounds[1:] - 1
    text_indices = words.bounds.searchsorted(first_words, "right") - 1
    char_offsets = block.code_points(
        text_indices, words.starts[first_words], words.ends[last_words]
    )
    fields = [language_names.take(labels[first_words]), *char_offsets]
    segments = pa.StructArray.from_arrays(fields, ["lang", "start", "end"])
    return blocks.to_list_array(bounds.searchsorted(words.bounds), segments)


def _init_model(
    languages: list[str],
    vocabulary: pa.Array,
    token_ids: np.ndarray,
    labels: np.ndarray,
    lexicon_size: int,
) -> LanguageModel:
    """Build a model with lexicons and zero weights. Unlisted words get the last lexicon feature."""
    in_lexicon = np.zeros((len(vocabulary) + 1, len(languages)), bool)
    for label in range(len(languages)):
        counts = np.bincount(token_ids[labels == label], minlength=len(vocabulary))
        most_frequent = np.argsort(-counts, kind="stable")[:lexicon_size]
        # Exclude words seen only once, or the lexicon could appear exhaustive during training.
        in_lexicon[most_frequent, label] = counts[most_frequent] > 1
    entries = np.flatnonzero(in_lexicon.any(axis=1))
    language_sets, features = np.unique(
        in_lexicon[[*entries, -1]], axis=0, return_inverse=True
    )
    weights = np.zeros(
        (len(languages), (1 << _HASH_BITS) + len(language_sets)), np.float32
    )
    transitions = np.zeros((len(languages), len(languages)))
    lexicon = vocabulary.take(entries), features + (1 << _HASH_BITS)
    return LanguageModel(languages, *lexicon, weights, transitions)


def _fit(
    model: LanguageModel,
    vocabulary: pa.Array,
    token_ids: np.ndarray,
    labels: np.ndarray,
    settings: TrainingSettings,
) -> None:
    """Maximise the label likelihood of spliced chains with AdaGrad, updating the model in place."""
    rng = np.random.default_rng(0)
    bounds = np.arange(settings.chains_per_step + 1) * settings.chain_words
    squared_grad_sums = np.ones_like(model.weights), np.ones_like(model.transitions)
    for _ in range(settings.steps):
        positions = _sample_spliced_positions(
            rng, bounds, settings.jump_rate, len(token_ids)
        )
        unique_ids, inverse = np.unique(token_ids[positions], return_inverse=True)
        features, feature_bounds = model.features(vocabulary.take(unique_ids))
        emissions = model.evidence(features, feature_bounds)[:, inverse]
        posterior = crf.forward_backward(emissions, model.transitions, bounds)

        targets = np.eye(len(model.languages))[:, labels[positions]]
        word_indices = blocks.segment_ids(feature_bounds)
        feature_gradients = [
            np.bincount(
                features,
                np.bincount(inverse, errors)[word_indices],
                model.weights.shape[1],
            )
            for errors in targets - posterior.marginals()
        ]
        transition_counts = (targets[:, :-1] * ~posterior.first[1:]) @ targets[:, 1:].T
        gradients = (
            np.array(feature_gradients, np.float32),
            transition_counts - posterior.expected_moves(),
        )
        for weights, gradient, squared_sum in zip(
            (model.weights, model.transitions), gradients, squared_grad_sums
        ):
            squared_sum += gradient**2
            weights += settings.learning_rate * gradient / np.sqrt(squared_sum)


def _sample_spliced_positions(
    rng: np.random.Generator, bounds: np.ndarray, jump_rate: float, num_words: int
) -> np.ndarray:
    """Sample runs of consecutive word positions, with a new run at each jump and chain start."""
    splice_points = np.union1d(
        np.flatnonzero(rng.random(bounds[-1]) < jump_rate), bounds
    )
    return (
        blocks.concat_ranges(
            rng.integers(num_words, size=len(splice_points) - 1), np.diff(splice_points)
        )
        % num_words
    )
