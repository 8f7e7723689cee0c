"""Byte-level BPE encoding and decoding, with merges vectorized across words in NumPy.

The symbols of all previously unseen words in a block are stored in one flat array. Each iteration
merges the lowest-rank pair in every word, then looks up only the newly created pairs by binary
search over the sorted merge keys. Words are removed from the array once no more merges apply.

Token ids match the ``tokenizers`` library without inserted tokens, truncation or padding. A special
token's string in a text is encoded as that token. Null or empty text yields no ids. No shuffle is
required.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm import blocks
from tallyhouse.llm.blocks import TextBlock
from tallyhouse.llm.columns import with_fields
from tallyhouse.llm.pieces import (
    PieceEncoder,
    byte_alphabet,
    is_plain_byte_level,
    read_tokenizer,
)
from tallyhouse.llm.workers import apply_text_udf, ship_library


class Vocabulary:
    """The tokens and merge rules of a tokenizer file, stored as arrays."""

    def __init__(self, path: str | None = None):
        tokenizer = json.loads(read_tokenizer(path))
        if not is_plain_byte_level(tokenizer):
            raise ValueError(
                "Only byte-level BPE without further options is supported."
            )
        ids = tokenizer["model"]["vocab"]
        alphabet = byte_alphabet()
        self.specials = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        regular_tokens = {
            token: i for token, i in ids.items() if token not in self.specials
        }
        id_to_bytes = {
            i: bytes(map(alphabet.get, token)) for token, i in regular_tokens.items()
        }
        id_to_bytes |= {i: token.encode() for token, i in self.specials.items()}
        self._size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self._size + 1)]
        )
        self._byte_ids = np.array(
            [ids[c] for c in sorted(alphabet, key=alphabet.get)], np.int32
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        ]
        ranks = {
            ids[a] * self._size + ids[b]: rank for rank, (a, b) in enumerate(merges)
        }
        self._never = ranks[self._size**2] = len(merges)
        self._keys = np.array(sorted(ranks), np.int64)
        self._ranks = np.array([ranks[key] for key in sorted(ranks)], np.int32)
        self._merged = np.array([ids[a + b] for a, b in merges], np.int32)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word. Words must be non-empty."""
        block = TextBlock.of(words)
        symbols = self._byte_ids[block.data]
        is_active = np.ones(len(symbols), bool)
        special_indices = blocks.positions_in(
            words, pa.array(self.specials, pa.string())
        )
        for index, (token, token_id) in enumerate(self.specials.items()):
            starts = block.bounds[:-1][special_indices == index]
            symbols[starts] = token_id
            is_active[starts[:, None] + np.arange(1, len(token.encode()))] = False
        positions = np.flatnonzero(is_active)
        tokens = np.full(len(symbols), -1, np.int32)
        self._merge(
            symbols[positions],
            positions,
            np.diff(positions.searchsorted(block.bounds)),
            tokens,
        )
        token_starts = np.flatnonzero(tokens >= 0)
        return blocks.to_list_array(
            token_starts.searchsorted(block.bounds), tokens[token_starts]
        )

    def _merge(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        tokens: np.ndarray,
    ) -> None:
        """Apply BPE merges per word, writing each final token to ``tokens`` at its byte offset."""
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        while len(lengths):
            offsets = blocks.lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = self._never
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks < self._never
            finished = np.flatnonzero(~is_active)
            tokens[positions[finished]] = symbols[finished]

            pairs = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & is_active)
            )
            symbols[pairs] = self._merged[ranks[pairs]]
            is_active[pairs + 1] = False
            lengths = (lengths - np.diff(pairs.searchsorted(offsets)))[
                min_ranks < self._never
            ]
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            positions = positions[active]
            ranks = ranks[active]

            merged = active.searchsorted(pairs)
            changed = np.concatenate([merged - 1, merged])
            ranks[changed] = self._rank_of(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._size + right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], self._never)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lookup_ids = np.where((ids >= 0) & (ids < self._size), ids, self._size)
        block = TextBlock.of(self._spellings.take(lookup_ids))
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        raw = blocks.strings(
            block.bounds[blocks.lengths_to_offsets(lengths)], block.data
        )
        texts = (
            text.decode(errors="replace") for text in raw.view(pa.binary()).to_pylist()
        )
        return pa.array(texts, pa.string())


def _drop_overlapping_pairs(pairs: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, such as those in ``aaaaa``."""
    is_run_start = np.diff(pairs, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, pairs, 0))
    return pairs[(pairs - run_start) % 2 == 0]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each text, adding the ``n_tokens`` and ``token_ids`` columns."""
    encoder = PieceEncoder(vocabulary.encode_words, vocabulary.specials)

    def encode_batch(texts: pa.Array) -> Sequence[pa.Array]:
        ids = encoder(texts)
        return ids.value_lengths(), ids

    schema = "n_tokens bigint, token_ids array<int>"
    return with_fields(docs, apply_text_udf(docs.sparkSession, encode_batch, schema))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column; null ids decode to an empty string."""
    ship_library(df.sparkSession)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return df.withColumn("decoded", decode_batch("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, for checking that tokenization of a corpus is lossless.

    Adds ``n_tokens``, ``packed_ids`` (the ids as little-endian 32-bit integers) and ``decoded``.
    """
    encoder = PieceEncoder(vocabulary.encode_words, vocabulary.specials)

    def round_trip_batch(texts: pa.Array) -> Sequence[pa.Array]:
        ids = encoder(texts)
        packed = blocks.strings(
            4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        )
        return ids.value_lengths(), packed.view(pa.binary()), vocabulary.decode(ids)

    schema = "n_tokens bigint, packed_ids binary, decoded string"
    return with_fields(
        docs, apply_text_udf(docs.sparkSession, round_trip_batch, schema)
    )
