"""Pre-tokenization: splitting texts into pieces that a byte-level tokenizer encodes independently.

Tokens never cross piece boundaries, and pieces repeat heavily in a corpus. Each task therefore
encodes a distinct piece once and assembles the documents from the cached results.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyhouse.llm import blocks
from tallyhouse.llm.blocks import TextBlock

# Contraction suffixes that form one piece with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# A task clears its cache of encoded pieces once it exceeds this size.
_MEMORY_BYTES = 48 << 20


def read_tokenizer(path: str | None = None) -> str:
    """The JSON of a tokenizer file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return file.read_text(encoding="utf-8")


def is_plain_byte_level(tokenizer: Mapping) -> bool:
    """Return whether a parsed tokenizer config is byte-level BPE with no extra options set."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or tokenizer.get("normalizer"))
        and not any(model.get(option) for option in model_options)
        and not any(
            token[key] for token in tokenizer["added_tokens"] for key in token_options
        )
    )


def byte_alphabet() -> dict[str, int]:
    """Return the mapping from vocabulary characters to byte values.

    Printable Latin-1 characters map to themselves; those from U+0100 on map to the other bytes.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def piece_bounds(block: TextBlock, special_tokens: Iterable[str] = ()) -> np.ndarray:
    """Return the start offset of each piece in a block, followed by the end offset of the last.

    A piece is a special token, a contraction, a run of whitespace, or a run of letters, of numbers
    or of other characters with an optional leading space.
    """
    data, classes = block.data, block.classes()
    classes[classes == blocks.MARK] = blocks.OTHER
    special_spans = _special_spans(block, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 3, bool)
    is_hard_boundary[block.bounds] = is_hard_boundary[special_spans.ravel()] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1 : len(data)] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, attach it to the word.
    is_space = classes == blocks.SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1 : len(data)]
    )
    is_boundary[last_spaces + 1] = data[last_spaces] != ord(" ")
    for _ in range(2):
        last_spaces -= data[last_spaces] & 0xC0 == 0x80
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[: len(data)])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    is_boundary[
        blocks.concat_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_boundary)


def _special_spans(block: TextBlock, special_tokens: Iterable[str]) -> np.ndarray:
    data = block.data.tobytes()
    present = sorted(
        (s for s in map(str.encode, special_tokens) if s in data), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present)))
    text_ranges = pairwise(block.bounds) if present else ()
    spans = [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


class PieceEncoder:
    """Encodes texts as token ids, calling ``encode_pieces`` only for uncached pieces."""

    def __init__(
        self,
        encode_pieces: Callable[[pa.Array], pa.Array],
        special_tokens: Iterable[str],
    ):
        self._encode_pieces = encode_pieces
        self._specials = tuple(special_tokens)
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.Array:
        block = TextBlock.of(texts)
        offsets = piece_bounds(block, self._specials)
        pieces = blocks.strings(offsets, block.data).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return blocks.to_list_array(
            ids.offsets.to_numpy()[offsets.searchsorted(block.bounds)], ids.values
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        # Searching in this direction builds the smaller hash table.
        batch_indices = blocks.positions_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(uncached))
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._ids = pa.concat_arrays([self._ids, self._encode_pieces(uncached)])
        return self._ids.take(cache_indices)
