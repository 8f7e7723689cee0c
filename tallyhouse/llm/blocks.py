"""Text batches stored as flat arrays, for vectorized processing without per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, NUMBER, SPACE, MARK = range(5)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of several ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from flat values, with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow string array from flat bytes, with one string per segment."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def positions_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is missing."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def _classify_characters(characters: pa.Array) -> np.ndarray:
    class_masks = {
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
        SPACE: pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]"),
        MARK: pc.match_substring_regex(characters, r"\p{M}"),
    }
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in class_masks.values()]
    return np.select(conditions, list(class_masks), OTHER).astype(np.uint8)


_ASCII_CLASSES = _classify_characters(pa.array(map(chr, range(128)))).tobytes() + bytes(
    128
)

# Lowercase A-Z and map non-alphanumeric ASCII to 0, the word separator.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 0 for b in range(256)).lower()


class Words(NamedTuple):
    """A block's words and their byte ranges; ``bounds`` holds the word offsets of each text."""

    strings: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


class TextBlock(NamedTuple):
    """Texts concatenated into one UTF-8 byte array; ``bounds`` holds their byte offsets."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
        )
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets.astype(np.int64) - offsets[0])

    def classes(self) -> np.ndarray:
        """Return the Unicode class of the character that each byte belongs to."""
        classes = translate(self.data, _ASCII_CLASSES)
        non_ascii = np.flatnonzero(self.data > 127)
        code_points = np.frombuffer(
            self.data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        distinct = np.flatnonzero(np.bincount(code_points))
        table = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        table[distinct] = _classify_characters(
            pa.array(map(chr, distinct), pa.string())
        )
        classes[non_ascii] = np.repeat(
            table[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        return classes

    def runs(self, word_mask: np.ndarray) -> Words:
        """Extract maximal runs of the bytes selected by ``word_mask``, split at text boundaries."""
        continues = np.zeros(len(word_mask) + 1, bool)
        continues[1:-1] = word_mask[1:] & word_mask[:-1]
        continues[self.bounds] = False
        starts = np.flatnonzero(word_mask & ~continues[:-1])
        ends = np.flatnonzero(word_mask & ~continues[1:]) + 1
        words = strings(lengths_to_offsets(ends - starts), self.data[word_mask])
        return Words(words, starts, ends, np.searchsorted(starts, self.bounds))

    def plain_words(self, lone_signs: bool = False) -> Words:
        """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z.

        If ``lone_signs`` is set, standalone punctuation between spaces also counts as a word.
        """
        normalized = translate(self.data, _WORD_BYTES)
        if lone_signs:
            punct = self.runs((normalized == 0) & (self.data > ord(" ")))
            left_delimited = np.isin(punct.starts, self.bounds) | (
                normalized[punct.starts - 1] == 0
            )
            right_delimited = np.isin(punct.ends, self.bounds) | (
                normalized.take(punct.ends, mode="clip") == 0
            )
            standalone = concat_ranges(
                punct.starts,
                (punct.ends - punct.starts) * (left_delimited & right_delimited),
            )
            normalized[standalone] = self.data[standalone]
        return TextBlock(normalized, self.bounds).runs(normalized != 0)

    def letter_words(self) -> Words:
        """Tokenize into runs of letters, including any combining marks that follow them."""
        classes = self.classes()
        word_mask = classes == LETTER
        marks = np.flatnonzero(classes == MARK)
        is_text_start = np.isin(marks, self.bounds)
        is_run_start = is_text_start | (np.diff(marks, prepend=-2) > 1)
        follows_letter = word_mask[marks - 1] & ~is_text_start
        word_mask[marks] = follows_letter[is_run_start][np.cumsum(is_run_start) - 1]
        return self.runs(word_mask)

    def code_points(
        self, text_ids: np.ndarray, *positions: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte positions in the block to code point offsets within the given texts."""
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts, *offsets = (
            pos - continuation_bytes.searchsorted(pos)
            for pos in (self.bounds[text_ids], *positions)
        )
        return [(offset - text_starts).astype(np.int32) for offset in offsets]


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts of up to ``max_bytes``; an oversized text gets its own slice."""
    offsets, start = TextBlock.of(texts).bounds, 0
    while start < len(texts):
        end = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end
