"""Weighted word shingles, their probability Jaccard similarity, and signatures that estimate it.

For weights x and y, the similarity is the sum of 1 / sum_j max(x_j / x_i, y_j / y_i) over the shared
shingles i (Moulton and Jiang, 2018). With equal weights it reduces to the standard Jaccard index.
Signatures follow Ertl, "ProbMinHash", 2020: the probability that two texts collide in a register
equals their similarity.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import blocks
from tallyhouse.llm.blocks import TextBlock

# Functions that map a shingle's frequency in a text to its weight.
WEIGHTINGS = {
    "presence": lambda count: np.ones(len(count)),
    "damped": lambda count: 1 + np.log(count),
    "count": lambda count: count.astype(float),
}

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# When few shingles remain active, each draws several arrivals per step to amortize the overhead.
_ARRIVALS_PER_STEP = 1 << 14


class Shingles(NamedTuple):
    """Distinct shingles of a batch of texts. Per text, hashes are sorted and weights sum to 1."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int, weighting: str) -> Shingles:
        """Build shingles of ``size`` lowercased words.

        A shorter text yields a single shingle, provided it has at least one word.
        """
        words = TextBlock.of(pc.utf8_lower(texts)).plain_words(lone_signs=True)
        # Zero-pad each text so that its last shingle cannot extend into the next text.
        padded = np.insert(
            _hash_words(words.strings), np.repeat(words.bounds[1:], size), 0
        )
        hashes = np.zeros(max(len(padded) - size, 0), np.uint64)
        for position in range(size):
            hashes *= _GOLDEN_RATIO_64
            hashes += padded[position : position + len(hashes)]
        lengths = np.diff(words.bounds)
        counts = np.maximum(lengths - size + 1, lengths > 0)
        hashes = hashes[
            blocks.concat_ranges(
                words.bounds[:-1] + size * np.arange(len(texts)), counts
            )
        ]

        bounds = blocks.lengths_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_run_start = np.ones(len(hashes) + 1, bool)
        is_run_start[1:-1] = hashes[1:] != hashes[:-1]
        is_run_start[bounds] = True
        run_starts = np.flatnonzero(is_run_start)
        weights = WEIGHTINGS[weighting](np.diff(run_starts))
        bounds = run_starts.searchsorted(bounds)
        text_ids = blocks.segment_ids(bounds)
        return cls(
            hashes[run_starts[:-1]],
            weights / np.bincount(text_ids, weights)[text_ids],
            bounds,
        )

    def signatures(self, n_registers: int) -> np.ndarray:
        """Return one signature per text, holding 16 bits of each register's earliest shingle hash.

        Each shingle seeds a Poisson process whose rate is its weight and whose arrivals are assigned
        to random registers. The process stops once its time exceeds the minimum of every register
        of its text, which takes one arrival for most shingles of a long text.
        """
        n_texts = len(self.bounds) - 1
        min_times = np.full(n_texts * n_registers, np.inf)
        registers = np.zeros(n_texts * n_registers, "<u2")
        seeds, weights, text_ids = (
            self.hashes,
            self.weights,
            blocks.segment_ids(self.bounds),
        )
        elapsed, n_drawn = np.zeros(len(seeds)), 0
        while len(seeds):
            batch_size = min(n_registers, max(1, _ARRIVALS_PER_STEP // len(seeds)))
            steps = np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
            bits = _mix(seeds + (steps * _GOLDEN_RATIO_64)[:, None])
            high = (bits >> 24).view(np.int64)
            low = (bits & 0xFFFFFF).view(np.int64)
            times = np.log(2.0**40 / (high + 0.5)) / weights
            for step_times in times:
                step_times += elapsed
                elapsed = step_times
            slots = (text_ids * n_registers + (low * n_registers >> 24)).ravel()
            np.minimum.at(min_times, slots, times.ravel())
            min_indices = np.flatnonzero(times.ravel() == min_times[slots])
            registers[slots[min_indices]] = seeds[min_indices % len(seeds)] >> 48
            active = np.flatnonzero(
                elapsed < min_times.reshape(n_texts, n_registers).max(axis=1)[text_ids]
            )
            seeds, weights, text_ids, elapsed = (
                array[active] for array in (seeds, weights, text_ids, elapsed)
            )
            n_drawn += batch_size
        return registers.reshape(n_texts, n_registers)

    def similar_to(
        self, text_id: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the ``candidates`` whose exact similarity to a text is at least ``threshold``.

        Most are pruned by an upper bound, which is tight if the shared shingles have equal weights.
        """
        query_slice = slice(*self.bounds[text_id : text_id + 2])
        lengths = self.bounds[candidates + 1] - self.bounds[candidates]
        shingle_indices = blocks.concat_ranges(self.bounds[candidates], lengths)
        bounds = blocks.lengths_to_offsets(lengths)
        hashes = self.hashes[shingle_indices]
        y = self.weights[shingle_indices]
        positions = self.hashes[query_slice][:-1].searchsorted(hashes)
        x = np.where(
            self.hashes[query_slice][positions] == hashes,
            self.weights[query_slice][positions],
            0,
        )
        unshared_weight = np.repeat(np.add.reduceat(y * (x == 0), bounds[:-1]), lengths)
        upper_bound = np.add.reduceat(x * y / (y + unshared_weight * x), bounds[:-1])
        # Allow for floating-point error, since a sum can fall just short of a threshold such as 4/5.
        cutoff = threshold - 1e-9
        slices = {
            i: slice(*bounds[i : i + 2]) for i in np.flatnonzero(upper_bound >= cutoff)
        }
        return candidates[
            [
                i
                for i, segment in slices.items()
                if _similarity(x[segment], y[segment]) >= cutoff
            ]
        ]


def _similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Compute the exact similarity from both texts' weights for the second text's shingles."""
    shared = np.flatnonzero(x)
    order = shared[np.argsort(x[shared] / y[shared])]
    x, y = x[order], y[order]
    # In this order, y_j / y_i is the larger ratio for j <= i; x_j / x_i is for j > i or y_j = 0.
    x_suffix_sum = 1 - np.cumsum(x)
    y_prefix_sum = 1 - y.sum() + np.cumsum(y)
    return np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y))


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit values in place."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def _hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its eight-byte chunks."""
    data, bounds = TextBlock.of(words)
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix(chunks[start] & masks[np.minimum(end - start, 8)])

    hashes = hash_chunk(bounds[:-1], bounds[1:])
    long_words = np.flatnonzero(np.diff(bounds) > 8)
    n_extra_chunks = (bounds[long_words + 1] - bounds[long_words] - 1) // 8
    word_ids = np.repeat(long_words, n_extra_chunks)
    chunk_indices = blocks.concat_ranges(
        np.ones(len(long_words), np.int64), n_extra_chunks
    )
    chunk_hashes = hash_chunk(
        bounds[word_ids] + 8 * chunk_indices, bounds[word_ids + 1]
    )
    np.add.at(hashes, word_ids, _mix(chunk_hashes + chunk_indices.view(np.uint64)))
    return hashes
