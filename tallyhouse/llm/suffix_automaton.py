"""A generalised suffix automaton over the words of benchmark items.

It accepts every word n-gram of any item, using space linear in the total item length (Blumer et
al., "Complete Inverted Files for Efficient Text Retrieval and Analysis", 1987). Streaming a text
through it gives, at each position, the length of the longest suffix that occurs in an item.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from tallyhouse.llm.blocks import lengths_to_offsets

_NO_WINDOW = np.iinfo(np.int32).max


class _Builder:
    """Incremental automaton builder. State 0 is the root, and ``links`` holds the suffix links."""

    def __init__(self) -> None:
        self.edges: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def extend(self, last: int, word: int) -> int:
        """Extend state ``last`` with ``word`` and return the resulting state."""
        if word in self.edges[last]:
            return self._successor(last, word)
        new_state = self._add({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = new_state
            last = self.links[last]
        if last >= 0:
            self.links[new_state] = self._successor(last, word)
        return new_state

    def _successor(self, state: int, word: int) -> int:
        """Follow an edge, cloning its target first if it also represents longer n-grams."""
        target = self.edges[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self.links[target] = self._add(
            dict(self.edges[target]), self.links[target], length
        )
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def _add(self, edges: dict[int, int], link: int, length: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.links) - 1


class SuffixAutomaton:
    """Finds sliding windows of benchmark items in texts. Words are non-negative integer ids.

    The windows of item ``i`` are its n-grams of ``window_lengths[i]`` words.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]):
        builder = _Builder()
        for item in items:
            last = 0
            for word in item:
                last = builder.extend(last, word)
        edges = (
            edge
            for state_edges in builder.edges
            for edge in sorted(state_edges.items())
        )
        self._edge_words, self._edge_targets = np.fromiter(
            edges, (np.int32, 2)
        ).T.copy()
        self._edge_bounds = lengths_to_offsets(
            np.fromiter(map(len, builder.edges), np.int64)
        )
        self._links = np.array(builder.links, np.int32)
        self._lengths = np.array(builder.lengths, np.int32)
        self._mark_windows(builder, items, window_lengths)

    def _mark_windows(
        self,
        builder: _Builder,
        items: Sequence[Sequence[int]],
        window_lengths: Sequence[int],
    ) -> None:
        """Slide over each item and record every window at the state that represents it."""
        marks = set()
        for item_index, (item, window_length) in enumerate(
            zip(items, window_lengths, strict=True)
        ):
            state = 0
            for word_count, word in enumerate(item, 1):
                state = builder.edges[state][word]
                while builder.lengths[builder.links[state]] >= window_length:
                    state = builder.links[state]
                if word_count >= window_length:
                    marks.add((state, window_length, item_index))
        sorted_marks = np.array(sorted(marks), np.int32).reshape(-1, 3)
        states, self._mark_lengths, self._mark_items = sorted_marks.T.copy()
        self._mark_bounds = states.searchsorted(np.arange(len(builder.links) + 1))
        self._shortest = np.full(len(builder.links), _NO_WINDOW, np.int32)
        np.minimum.at(self._shortest, states, self._mark_lengths)

        is_marked = (self._shortest < _NO_WINDOW).tolist()
        marked_suffix = [0] * len(builder.links)
        for state in np.argsort(self._lengths)[1:].tolist():
            link = builder.links[state]
            marked_suffix[state] = link if is_marked[link] else marked_suffix[link]
        self._marked_suffix = np.array(marked_suffix, np.int32)

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the position, state and longest match length wherever a window ends.

        An out-of-vocabulary word, such as -1, resets the match.
        """
        labels = memoryview(self._edge_words)
        targets = memoryview(self._edge_targets)
        offsets = memoryview(self._edge_bounds)
        links = memoryview(self._links)
        lengths = memoryview(self._lengths)
        min_window_lengths = memoryview(self._shortest)
        marked_suffix = memoryview(self._marked_suffix)
        state = match_length = 0
        for position, word in enumerate(words):
            while True:
                end = offsets[state + 1]
                edge = bisect_left(labels, word, offsets[state], end)
                if edge < end and labels[edge] == word:
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = links[state]
                match_length = lengths[state]
            if match_length >= min_window_lengths[state] or marked_suffix[state]:
                yield position, state, match_length

    def windows(self, state: int, match_length: int) -> tuple[int, list[int]]:
        """Return the maximum length and the item indices of the windows that end a match."""
        max_length, item_indices = 0, []
        while state:
            start, stop = self._mark_bounds[state : state + 2]
            end = start + self._mark_lengths[start:stop].searchsorted(
                match_length, "right"
            )
            if end > start:
                max_length = max(max_length, int(self._mark_lengths[end - 1]))
                item_indices += self._mark_items[start:end].tolist()
            state = self._marked_suffix[state]
        return max_length, item_indices
