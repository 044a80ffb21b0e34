"""A generalized suffix automaton over the words of benchmark items.

It accepts every contiguous word sequence that occurs in any item, and has at most two states per word.
See Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Matches *windows* (word n-grams) from benchmark items against a stream of words.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Each state
    represents the word sequences that share the same end positions. ``lengths`` stores the length of the
    longest sequence, ``links`` the suffix links, and ``moves`` the transitions.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]], window: int
    ):
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._mark_windows(items)

    def scan(
        self, words: Iterable[bytes]
    ) -> tuple[int, list[tuple[int, int]], set[str | None]]:
        """Return the word count, the merged spans covered by matching windows, and the matched item ids."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        nearest_window = self.nearest_window
        state = match_length = end = 0
        spans: list[tuple[int, int]] = []
        matched_states = set()
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            if state := transitions[state].get(word, _ROOT):
                match_length += 1
                if nearest_window[state]:
                    for window_state, length in self._windows_ending(
                        state, match_length
                    ):
                        matched_states.add(window_state)
                        add_span(spans, end - length, end)
        return (
            end,
            spans,
            {
                item_id
                for window_state in matched_states
                for item_id in self.items[window_state]
            },
        )

    def _windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of each window that is a suffix of the longest match."""
        while state := self.nearest_window[state]:
            length = min(self.lengths[state], self.window)
            if length <= match_length:
                yield state, length
            state = self.links[state]

    def _extend(self, last_state: int, word: bytes) -> int:
        """Extend the automaton with ``word`` from ``last_state`` and return the resulting state."""
        if word in self.moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, _ROOT, self.lengths[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Follow a transition, cloning the target state if it also represents longer sequences."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self.links[target] = self._add_state(
            dict(self.moves[target]), self.links[target], length
        )
        while state >= 0 and self.moves[state][word] == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1

    def _mark_windows(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]]
    ) -> None:
        """Record the item ids for each window state, and each state's nearest window state along its suffix links."""
        states_by_length = sorted(
            range(1, len(self.links)), key=self.lengths.__getitem__
        )
        last_window = list(range(len(self.links)))
        for state in states_by_length:
            if self.lengths[self.links[state]] >= self.window:
                last_window[state] = last_window[self.links[state]]
        self.items: dict[int, set[str | None]] = defaultdict(set)
        for item_id, words in items:
            state = _ROOT
            for length, word in enumerate(words, 1):
                state = self.moves[state][word]
                if length >= min(self.window, len(words)):
                    self.items[last_window[state]].add(item_id)
        self.nearest_window = [_ROOT] * len(self.links)
        for state in states_by_length:
            self.nearest_window[state] = (
                state if state in self.items else self.nearest_window[self.links[state]]
            )


def add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span, merging overlapping or adjacent spans. It must not end before any existing span."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))
