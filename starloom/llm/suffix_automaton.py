"""A generalised suffix automaton for substring matching against multiple sequences."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Automaton whose states group substrings with the same end positions (Blumer et al., 1985)."""

    def __init__(self, sequences: Iterable[Sequence[Hashable]]):
        self._next: list[dict] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for seq_index, sequence in enumerate(sequences):
            state = 0
            for position, symbol in enumerate(sequence):
                state = self._extend(state, symbol)
                prefixes.append((state, seq_index, position))
        self._ends: list[set[tuple[int, int]]] = [set() for _ in self._next]
        for state, seq_index, position in prefixes:
            while state:
                self._ends[state].add((seq_index, position))
                state = self._link[state]

    def matching_statistics(
        self, symbols: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each symbol."""
        state = length = 0
        for symbol in symbols:
            while state and symbol not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            if symbol in self._next[state]:
                state = self._next[state][symbol]
                length = length + 1
            yield state, length

    def maximal_matches(
        self, symbols: Iterable[Hashable], min_length: int
    ) -> dict[tuple, int]:
        """Return maximal match lengths keyed by (sequence index, query start, sequence start)."""
        matches = {}
        for end, (state, length) in enumerate(self.matching_statistics(symbols)):
            seen_ends: set = set()
            while length >= min_length:
                for seq_index, position in self._ends[state] - seen_ends:
                    matches[seq_index, end - length + 1, position - length + 1] = length
                seen_ends = self._ends[state]
                state = self._link[state]
                length = self._longest[state]
        return matches

    def _extend(self, last_state: int, symbol: Hashable) -> int:
        if symbol in self._next[last_state]:
            return self._exact_successor(last_state, symbol)
        new_state = self._add({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and symbol not in self._next[state]:
            self._next[state][symbol] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, symbol)
        return new_state

    def _exact_successor(self, state: int, symbol: Hashable) -> int:
        """Return the state whose longest substring is that of `state` followed by `symbol`.

        Clones the transition's target state if necessary.
        """
        target = self._next[state][symbol]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._next[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(symbol) == target:
            self._next[state][symbol] = clone
            state = self._link[state]
        return clone

    def _add(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1
