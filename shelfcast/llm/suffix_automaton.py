"""Generalised suffix automaton over a set of sequences (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

ROOT = 0


class SuffixAutomaton:
    """An automaton that accepts every substring of the input sequences, using at most two states per input symbol.

    Each state represents the substrings with the same set of end positions. These are suffixes of one another, with
    lengths in ``(longest[link[state]], longest[state]]``. The suffix ``link`` points to the state of the next shorter
    suffix.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self._next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = self._extend(state, symbol)

    def matches(
        self, symbols: Iterable[int], limit: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol, capped at ``limit`` symbols."""
        transitions = self._next
        link = self.link
        longest = self.longest
        state, length = ROOT, 0
        for symbol in symbols:
            while state != ROOT and symbol not in transitions[state]:
                state = link[state]
                length = longest[state]
            if symbol in transitions[state]:
                state = transitions[state][symbol]
                length = length + 1
            if limit and length > limit:
                state = link[state] if longest[link[state]] == limit else state
                length = limit
            yield state, length

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._next[last]:
            return self._successor(last, symbol)
        new_state = self._add(self.longest[last] + 1, ROOT, {})
        while last >= ROOT and symbol not in self._next[last]:
            self._next[last][symbol] = new_state
            last = self.link[last]
        if last >= ROOT:
            self.link[new_state] = self._successor(last, symbol)
        return new_state

    def _successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``symbol``, cloning a state if needed."""
        target = self._next[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add(
            self.longest[state] + 1, self.link[target], dict(self._next[target])
        )
        self.link[target] = clone
        while state >= ROOT and self._next[state].get(symbol) == target:
            self._next[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(self, max_length: int, link: int, transitions: dict[int, int]) -> int:
        self._next.append(transitions)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self._next) - 1
