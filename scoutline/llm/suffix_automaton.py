"""A generalised suffix automaton: the minimal automaton indexing all substrings of some sequences.

Each state represents the substrings that share a set of end positions. Its suffix link points to
the state of the longest suffix that ends at more positions (Blumer et al., 1987).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Substring index. ``places[state]`` lists occurrences as (sequence index, exclusive end)."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state != ROOT:
                    self.places[state].append((index, end))
                    state = self.link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._new_state({}, ROOT, self.longest[last] + 1)
        while last != -1 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last != -1:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest string is this one's plus ``token``, cloning if needed."""
        target = self.moves[state][token]
        length = self.longest[state] + 1
        if self.longest[target] == length:
            return target
        clone = self._new_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while state != -1 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone
