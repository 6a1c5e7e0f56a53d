"""Generalized suffix automaton over token sequences (Blumer et al., 1985 and 1987)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Accepts every substring of the given sequences, using at most two states per token.

    A state represents the substrings that share the same end positions. `ends[state]` lists those
    positions as (sequence index, exclusive end offset) pairs.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, end_position in prefixes:
            for suffix_state, _ in self.suffixes(state, self.longest[state]):
                self.ends[suffix_state].append(end_position)

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def suffixes(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield a match, then follow suffix links to each shorter suffix that occurs more often."""
        while state:
            yield state, length
            state = self.link[state]
            length = self.longest[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, 0, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor whose longest substring is one token longer, cloning if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.moves[target], self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(dict(transitions))
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
