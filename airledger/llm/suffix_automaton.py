"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """The suffix automaton of Blumer et al. (1985), built incrementally one token at a time.

    A state represents the substrings that share a set of end positions. ``length`` is the length of its longest
    substring, ``link`` is its suffix link, and ``ends`` lists its end positions as (sequence index, end).
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                for suffix in self.suffixes(state):
                    self.ends[suffix].append((sequence_index, end))

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield ``state`` and every state along its suffix links, excluding the root."""
        while state != ROOT:
            yield state
            state = self.link[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._split(last, token)
        new_state = self._add_state(self.length[last] + 1, ROOT, {})
        state = last
        while state >= ROOT and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= ROOT:
            self.link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is ``state``'s plus ``token``, cloning the target if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= ROOT and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1
