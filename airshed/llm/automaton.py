"""Generalised suffix automaton: the smallest one accepting all substrings of several sequences.

See Blumer et al., "The Smallest Automaton Recognizing the Subwords of a Text", 1985.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions. State 0 is the empty string."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)
        # End positions of each state, as (sequence index, exclusive end offset) pairs.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, state, _ in self.matching_statistics(sequence):
                while state:
                    self.ends[state].append((sequence_index, end))
                    state = self.link[state]

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[Hashable, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Return the state whose longest string is this one's plus ``token``, cloning if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        transitions = dict(self.moves[target])
        clone = self._add_state(self.longest[state] + 1, self.link[target], transitions)
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, token: Hashable) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state(self.longest[state] + 1, 0, {})
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (exclusive end, state, length) for the longest match ending at each known token.

        Runs in time linear in the number of tokens, regardless of the number of sequences.
        """
        transitions = self.moves
        vocabulary = self.moves[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = self.link[state]
                length = self.longest[state]
            state = transitions[state][token]
            length = length + 1
            yield end, state, length
