"""A generalised suffix automaton over tokens (Blumer et al., 1985 and 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring of the given token sequences, in space linear in their length.

    A state represents the substrings that share the same end positions. Its suffix link points to
    the state of their longest suffix with more end positions. State 0 is the empty string.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, _, state in self.matching_statistics(sequence):
                while state:
                    self._ends[state].append((sequence_index, end))
                    state = self._link[state]

        self._whole: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            length = self._longest[state]
            full_matches = [
                (i, length) for i, _ in self._ends[state] if len(sequences[i]) == length
            ]
            self._whole[state] = full_matches + self._whole[self._link[state]]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` for the longest match ending at each token in a stream.

        ``end`` is the number of tokens consumed so far. Tokens not in any sequence yield nothing.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        root_transitions = transitions[0]
        state = 0
        length = 0
        for end, token in enumerate(tokens, 1):
            if token not in root_transitions:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length += 1
            yield end, length, state

    def ends(self, state: int) -> list[tuple[int, int]]:
        """Return ``(sequence_index, end)`` for each occurrence of the state's substrings."""
        return self._ends[state]

    def whole_suffixes(self, state: int) -> list[tuple[int, int]]:
        """Return the complete sequences that are suffixes of the state's longest substring.

        Each entry is ``(sequence_index, length)``. A match in this state ends with only those
        sequences whose length does not exceed the match length.
        """
        return self._whole[state]

    def _extend(self, state: int, token: Hashable) -> int:
        """Extend the prefix at ``state`` with ``token`` and return the resulting state."""
        if token in self._moves[state]:
            return self._solid_move(state, token)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_move(state, token)
        return new_state

    def _solid_move(self, state: int, token: Hashable) -> int:
        """Follow a transition, first cloning its target if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
