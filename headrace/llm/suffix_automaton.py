"""A generalised suffix automaton: the minimal automaton that accepts every token substring of a set of templates."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings that share the same end positions. State 0 is the empty string."""

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._longest = [-1], [0]
        end_positions = []
        for template_index, tokens in enumerate(templates):
            state = 0
            for end, token in enumerate(tokens, 1):
                state = self._extend(state, token)
                end_positions.append((state, template_index, end))

        self._places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, template_index, end in end_positions:
            while state:
                self._places[state].append((template_index, end))
                state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` of the longest match ending at each token, if at least ``min_length`` long."""
        transitions = self._moves
        suffix_links = self._links
        max_lengths = self._longest
        known_tokens = transitions[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in known_tokens:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length += 1
            if length >= min_length:
                yield end, length, state

    def occurrences(
        self, state: int, length: int, min_length: int = 1
    ) -> dict[tuple[int, int], int]:
        """Map each ``(template, end)`` to the length of its common suffix with a match, if at least ``min_length``."""
        suffix_lengths: dict[tuple[int, int], int] = {}
        while length >= min_length:
            suffix_lengths = dict.fromkeys(self._places[state], length) | suffix_lengths
            state = self._links[state]
            length = self._longest[state]
        return suffix_lengths

    def _extend(self, last: int, token: Hashable) -> int:
        """Extend the longest substring of state ``last`` by ``token`` and return the resulting state."""
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Follow a transition, first cloning the target state if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
