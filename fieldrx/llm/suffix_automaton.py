"""Generalised suffix automaton for matching text against a set of word sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT = 0


class Match(NamedTuple):
    """A match of ``length`` words. ``end`` (in the text) and ``template_end`` are exclusive."""

    end: int
    length: int
    template: int
    template_end: int


class SuffixAutomaton:
    """Accepts every substring of every template, using at most two states per word.

    A state represents the substrings that share the same end positions (``places``). The longest
    has ``lengths[state]`` words, and ``links[state]`` is the state's suffix link.
    """

    def __init__(self, templates: Sequence[Sequence[Hashable]]) -> None:
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        prefixes = []
        for template_id, words in enumerate(templates):
            state = ROOT
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                prefixes.append((state, template_id, end))

        self.places: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        self.completed: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for state, template_id, end in prefixes:
            self.places[state].append((template_id, end))
            if end == len(templates[template_id]):
                self.completed[state].append((template_id, end))
        states_by_length = sorted(
            range(1, len(self.moves)), key=self.lengths.__getitem__
        )
        for state in states_by_length:
            self.completed[state] += self.completed[self.links[state]]
        for state in reversed(states_by_length):
            self.places[self.links[state]] += self.places[state]

    def matching_statistics(
        self, words: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, length, state)`` of the longest match ending at each in-vocabulary word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        vocab = self.moves[ROOT]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocab:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][word]
            length = length + 1
            yield end, length, state

    def matches(self, words: Iterable[Hashable], min_length: int) -> Iterator[Match]:
        """Yield all full-template matches and maximal matches of at least ``min_length`` words.

        Matches are ordered by end position.
        """
        prev_end = prev_length = prev_state = 0
        for end, length, state in self.matching_statistics(words):
            if prev_length >= min_length and end - length != prev_end - prev_length:
                yield from self._parts(prev_end, prev_length, prev_state)
            for template_id, template_length in self.completed[state]:
                if template_length <= length:
                    yield Match(end, template_length, template_id, template_length)
            prev_end = end
            prev_length = length
            prev_state = state
        if prev_length >= min_length:
            yield from self._parts(prev_end, prev_length, prev_state)

    def _parts(self, end: int, length: int, state: int) -> Iterator[Match]:
        for position in self.places[state]:
            if position[1] > length or position not in self.completed[state]:
                yield Match(end, length, *position)

    def _extend(self, last_state: int, word: Hashable) -> int:
        if word in self.moves[last_state]:
            return self._split(last_state, word)
        new_state = self._add({}, ROOT, self.lengths[last_state] + 1)
        state = last_state
        while state >= ROOT and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= ROOT:
            self.links[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: Hashable) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``word``."""
        target = self.moves[state][word]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self.links[target] = self._add(
            dict(self.moves[target]), self.links[target], length
        )
        while state >= ROOT and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add(
        self, transitions: dict[Hashable, int], suffix_link: int, length: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.lengths.append(length)
        return len(self.moves) - 1
