"""Find runs (maximal repetitions) in a sequence from the maximal pairs of its LCP-interval tree.

For two suffixes under different children of a node, the longest common prefix (LCP) length equals
the node's depth, so the match is right-maximal. If their preceding words also differ, they form a
maximal pair. A pair close enough for the match to overlap itself defines a complete run: it starts
at the first suffix, its period is the distance between them, and its length is period plus depth.
"""

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np

_UNKNOWN = 2**62

# A suffix array interval under one node: start rank, end rank, suffix positions grouped by
# preceding word (None for a single suffix), and the period of a run within the interval.
_Part = tuple[int, int, dict[int, list[int]] | None, int]


class Run(NamedTuple):
    start: int
    length: int
    period: int


def find_runs(words: np.ndarray, min_words: int, min_repeats: int) -> list[Run]:
    """Return runs of at least ``min_words`` and ``min_repeats`` periods, sorted by (start, period).

    ``words`` must contain ids in [0, len(words)), and ``min_repeats`` must be at least 3.
    """
    min_depth = max(min_repeats - 1, min_words - min_words // min_repeats)
    ranks, repeat_starts = suffix_ranks(words, min_depth)
    if not len(repeat_starts):
        return []
    runs = _IntervalTree(words, ranks, min_repeats).runs(repeat_starts, min_depth)
    return sorted(
        (run for run in runs if run.length >= min_words), key=lambda run: run[::2]
    )


def suffix_ranks(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix ranks and the positions of suffixes that may share a ``depth``-word prefix.

    Uses prefix doubling. End of text sorts last, so a run that reaches it is merged leaf by leaf.
    """
    size, span = len(words), 1
    ranks = words.astype(np.int64)
    repeat_starts = np.arange(size)
    while size:
        keys = ranks * (size + 1) + size
        keys[:-span] += ranks[span:] - size
        order = keys.argsort()
        keys = keys[order]
        ranks[order] = np.append(0, (keys[1:] != keys[:-1]).cumsum())
        span *= 2
        if span <= depth:
            repeat_starts = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
        if ranks[order[-1]] == size - 1:
            break
    return ranks, repeat_starts


class _IntervalTree:
    """Traverses the LCP-interval tree bottom-up with small-to-large merging."""

    def __init__(self, words: np.ndarray, ranks: np.ndarray, min_repeats: int) -> None:
        # The sentinel terminates every match and also acts as the word preceding position 0.
        self.words = memoryview(np.append(words, -1).astype(np.int32))
        self.ranks = memoryview(ranks.astype(np.int32))
        self.suffixes = memoryview(ranks.argsort().astype(np.int32))
        self.min_repeats, self.found = min_repeats, []

    def runs(self, repeat_starts: np.ndarray, min_depth: int) -> list[Run]:
        lcp = self._shared_with_next(repeat_starts, min_depth)
        candidate_ranks = np.flatnonzero(lcp + np.roll(lcp, 1))
        stack: list[tuple[int, _Part]] = []
        for rank, depth in zip(
            memoryview(candidate_ranks), memoryview(lcp[candidate_ranks])
        ):
            interval = (rank, rank + 1, None, _UNKNOWN)
            while stack and stack[-1][0] >= depth:
                interval = self._merge(*stack.pop(), interval)
            if depth:
                stack.append((depth, interval))
        return self.found

    def _shared_with_next(
        self, repeat_starts: np.ndarray, min_depth: int
    ) -> np.ndarray:
        """Compute the LCP array with Kasai's algorithm, zeroing values below ``min_depth``."""
        words = self.words
        ranks = self.ranks
        suffixes = self.suffixes
        lcp = np.zeros(len(ranks), np.int32)
        last_rank = len(ranks) - 1
        end = 0
        lcp_view = memoryview(lcp)
        for start in memoryview(repeat_starts):
            rank, end = ranks[start], max(end, start)
            if rank < last_rank:
                shift = suffixes[rank + 1] - start
                while words[end] == words[end + shift]:
                    end += 1
                lcp_view[rank] = end - start
        lcp[lcp < min_depth] = 0
        return lcp

    def _merge(self, depth: int, left: _Part, right: _Part) -> _Part:
        """Record the runs formed between two intervals of a node, then merge the intervals.

        A node's prefix has only one period short enough to form a run. Once a deeper run has
        established it, pairs at its multiples are skipped because they would yield duplicate runs.
        """
        left_is_smaller = left[1] - left[0] < right[1] - right[0]
        small, large = (left, right) if left_is_smaller else (right, left)
        small_groups = self._classes(small)
        large_groups = self._classes(large)
        max_period = depth // (self.min_repeats - 1)
        period = min(left[3], right[3])
        for prev_word, starts in small_groups.items():
            num_candidates = large[1] - large[0] - len(large_groups.get(prev_word, ()))
            for start in starts if num_candidates else ():
                if period <= max_period:
                    candidates = (start - period, start + period)
                elif num_candidates > 2 * max_period:
                    candidates = range(start - max_period, start + max_period + 1)
                else:
                    candidates = chain.from_iterable(
                        s for word, s in large_groups.items() if word != prev_word
                    )
                for other_start in self._partners(start, candidates, max_period, large):
                    period = abs(other_start - start)
                    self.found.append(
                        Run(min(start, other_start), depth + period, period)
                    )
        for prev_word, starts in small_groups.items():
            large_groups.setdefault(prev_word, []).extend(starts)
        return left[0], right[1], large_groups, period

    def _classes(self, interval: _Part) -> dict[int, list[int]]:
        start = self.suffixes[interval[0]]
        return interval[2] or {self.words[start - 1]: [start]}

    def _partners(
        self, start: int, candidates: Iterable[int], max_period: int, interval: _Part
    ) -> Iterator[int]:
        """Yield candidates in ``interval`` within ``max_period`` whose preceding word differs."""
        words, ranks = self.words, self.ranks
        for candidate in candidates:
            in_range = abs(candidate - start) <= max_period and 0 <= candidate < len(
                ranks
            )
            if in_range and interval[0] <= ranks[candidate] < interval[1]:
                if words[candidate - 1] != words[start - 1]:
                    yield candidate
