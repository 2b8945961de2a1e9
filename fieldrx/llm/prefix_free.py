"""Prefix-free parsing, and suffix sorting of a corpus from its dictionary and parse.

A trigger is a short string with a low rolling hash, and a phrase is the text up to the end of a
trigger. Each corpus suffix is a phrase suffix followed by a parse suffix. Phrase suffixes that
include their trigger are prefix-free, so corpus suffixes sort first by the dictionary's suffix
array and then by the parse's. Each distinct phrase is sorted only once.

Only the first ``length`` bytes of a suffix (its window) are compared. A window with no trigger
falls back to a denser trigger level, which bounds phrase length even for one repeated character.
A phrase's end depends only on the window's content, so equal windows always share a trigger.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from fieldrx.llm.hashing import BLOCK_BYTES, rolling_hashes

MAX_TRIGGER_BYTES = 32

# Average distance between triggers at each level. At the last level, every position is a trigger.
SPACINGS = (256, 128, 64, 32, 16, 4, 1)

_PLACE_BITS = 24
_SPACING_LEVELS = sum(np.arange(256) * spacing >= 256 for spacing in SPACINGS).astype(
    np.uint32
)


class Occurrence(NamedTuple):
    """A phrase occurrence: ``passage`` is the ``cut``-byte phrase plus the rest of its windows."""

    trigger: int
    start: int
    cut: int
    passage: bytes
    copies: int


class CorpusOrder(NamedTuple):
    """Sorted windows: passage index, offset within it, and whether each equals its predecessor."""

    passage: np.ndarray
    offset: np.ndarray
    repeats: np.ndarray


def parse(text: bytes, length: int) -> Iterator[Occurrence]:
    """Yield occurrences covering each ``length``-byte window once, merging duplicates per block."""
    width = _trigger_width(length)
    for offset in range(0, len(text) - length + 1, BLOCK_BYTES):
        block = text[offset : offset + BLOCK_BYTES + length - 1]
        levels = _SPACING_LEVELS.take(rolling_hashes(block, width) >> 24)
        keys = levels << _PLACE_BITS | np.arange(len(levels), dtype=np.uint32)
        minimizers = _sliding_minimum(keys, length - width + 1)
        starts = [0, *((minimizers[1:] != minimizers[:-1]).nonzero()[0] + 1).tolist()]
        trigger_positions = (minimizers[starts] & 2**_PLACE_BITS - 1).tolist()

        occurrences: dict[bytes, list[int]] = {}
        for start, end, pos in zip(
            starts, [*starts[1:], len(minimizers)], trigger_positions
        ):
            occurrences.setdefault(block[start : end + length - 1], [start, pos, 0])[
                2
            ] += 1
        for passage, (start, pos, copies) in occurrences.items():
            trigger_hash = xxh3_64_intdigest(block[pos : pos + width]) >> 1
            yield Occurrence(
                trigger_hash, offset + start, pos + width - start, passage, copies
            )


def corpus_order(
    passages: list[bytes], phrase_lengths: np.ndarray, length: int
) -> CorpusOrder:
    """Sort all windows of the passages and flag those equal to their predecessor."""
    dictionary, phrase_ids = _sorted_distinct(
        [p[:end] for p, end in zip(passages, phrase_lengths.tolist())]
    )
    width = _trigger_width(length)
    tails = [
        passage[end - width :]
        for passage, end in zip(passages, phrase_lengths.tolist())
    ]
    _, first_indices, tail_ranks = np.unique(parse_ranks(tails, width), True, True)
    unique_tails = [tails[i] for i in first_indices.tolist()]

    window_counts = _lengths(passages) - length + 1
    passage_ids = np.repeat(np.arange(len(passages)), window_counts)
    offsets = np.arange(len(passage_ids)) - _offsets(window_counts)[passage_ids]
    phrase_key = suffix_ranks(dictionary)[
        _offsets(_lengths(dictionary))[phrase_ids][passage_ids] + offsets
    ]
    tail_key = tail_ranks[passage_ids]
    order = np.argsort(phrase_key * len(unique_tails) + tail_key)
    passage_ids = passage_ids[order]
    offsets = offsets[order]
    phrase_key = phrase_key[order]
    tail_key = tail_key[order]

    is_duplicate = np.append(False, phrase_key[1:] == phrase_key[:-1])
    candidates = np.flatnonzero(is_duplicate[1:] & (tail_key[1:] != tail_key[:-1])) + 1
    lcp = _range_minimum(
        _lcp_array(unique_tails), tail_key[candidates - 1], tail_key[candidates]
    )
    is_duplicate[candidates] = (
        phrase_lengths[passage_ids[candidates]] - offsets[candidates] + lcp - width
        >= length
    )
    return CorpusOrder(passage_ids, offsets, is_duplicate)


def parse_ranks(tails: list[bytes], width: int) -> np.ndarray:
    """Rank texts that each start with a trigger, using the suffix array of their parse.

    Texts are split into phrases from one sparsest-level trigger through the next. These phrases
    are prefix-free, so their rank sequences sort in the same order as the texts.
    """
    sizes, joined = _lengths(tails), b"".join(tails)
    tail_starts = _offsets(sizes)
    trigger_positions = np.flatnonzero(
        _SPACING_LEVELS.take(rolling_hashes(joined, width) >> 24) == 0
    )
    starts = np.union1d(tail_starts, trigger_positions)
    tail_ids = tail_starts.searchsorted(starts, "right") - 1
    in_bounds = starts + width <= (tail_starts + sizes)[tail_ids]
    starts, tail_ids = starts[in_bounds], tail_ids[in_bounds]
    ends = np.minimum(
        np.append(starts[1:], len(joined)) + width, (tail_starts + sizes)[tail_ids]
    )

    phrases, ranks = _sorted_distinct(
        [joined[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    )
    phrase_counts = np.bincount(tail_ids)
    return _prefix_doubling_ranks(ranks + 1, len(phrases) + 1, phrase_counts)[
        _offsets(phrase_counts)
    ]


def suffix_ranks(phrases: list[bytes]) -> np.ndarray:
    """Return the inverse suffix array of the concatenated phrases.

    A suffix stops at the end of its phrase, and equal suffixes share a rank.
    """
    symbols = np.frombuffer(b"".join(phrases), np.uint8) + np.int64(1)
    return _prefix_doubling_ranks(symbols, 257, _lengths(phrases))


def _trigger_width(length: int) -> int:
    return min(MAX_TRIGGER_BYTES, 2 ** max(length.bit_length() - 3, 0))


def _prefix_doubling_ranks(
    ranks: np.ndarray, base: int, lengths: np.ndarray
) -> np.ndarray:
    """Rank suffixes by prefix doubling, given sequence ``lengths`` and symbols in ``[1, base)``."""
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(ranks))
    depth = 1
    while depth < lengths.max():
        # Pack as many ranks as fit into one integer sort key.
        keys = ranks
        ranks_per_key = 63 // base.bit_length()
        for shift in range(depth, depth * ranks_per_key, depth):
            keys = keys * base + np.roll(ranks, -shift) * (remaining > shift)
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        ranks = ranks + 1
        depth = depth * ranks_per_key
        base = len(unique_keys) + 1
    return ranks


def _sorted_distinct(strings: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    ranks = {string: rank for rank, string in enumerate(sorted(set(strings)))}
    return list(ranks), np.array([ranks[string] for string in strings])


def _lcp_array(strings: list[bytes]) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each pair of adjacent strings."""
    lengths = _lengths(strings)
    width = lengths.max() + 1
    rows = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    is_past_end = np.arange(width) >= np.minimum(lengths[1:], lengths[:-1])[:, None]
    return ((rows[1:] != rows[:-1]) | is_past_end).argmax(axis=1)


def _range_minimum(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    minima = np.zeros(len(starts), values.dtype)
    span = 1
    while (active := ends - starts >= span).any():
        minima[active] = np.minimum(values[starts[active]], values[ends[active] - span])
        values = np.minimum(values[:-span], values[span:])
        span = span * 2
    return minima


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while step := min(span, size - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _lengths(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, strings), np.int64, len(strings))


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths
