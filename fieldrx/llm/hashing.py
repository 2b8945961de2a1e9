"""Tokenisation and rolling hashes for UTF-8 text. Words are delimited by ASCII whitespace."""

import re
from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

BLOCK_BYTES = 2**20
SHAPES = 16
SUFFIXES = 128
FORMS = SHAPES * SUFFIXES

_SPACE = re.compile(rb"\s")
_SHORT_WORD_BYTES = 16
_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
_BASE = 0x9E3779B1
_BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) >> 32 for byte in range(256)], np.uint32
)


def _build_byte_classes(*patterns: bytes) -> np.ndarray:
    """Build a lookup table from each byte value to the index of its first matching pattern."""
    all_bytes = (bytes([value]) for value in range(256))
    matches = [
        [bool(re.match(p, byte, re.DOTALL)) for p in patterns] for byte in all_bytes
    ]
    return np.argmax(matches, axis=1).astype(np.uint8)


_IN_WORD = _build_byte_classes(rb"\s", rb".").astype(bool)
_FIRST_BYTE_CLASSES = _build_byte_classes(rb"[a-z]", rb"[A-Z]", rb"[\x80-\xff]", rb".")
_LAST_BYTE_CLASSES = _build_byte_classes(rb"[a-z\x80-\xff]", rb"[.?]", rb"[,;:]", rb".")


def iter_word_blocks(text: bytes) -> Iterator[bytes]:
    """Split text at word boundaries into blocks of about ``BLOCK_BYTES``."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + BLOCK_BYTES)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def word_count(text: bytes) -> int:
    return (b" " + text).translate(_IN_WORD).count(b"\0\1")


def word_tokens(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word, with word features packed into the low bits.

    Modulo ``SHAPES``, the hash encodes the classes of the first and last bytes. Modulo ``FORMS``,
    it also encodes a hash of the last two bytes, excluding a trailing punctuation mark.
    """
    tokens = [np.zeros(0, np.int64)]
    for block in iter_word_blocks(text):
        padded = b" " + block + b" " * _SHORT_WORD_BYTES
        buffer, in_word = (
            np.frombuffer(s, np.uint8) for s in (padded, padded.translate(_IN_WORD))
        )
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, end_classes = boundaries[::2] + 1, _LAST_BYTE_CLASSES.take(
            buffer[boundaries[1::2]]
        )
        last_indices = boundaries[1::2] - (end_classes > 0)
        last_bytes, prev_bytes = (
            buffer[np.maximum(last_indices - offset, starts)] for offset in (0, 1)
        )
        suffixes = (_BYTE_HASHES.take(last_bytes) + prev_bytes) % SUFFIXES
        forms = (
            suffixes * SHAPES
            + _FIRST_BYTE_CLASSES.take(buffer[starts]) * 4
            + end_classes
        )
        hashes = _word_hashes(padded, starts, boundaries[1::2] + 1)
        tokens.append(hashes.view(np.int64) & -FORMS | forms)
    return np.concatenate(tokens)


def rolling_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the 32-bit Karp-Rabin hash of each window of ``width`` bytes.

    ``width`` must be a power of two.
    """
    hashes = _BYTE_HASHES.take(np.frombuffer(text, np.uint8))
    span = 1
    while span < width:
        shifted = hashes[:-span] * np.uint32(pow(_BASE, span, 2**32))
        shifted += hashes[span:]
        hashes, span = shifted, span * 2
    return hashes


def _word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash short words as two uint64s with a vectorised SplitMix64-style mix, long ones by XXH3."""
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        hashes ^= uint64_view[starts + offset] & _MASKS.take(
            lengths - offset, mode="clip"
        )
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> np.uint64(shift)
            hashes *= np.uint64(factor)
    long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    long_words = (
        text[start:end]
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    )
    hashes[long_indices] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
    return hashes
