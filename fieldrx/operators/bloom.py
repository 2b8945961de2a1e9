"""A Bloom filter stored as a small table, for pre-filtering by a key set too large to broadcast.

A key's hash selects a table row, a word in that row and several bits in that word. The table size
is fixed in advance, so it is safe to broadcast regardless of the number of keys.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_WORDS = 16
NUM_HASHES = 4

# Gives a false positive rate of about 1 in 200.
BITS_PER_KEY = 16
# Below this, most non-matching keys would be false positives.
MIN_BITS_PER_KEY = 3

_ROW_BITS = 64 * ROW_WORDS
_ROW_BYTES = 8 * ROW_WORDS + 48


def compute_filter_size(n_keys: int, max_bytes: int) -> int:
    """Return the filter's row count for ``n_keys``, or 0 if no useful filter fits ``max_bytes``."""
    n_rows = min(n_keys * BITS_PER_KEY // _ROW_BITS + 1, max_bytes // _ROW_BYTES)
    return n_rows if n_rows * _ROW_BITS >= n_keys * MIN_BITS_PER_KEY else 0


def bloom_filter_join(
    df: DataFrame, keys_df: DataFrame, n_rows: int, how: str
) -> DataFrame:
    """Semi- or anti-join on the columns of ``keys_df``. Matches may include false positives."""
    row_idx, word_idx, bitmask = _hash_to_filter_position(keys_df.columns, n_rows)
    words = (F.bit_or(F.when(word_idx == i, bitmask)) for i in range(ROW_WORDS))
    bloom_df = keys_df.groupBy(row_idx.alias("_row")).agg(
        F.array(*words).alias("_words")
    )
    has_bits = F.get("_words", word_idx).bitwiseAND(bitmask) == bitmask
    return df.join(F.broadcast(bloom_df), (F.col("_row") == row_idx) & has_bits, how)


def _hash_to_filter_position(
    key_cols: Sequence[str], n_rows: int
) -> tuple[Column, Column, Column]:
    key_hash = F.xxhash64(*key_cols)

    def extract_index(shift: int, modulus: int) -> Column:
        return (F.shiftrightunsigned(key_hash, shift) % modulus).cast("int")

    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, extract_index(6 * i, 64))
        for i in range(NUM_HASHES)
    )
    return (
        extract_index(32, n_rows),
        extract_index(6 * NUM_HASHES, ROW_WORDS),
        reduce(Column.bitwiseOR, bits),
    )
