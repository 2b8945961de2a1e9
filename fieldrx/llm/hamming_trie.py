"""Link 64-bit fingerprints within a small Hamming distance using self-joins on binary tries.

If the bits are split into d + 1 blocks, two fingerprints within distance d match on at least one.
Each block therefore gets a trie with that block's bits as the prefix, and only the subtrees below
the prefix need to be joined. Spark distributes the subtrees across tasks. Oversized subtrees are
split recursively on their remaining bits, which terminates because a subtree with n bits left has
at most 2**n leaves.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.llm.batches import map_groups
from fieldrx.storage import broadcast_if_small, size_in_bytes, write_with_metrics

BITS = 64
MAX_LEAVES = 20_000
FRONTIER_PAIRS = 100_000
SUBTREE_KEYS = ["mask", "prefix"]


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return edges ``a``-``b`` spanning the connected components of pairs within ``max_distance``.

    Values in the ``fingerprint`` column must be distinct. Each subtree emits fewer edges than it
    has leaves, regardless of how many matching pairs it contains.
    """

    def build_edges(leaves: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        values = leaves["fingerprint"].to_numpy()
        roots = np.arange(len(values))
        for left, right in find_close_pairs(values, starts, max_distance):
            _union_sets(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        return pa.record_batch({"a": values[non_roots], "b": values[roots[non_roots]]})

    leaves = _assign_subtrees(
        fingerprints, max_distance + 1, max(max_leaves, 2 ** (max_distance + 1))
    )
    return map_groups(
        leaves, SUBTREE_KEYS, build_edges, "a long, b long", MAX_LEAVES, ["fingerprint"]
    )


def find_close_pairs(
    values: np.ndarray, starts: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all pairs within ``max_distance`` in each subtree, in bounded batches.

    Subtrees begin at ``starts`` and ``values`` are sorted within each, so a trie node is an index
    range that branches at the highest bit where its first and last values differ. Nodes are
    traversed in pairs and pruned once the bits above their next branch exceed ``max_distance``.
    """
    keys = values.view(np.uint64) ^ np.uint64(1 << BITS - 1)
    bit_cumsum = np.zeros((len(keys) + 1, BITS), np.int32)
    np.cumsum(unpack_bits(keys), axis=0, out=bit_cumsum[1:])

    ends = np.append(starts[1:], len(keys))
    stack = [np.stack([starts, ends, starts, ends])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > FRONTIER_PAIRS:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        min_keys = keys[pairs[::2]]
        max_keys = keys[pairs[1::2] - 1]
        suffix_masks = _fill_lower_bits(min_keys ^ max_keys)
        free_bits = suffix_masks[0] | suffix_masks[1]
        is_candidate = (
            np.bitwise_count((min_keys[0] ^ min_keys[1]) & ~free_bits) <= max_distance
        )
        is_match = is_candidate & (free_bits == 0) & (pairs[0] != pairs[2])
        yield pairs[0, is_match], pairs[2, is_match]

        needs_split = is_candidate & (free_bits != 0)
        if needs_split.any():
            ordered_pairs = np.where(
                suffix_masks[0] >= suffix_masks[1], pairs, pairs[[2, 3, 0, 1]]
            )
            stack.append(
                _split_node_pairs(
                    ordered_pairs[:, needs_split],
                    np.bitwise_count(free_bits[needs_split]) - 1,
                    bit_cumsum,
                )
            )


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each unsigned 64-bit value into a row of bits, least significant first."""
    raw_bytes = values.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(raw_bytes, bitorder="little").reshape(-1, BITS)


def _split_node_pairs(
    pairs: np.ndarray, bit: np.ndarray, bit_cumsum: np.ndarray
) -> np.ndarray:
    """Split the first node of each pair at ``bit``. A self-pair produces three child pairs."""
    start, end, other_start, other_end = pairs
    split = end - (bit_cumsum[end, bit] - bit_cumsum[start, bit])
    is_self_pair = start == other_start
    other_start = np.where(is_self_pair, split, other_start)
    left_self_pairs = np.stack([start, split, start, split])[:, is_self_pair]
    return np.hstack(
        [
            [start, split, other_start, other_end],
            [split, end, other_start, other_end],
            left_self_pairs,
        ]
    )


def _fill_lower_bits(values: np.ndarray) -> np.ndarray:
    """Set every bit below the most significant set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values |= values >> np.uint64(shift)
    return values


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left`` and ``right``, pointing each entry at its set's lowest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _assign_subtrees(
    fingerprints: DataFrame, num_blocks: int, max_leaves: int
) -> DataFrame:
    """Assign fingerprints to subtrees, keyed by a bit ``mask`` and the masked value, ``prefix``."""
    leaves = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    masks, assigned_dfs = {0}, []
    while True:
        extended_masks = {mask: _extend_mask(mask, num_blocks) for mask in masks}
        mask_lookup = F.map_from_arrays(
            F.lit(list(extended_masks)).cast("array<long>"),
            F.array(
                *(
                    F.lit(children).cast("array<long>")
                    for children in extended_masks.values()
                )
            ),
        )
        leaves = leaves.select(
            "fingerprint", F.explode(mask_lookup[F.col("mask")]).alias("mask")
        )
        leaves = leaves.withColumn(
            "prefix", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        if assigned_dfs:
            leaves, _ = write_with_metrics(leaves.distinct(), rows=F.count("*"))

        oversized = (
            leaves.groupBy(*SUBTREE_KEYS).count().where(F.col("count") > max_leaves)
        )
        oversized, metrics = write_with_metrics(
            oversized,
            bytes=size_in_bytes(oversized.schema),
            masks=F.collect_set("mask"),
        )
        if not (masks := metrics["masks"]):
            return reduce(DataFrame.unionByName, assigned_dfs, leaves)
        oversized = broadcast_if_small(oversized, metrics["bytes"])
        assigned_dfs.append(leaves.join(oversized, SUBTREE_KEYS, "left_anti"))
        leaves = leaves.join(oversized, SUBTREE_KEYS, "left_semi")


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unset bits into ``num_blocks`` blocks and add each to ``mask``, as signed int64."""
    bit_values = [*(1 << bit for bit in range(BITS - 1)), -(1 << BITS - 1)]
    unset_bits = [value for value in bit_values if not mask & value]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]
