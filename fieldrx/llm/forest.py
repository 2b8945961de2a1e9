"""Sharded search trees, built once and searched only where they could improve a query's results.

The top level of an index is fitted on a bounded sample and partitions the space into regions. Each
region is sharded into trees of bounded size. A query first searches one tree in its own region.
The k-th best score there becomes its lower bound (``floor``), and the query is then routed to the
regions that could reach that bound.

Rows and queries have ``vec_id`` and ``vector`` columns and are passed to Python as arrays keyed by
column name.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fieldrx.llm.batches import Batches
from fieldrx.operators.joins import skew_safe_join
from fieldrx.operators.ranking import top_per_group
from fieldrx.storage import checkpoint, checkpoint_counted

# Maximum vector components in the sample, and minimum sampled rows per region. Together they
# bound the index data that the driver holds and broadcasts.
SAMPLE_VALUES = 2**22
REGION_SAMPLE_ROWS = 16

BLOCK_ROWS = 1_024

# Trees that receive more queries than this are replicated to spread the load across tasks.
TASK_QUERIES = 2**16

Arrays = dict[str, np.ndarray]
Tree = Sequence[np.ndarray]

# Parallel arrays of query row index, matched id and score.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Forest:
    """Serialized ``trees`` by ``region`` and ``shard``; region r starts at shard ``firsts[r]``."""

    trees: DataFrame
    firsts: np.ndarray
    dimensions: int
    locate: Callable[[Arrays], np.ndarray]

    @classmethod
    def plant(
        cls,
        rows: DataFrame,
        dimensions: int,
        shard_rows: int,
        locate_fn: Callable[[Arrays], np.ndarray],
        build_fn: Callable[[Arrays], Tree],
    ) -> "Forest":
        """Build trees of up to about ``shard_rows`` rows in the regions ``locate_fn`` assigns."""

        def assign_regions(arrays: Arrays) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            yield np.arange(len(arrays["vec_id"])), locate_fn(arrays)

        def build_shard_tree(shard_table: pa.Table) -> pa.Table:
            np.savez(buffer := BytesIO(), *build_fn(as_arrays(shard_table, dimensions)))
            shard_key = shard_table.select(["region", "shard"])[:1]
            return shard_key.append_column("tree", [[buffer.getvalue()]])

        routed = checkpoint(_route_rows(rows, dimensions, assign_regions, "region"))
        sizes = routed.groupBy("region").count().toArrow()
        row_counts = np.bincount(
            sizes["region"].to_numpy(), sizes["count"].to_numpy(), 1
        )
        shard_counts = np.ceil(row_counts / shard_rows).astype(np.int64)
        shard_offsets = np.append(0, shard_counts.cumsum())
        layout = pa.table(
            {
                "region": np.arange(len(shard_counts)),
                "first": shard_offsets[:-1],
                "n": shard_counts,
            }
        )
        sharded = routed.join(
            F.broadcast(rows.sparkSession.createDataFrame(layout)), "region"
        )
        sharded = sharded.withColumn(
            "shard", F.col("first") + F.pmod(F.xxhash64("vec_id"), "n")
        )
        by_shard = sharded.drop("first", "n").groupBy("shard")
        trees = by_shard.applyInArrow(
            build_shard_tree, "region long, shard long, tree binary"
        )
        return cls(checkpoint(trees), shard_offsets, dimensions, locate_fn)

    def search(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        k: int,
        region_mask_fn: Callable[[Arrays], np.ndarray],
        scan_fn: Callable[[Tree, Arrays], Matches],
    ) -> DataFrame:
        """Return each query's top ``k`` matches as ``keys``, ``rank``, ``found_id`` and ``score``.

        ``scan_fn`` returns the top ``k`` matches in one tree. ``region_mask_fn`` returns a
        query-by-region matrix marking the regions where a score could reach the query's ``floor``.
        """
        matches = self.candidates(queries, keys, k, region_mask_fn, scan_fn)
        return top_per_group(matches, keys, [F.desc("score"), "found_id"], k, "rank")

    def candidates(
        self,
        queries: DataFrame,
        keys: Sequence[str],
        k: int,
        region_mask_fn: Callable[[Arrays], np.ndarray],
        scan_fn: Callable[[Tree, Arrays], Matches],
        sets_floor: str = "true",
    ) -> DataFrame:
        """Return the unranked matches from all searched trees.

        The floor is raised to the k-th best score among first-tree matches passing ``sets_floor``.
        """
        shard_offsets = self.firsts
        locate_fn = self.locate

        def assign_home_shards(
            arrays: Arrays,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            regions = locate_fn(arrays)
            start, end = (
                shard_offsets.take(regions + step, mode="clip") for step in (0, 1)
            )
            shards = start + arrays["draw"] % np.maximum(end - start, 1)
            yield np.arange(len(shards)), np.where(end > start, shards, -1)

        def assign_other_shards(
            arrays: Arrays,
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for should_search, (start, end) in zip(
                region_mask_fn(arrays).T, pairwise(shard_offsets)
            ):
                for shard in range(start, end) if should_search.any() else ():
                    rows = np.flatnonzero(should_search & (arrays["home"] != shard))
                    yield rows, np.full(len(rows), shard)

        salted = queries.withColumn("draw", F.hash(*keys))
        home_queries, count = checkpoint_counted(
            _route_rows(salted, self.dimensions, assign_home_shards, "home")
        )
        matches = self._visit(
            home_queries.withColumnRenamed("home", "shard"), count, keys, scan_fn
        )
        if shard_offsets[-1] > 1:
            matches = checkpoint(matches)
            top_k = top_per_group(
                matches.where(sets_floor), keys, [F.desc("score")], k, "rank"
            )
            kth_scores = top_k.where(F.col("rank") == k).select(
                *keys, F.col("score").alias("kth")
            )
            bounded = home_queries.join(kth_scores, list(keys), "left")
            bounded = bounded.withColumn("floor", F.greatest("floor", "kth")).drop(
                "kth"
            )
            routed = _route_rows(
                bounded, self.dimensions, assign_other_shards, "shard"
            ).drop("home")
            matches = matches.union(self._visit(routed, count, keys, scan_fn))
        return matches

    def _visit(
        self,
        queries: DataFrame,
        most: int,
        keys: Sequence[str],
        scan_fn: Callable[[Tree, Arrays], Matches],
    ) -> DataFrame:
        """Search each shard, sorting its tree ahead of its queries so that they can be streamed.

        ``most`` is an upper bound on the number of queries per tree.
        """
        dimensions = self.dimensions

        def search_partition(batches: Batches) -> Batches:
            tree_cache: dict[int, Tree] = {}
            for batch in batches:
                shards = batch["shard"].to_numpy()
                boundaries = np.flatnonzero(np.diff(shards)) + 1
                for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
                    if (serialized := batch["tree"][start]).is_valid:
                        tree_cache = {shards[start]: load_tree(serialized.as_py())}
                        start = start + 1
                    # A very small shard may have been assigned no rows, and so has no tree.
                    if (tree := tree_cache.get(shards[end - 1])) is None:
                        continue
                    for block in _blocks(batch[start:end].drop_columns("tree")):
                        rows, ids, scores = scan_fn(tree, as_arrays(block, dimensions))
                        query_keys = block.select(keys).take(rows)
                        yield query_keys.append_column("found_id", ids).append_column(
                            "score", scores
                        )

        trees = self.trees.select("shard", "tree")
        queries = queries.where("shard >= 0")
        max_replicas = math.ceil(most / TASK_QUERIES)
        if max_replicas > 1:
            trees, queries = _assign_replica_shards(trees, queries, max_replicas)
        combined = queries.drop("draw").unionByName(trees, allowMissingColumns=True)
        # Searching is CPU-heavy for its input size, so set a partition count AQE won't coalesce.
        max_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = combined.repartition(
            min(2 * max_replicas * int(self.firsts[-1]) + 1, max_partitions), "shard"
        )
        score_field = StructField("score", queries.schema["floor"].dataType)
        fields = [
            *combined.select(*keys).schema,
            StructField("found_id", LongType()),
            score_field,
        ]
        sorted_df = partitioned.sortWithinPartitions("shard", F.col("tree").isNull())
        return sorted_df.mapInArrow(search_partition, StructType(fields))


def sample_regions(
    rows: DataFrame, count: int, dimensions: int, shard_rows: int
) -> tuple[Arrays, int]:
    """Return a uniform sample of at most ``count`` rows and the target sample size per region."""
    sample_size = min(
        4 * REGION_SAMPLE_ROWS * (count // shard_rows + 1), SAMPLE_VALUES // dimensions
    )
    stride = max(math.ceil(count / max(sample_size, 1)), 1)
    downsampled = rows.where(F.xxhash64("vec_id", F.lit("sample")) % stride == 0)
    sample = (
        downsampled.orderBy(F.hash("vec_id"), "vec_id").limit(sample_size).toArrow()
    )
    return as_arrays(sample, dimensions), max(
        3 * shard_rows // (4 * stride), REGION_SAMPLE_ROWS
    )


def as_arrays(rows: pa.Table | pa.RecordBatch, dimensions: int) -> Arrays:
    """Convert columns to NumPy arrays, with ``vector`` as a matrix right-padded with zeros."""
    lengths = np.asarray(pc.list_value_length(rows["vector"]))
    values = np.asarray(pc.list_flatten(rows["vector"]))
    matrix = np.zeros((rows.num_rows, dimensions), values.dtype)
    matrix[np.arange(dimensions) < lengths[:, None]] = values
    other_cols = rows.drop_columns("vector")
    return {name: np.asarray(other_cols[name]) for name in other_cols.column_names} | {
        "vector": matrix
    }


def load_tree(serialized: bytes) -> Tree:
    return list(np.load(BytesIO(serialized)).values())


def _route_rows(
    rows: DataFrame,
    dimensions: int,
    route_fn: Callable[[Arrays], Iterator[tuple[np.ndarray, np.ndarray]]],
    name: str,
) -> DataFrame:
    """Emit each row once per target, where ``route_fn`` yields ``(row indices, targets)``."""

    def route_partition(batches: Batches) -> Batches:
        for block in (block for batch in batches for block in _blocks(batch)):
            for indices, targets in route_fn(as_arrays(block, dimensions)):
                yield block.take(indices).append_column(
                    name, pa.array(targets, pa.int64())
                )

    return rows.mapInArrow(
        route_partition, StructType([*rows.schema, StructField(name, LongType())])
    )


def _assign_replica_shards(
    trees: DataFrame, queries: DataFrame, most: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each tree into up to ``most`` shards by load and spread its queries across them."""
    replica_counts = queries.groupBy("shard").agg(
        F.ceil(F.count("*") / TASK_QUERIES).alias("copies")
    )
    replica_counts, first_replica = checkpoint(replica_counts), F.col("shard") * most
    all_replicas = F.explode(
        F.sequence(first_replica, first_replica + F.col("copies") - 1)
    )
    assigned_replica = first_replica + F.pmod(F.xxhash64("draw"), "copies")
    return tuple(
        skew_safe_join(df, replica_counts, ["shard"], "inner")
        .withColumn("shard", shard)
        .drop("copies")
        for df, shard in ((trees, all_replicas), (queries, assigned_replica))
    )


def _blocks(batch: pa.RecordBatch) -> Batches:
    return (
        batch.slice(start, BLOCK_ROWS) for start in range(0, batch.num_rows, BLOCK_ROWS)
    )
