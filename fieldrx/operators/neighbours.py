"""A k-nearest-neighbour join between two large sets of vectors.

A k-d tree, fitted to bounded samples, partitions the space into cells. Each query first searches
its own cell to get an upper bound on its neighbour distances, then searches only the other cells
within that radius. Spark shuffles points and queries by cell, and each task compares a bounded
batch of a cell's queries with a bounded batch of its points.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fieldrx.operators.ranking import top_per_group
from fieldrx.storage import checkpoint, checkpoint_measured

POINTS_PER_CELL = 2_000
QUERIES_PER_TASK = 2_000
SAMPLE_PER_CELL = 50
MAX_SAMPLE = 500_000

# The driver holds the tree and sends it to every task, at about 50 bytes per cell. Beyond this
# limit the cells grow instead, and each cell's search is split across a grid of tasks.
MAX_CELLS = 200_000

_MATCH_SCHEMA = "id STRING, neighbour STRING, distance DOUBLE"
_SUBTREE_SCHEMA = "cell INT, axis ARRAY<BIGINT>, cut ARRAY<DOUBLE>, below ARRAY<BIGINT>"


@dataclass(frozen=True)
class CellTree:
    """An array-backed k-d tree whose leaves are cells.

    Node i routes a vector to ``below[i]``, or to ``below[i] + 1`` if its value on ``axis[i]``
    exceeds ``cut[i]``.
    """

    axis: np.ndarray
    cut: np.ndarray
    below: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, max_leaf_size: int, min_leaf_size: int
    ) -> "CellTree":
        """Split nodes larger than ``max_leaf_size`` at the mean of their highest-variance axis."""
        node_points, nodes = [sample], []
        while len(nodes) < len(node_points):
            points = node_points[len(nodes)]
            node = (-1, 0.0, 0)
            for axis in (
                np.argsort(-points.var(axis=0)) if len(points) > max_leaf_size else ()
            ):
                threshold = points[:, axis].mean()
                right_mask = points[:, axis] > threshold
                if min_leaf_size <= right_mask.sum() <= len(points) - min_leaf_size:
                    node = (axis, threshold, len(node_points))
                    node_points += [points[~right_mask], points[right_mask]]
                    break
            node_points[len(nodes)] = None
            nodes.append(node)
        return cls(*map(np.array, zip(*nodes)))

    def grafted(self, subtrees: Mapping[int, "CellTree"]) -> "CellTree":
        """Return a copy of this tree with the given cells replaced by their subtrees."""
        nodes = list(zip(self.axis, self.cut, self.below))
        for cell, tree in sorted(subtrees.items()):
            nodes[cell], *descendants = zip(
                tree.axis, tree.cut, tree.below + len(nodes) - 1
            )
            nodes += descendants
        return CellTree(*map(np.array, zip(*nodes)))

    def search(self, vector: Column | str, radius: Column | str) -> Column:
        """Apply ``cells_within`` to the given columns as an Arrow UDF."""

        @F.arrow_udf("array<int>")
        def find_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            cell_ids = self.cells_within(_to_matrix(vectors), radii.to_numpy())
            return pa.array(cell_ids, pa.list_(pa.int32()))

        return find_cells(vector, radius)

    def cells_within(self, vectors: np.ndarray, radii: np.ndarray) -> list[list[int]]:
        """Return each vector's own cell and every cell closer than its radius."""
        cell_ids: list[list[int]] = [[] for _ in vectors]
        row = np.arange(len(vectors))
        node = np.zeros(len(vectors), int)
        offsets = vectors * 0.0
        while len(row):
            is_internal = self.axis[node] >= 0
            for row_idx, cell in zip(
                row[~is_internal].tolist(), node[~is_internal].tolist()
            ):
                cell_ids[row_idx].append(cell)
            row = row[is_internal]
            node = node[is_internal]
            offsets = offsets[is_internal]
            delta = vectors[row, self.axis[node]] - self.cut[node]
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(row)), self.axis[node]] = delta
            in_radius = np.linalg.norm(far_offsets, axis=1) < radii[row]
            near = self.below[node] + (delta > 0)
            far = self.below[node] + (delta <= 0)
            row = np.r_[row, row[in_radius]]
            node = np.r_[near, far[in_radius]]
            offsets = np.r_[offsets, far_offsets[in_radius]]
        return cell_ids


def nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    count: int,
    slack: float = 0.0,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``count`` nearest points to each query.

    Both inputs need a string ``id`` and a ``vector``. Returns ``id``, ``neighbour``, ``distance``
    and ``neighbour_no``. The search is exact if ``slack`` is 0. A larger value skips cells that
    cannot improve a distance by more than a factor of ``1 + slack``.
    """
    # Keep at most ``count`` duplicates of a vector: no more are needed, and no split separates them.
    capped_points = top_per_group(points, ["vector"], ["id"], count, "place").drop(
        "place"
    )
    points, metrics = checkpoint_measured(capped_points, rows=F.count("*"))
    tree = _fit_tree(
        points,
        metrics["rows"],
        max(points_per_cell, metrics["rows"] // MAX_CELLS),
        count,
    )

    own_cell = tree.search("vector", F.lit(0.0))[0]
    points = checkpoint(points.withColumn("cell", own_cell))
    queries = checkpoint(queries.withColumn("cell", own_cell))
    matches = checkpoint(_search_cells(queries, points, count, points_per_cell))

    radii = matches.groupBy("id").agg((F.max("distance") / (1 + slack)).alias("radius"))
    other_cells = F.array_remove(tree.search("vector", "radius"), F.col("cell"))
    probes = checkpoint(
        queries.join(radii, "id").withColumn("cell", F.explode_outer(other_cells))
    )
    probe_matches = _search_cells(
        probes.dropna(subset="cell"), points, count, points_per_cell
    )
    order = ["distance", "neighbour"]
    return top_per_group(
        matches.unionByName(probe_matches), ["id"], order, count, "neighbour_no"
    )


def _fit_tree(
    points: DataFrame, size: int, points_per_cell: int, count: int
) -> CellTree:
    """Build the tree in passes, each splitting the cells on the executors using a denser sample.

    Each sample is limited to roughly ``MAX_SAMPLE`` points. Every cell gets at least ``count``
    points, so a query's own cell gives a valid upper bound on its neighbour distances.
    """
    max_leaf_size = min(SAMPLE_PER_CELL, points_per_cell)

    def fit_subtree(table: pa.Table) -> pa.Table:
        sample = _to_matrix(table.sort_by("id")["vector"].combine_chunks())
        nodes = {
            k: [v] for k, v in vars(CellTree.fit(sample, max_leaf_size, count)).items()
        }
        return pa.table({"cell": table["cell"][:1], **nodes})

    tree = CellTree.fit(np.zeros((0, 0)), max_leaf_size, count)
    fraction = 0.0
    max_fraction = max_leaf_size / points_per_cell
    while fraction < max_fraction:
        fraction = min(
            max_fraction,
            fraction * MAX_SAMPLE / max_leaf_size or MAX_SAMPLE / max(size, 1),
        )
        sample = points.where(F.pmod(F.xxhash64("id"), 2**40) < fraction * 2**40)
        by_cell = sample.withColumn(
            "cell", tree.search("vector", F.lit(0.0))[0]
        ).groupBy("cell")
        subtrees = by_cell.applyInArrow(fit_subtree, _SUBTREE_SCHEMA).collect()
        tree = tree.grafted(
            {cell: CellTree(*map(np.array, nodes)) for cell, *nodes in subtrees}
        )
    return tree


def _search_cells(
    queries: DataFrame, points: DataFrame, count: int, points_per_cell: int
) -> DataFrame:
    """Find each query's nearest points in its cell, salting large cells across a grid of tasks."""

    def count_buckets(df: DataFrame, bucket_size: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / bucket_size).alias(name))

    grid = count_buckets(queries, QUERIES_PER_TASK, "across").join(
        count_buckets(points, 2 * points_per_cell, "down"), "cell"
    )

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = df.join(grid, "cell").withColumn(
            salt_col, F.pmod(F.hash("id"), F.col(salt_col))
        )
        replicated = salted.withColumn(replica_col, _explode_range(replica_col))
        # Re-alias to avoid ambiguous columns when both sides derive from the same DataFrame.
        columns = (F.col(name).alias(name) for name in (*grid.columns, "id", "vector"))
        return replicated.select(*columns).groupBy(*grid.columns)

    def find_nearest(query_batch: pa.Table, point_batch: pa.Table) -> pa.Table:
        point_batch = point_batch.sort_by("id")
        left, right = (
            _to_matrix(t["vector"].combine_chunks()) for t in (query_batch, point_batch)
        )
        k = min(count, len(right))
        distance_scores = (right**2).sum(axis=1) - 2 * left @ right.T
        point_idx = np.argpartition(distance_scores, k - 1, axis=1)[:, :k].ravel()
        query_idx = np.repeat(np.arange(len(left)), k)
        distance = np.linalg.norm(left[query_idx] - right[point_idx], axis=1)
        columns = [
            query_batch["id"].take(query_idx),
            point_batch["id"].take(point_idx),
            distance,
        ]
        return pa.table(columns, ["id", "neighbour", "distance"])

    cogrouped = salt_and_group(queries, "across", "down").cogroup(
        salt_and_group(points, "down", "across")
    )
    return cogrouped.applyInArrow(find_nearest, _MATCH_SCHEMA)


def _explode_range(column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(column) - 1))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))
