import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldrx.llm.hard_negatives import MAX_SCORE, mine_hard_negatives
from fieldrx.llm.rtree import RTree, Tiling, WindowSearch
from tests.llm.corpora import EMBEDDINGS_SCHEMA
from tests.support import values


def reference_triplets(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    """Compute the expected triplets by scoring all pairs of valid rows with exact Python integers."""
    valid_rows = {
        vec_id: (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        anchor_label, query = valid_rows[anchor]
        scores = {
            i: sum(a * b for a, b in zip(query, vector))
            for i, (_, vector) in valid_rows.items()
        }
        ranked = sorted(set(valid_rows) - {anchor}, key=lambda i: (-scores[i], i))
        negatives = [i for i in ranked if valid_rows[i][0] != anchor_label]
        for positive in [i for i in ranked if valid_rows[i][0] == anchor_label][:5]:
            positive_score = scores[positive]
            hard_negatives = [
                i
                for i in negatives
                if 80 * positive_score <= 100 * scores[i] <= 100 * positive_score
            ][:5]
            triplets += [
                (anchor, positive, rank, i, positive_score, scores[i])
                for rank, i in enumerate(hard_negatives, 1)
            ]
    return sorted(triplets)


def mine_triplets(
    spark, rows: list[tuple], anchor_stride: int, **options
) -> list[tuple]:
    table = pa.Table.from_pylist(
        [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
    )
    conflicting_columns = dict.fromkeys(
        ["vector", "score", "rank", "floor", "shard", "copy"], F.lit("x")
    )
    vectors = spark.createDataFrame(table).withColumns(conflicting_columns)
    return values(
        mine_hard_negatives(vectors, F.col("vec_id") % anchor_stride == 0, **options)
    )


def make_clustered_vectors(size: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(30, dimensions))[rng.integers(30, size=size)]
    return centres + rng.normal(0, 0.1, centres.shape), rng.integers(4, size=size)


@pytest.mark.parametrize(
    "dimensions, shard_values", [(3, 200), (24, 3_000), (24, 2**20)]
)
def test_triplets_match_brute_force(spark, dimensions, shard_values):
    vectors, labels = make_clustered_vectors(1_200, dimensions)
    rows = list(zip(range(1_200), vectors.tolist(), labels.tolist()))
    expected = reference_triplets(rows, 20)
    assert (
        len(expected) > 1_000
        and mine_triplets(spark, rows, 20, shard_values=shard_values) == expected
    )


def test_handles_edge_case_rows_ties_and_duplicate_vectors(spark, monkeypatch):
    monkeypatch.setattr("fieldrx.llm.forest.TASK_QUERIES", 30)
    rng = np.random.default_rng(0)
    quantized_vectors = (rng.integers(-2, 6, (200, 3)) / 256).tolist()
    rows = [(n, vector, n % 3) for n, vector in enumerate(quantized_vectors)]
    rows += [(n, [0.02, 0.02, 0.0], n % 2) for n in range(200, 300)]
    edge_case_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [0.01],
    ]
    rows += [(n, vector, 1) for n, vector in enumerate(edge_case_vectors * 3, 300)]
    rows += [
        (-3, [0.1] * 3, None),
        (None, [0.1] * 3, 1),
        (-6, [0.1] * 3, 77),
        rows[0],
        rows[3],
    ]
    assert mine_triplets(spark, rows, 3, shard_values=120) == reference_triplets(
        rows, 3
    )


def test_large_scores_stay_exact_and_oversized_vectors_are_excluded(spark):
    rows = [(n, [4e6, n / 256, -(n % 7) / 256], n % 2) for n in range(40)]
    assert mine_triplets(
        spark, [*rows, (50, [1e30, 0.0, 0.0], 0)], 5
    ) == reference_triplets(rows, 5)


def test_skips_empty_shards(spark):
    rows = [(n, [1.0, n / 256], n % 2) for n in range(30)]
    assert mine_triplets(spark, rows, 5, shard_values=1) == reference_triplets(rows, 5)


def test_tiles_are_filled_to_capacity_and_match_point_lookup():
    points = np.random.default_rng(1).normal(size=(1_000, 2))
    tiling = Tiling(points, 30)
    assert [len(tile) for tile in tiling.tiles] == [30] * 33 + [10]
    assert all(
        (tiling.locate(points[tile]) == i).all() for i, tile in enumerate(tiling.tiles)
    )


def test_bounding_boxes_are_tight_and_prune_clustered_vectors():
    vectors, labels = make_clustered_vectors(20_000, 6)
    columns = {
        "vec_id": np.arange(20_000),
        "label": labels,
        "vector": (256 * vectors).astype(int),
    }
    tree = RTree.pack(columns, leaf_vectors=32)

    def collect_and_check_points(node: int) -> np.ndarray:
        if node < tree.leaves:
            points = np.column_stack([columns["vector"], labels])[tree.below(node)]
        else:
            points = np.concatenate(
                [collect_and_check_points(child) for child in tree.below(node)]
            )
        assert np.array_equal(
            [tree.low[node], tree.high[node]], [points.min(0), points.max(0)]
        )
        return points

    assert len(collect_and_check_points(tree.root)) == 20_000
    window = {"floor": np.full(100, -MAX_SCORE), "ceiling": np.full(100, MAX_SCORE)}
    queries = {name: column[:100] for name, column in columns.items()} | window
    assert (
        WindowSearch(tree, queries, 5, same_label=True).compared < 0.25 * 100 * 20_000
    )


def test_batched_windows_match_individual_searches_and_score_each_vector_once():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 10, (3_000, 32))
    labels = rng.integers(4, size=3_000)
    columns = {"vec_id": np.arange(3_000), "label": labels, "vector": vectors}
    tree = RTree.pack(columns)
    queries = {name: column[:40] for name, column in columns.items()}
    upper_bounds = rng.integers(350, 600, (40, 5))

    def search(upper_bound: np.ndarray) -> WindowSearch:
        windows = {"floor": upper_bound - 80, "ceiling": upper_bound}
        return WindowSearch(tree, queries | windows, 5, same_label=False)

    batched_result = search(upper_bounds)
    individual_results = list(map(search, upper_bounds.T))
    expected = {
        match for result in individual_results for match in zip(*result.matches())
    }
    assert len(expected) > 200 and sorted(zip(*batched_result.matches())) == sorted(
        expected
    )
    assert (
        batched_result.compared
        <= 40 * 3_000
        < sum(result.compared for result in individual_results) / 4
    )
