import math

import numpy as np
import pyarrow as pa
import pytest

from fieldrx.llm import forest, nearest, queries
from fieldrx.llm.vantage_tree import TreeSearch, VantageTree
from tests.llm.corpora import read_rows
from tests.support import count_shuffled_rows, values


def brute_force_knn(vectors, query_ids, k):
    def dot_product(left, right):
        total = 0.0
        for a, b in zip(left, right):
            total += a * b
        return total

    for query_id in sorted(query_ids):
        query = vectors[query_id]
        candidates = [
            (-dot_product(query, vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(query)
        ]
        for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_relaxation_of_one_is_exact_and_larger_values_reduce_comparisons(monkeypatch):
    rng = np.random.default_rng(0)
    scan_counts = []
    original_scan = TreeSearch._scan
    vectors = rng.normal(size=(3_000, 3)) * rng.uniform(0.8, 1, (3_000, 1))
    tree = VantageTree.build(np.arange(3_000), vectors, leaf=8)

    def scan_spy(search, leaf, active_queries):
        scan_counts[-1] += len(active_queries)
        original_scan(search, leaf, active_queries)

    monkeypatch.setattr(TreeSearch, "_scan", scan_spy)
    expected = [
        row[2]
        for row in brute_force_knn(dict(enumerate(vectors.tolist())), range(30), 5)
    ]
    for relaxation in (0, 1, 4):
        scan_counts.append(0)
        actual = (
            TreeSearch(tree, np.arange(30), vectors[:30], 5, relaxation)
            .ids.ravel()
            .tolist()
        )
        assert relaxation > 1 or actual == expected
    assert scan_counts[0] > 2 * scan_counts[1] > 4 * scan_counts[2]


def test_sharded_search_handles_ties_and_edge_case_vectors(spark, monkeypatch):
    monkeypatch.setattr(forest, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(1)
    valid_vectors = dict(enumerate(rng.integers(1, 4, (300, 4)).astype(float).tolist()))
    valid_vectors |= {
        300: [1e30, -1e-30, 0.0, 2.0],
        301: [1.0, 2.0],
        308: [-3.0, 0.5],
        315: [1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf, 1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (7, valid_vectors[7]),
        (None, valid_vectors[1]),
        *zip(range(350, 400, 7), invalid_vectors),
    ]
    table = pa.table([*zip(*rows), ["x"] * len(rows)], ["vec_id", "embedding", "shard"])
    vectors = spark.createDataFrame(table)

    index = nearest.build_index(vectors, shard_values=600)
    neighbours = nearest.search(index, vectors.where("vec_id % 7 = 0"), k=6)
    assert index.shards >= 3
    assert values(neighbours) == list(
        brute_force_knn(valid_vectors, [i for i in valid_vectors if i % 7 == 0], 6)
    )


def test_tuned_search_meets_target_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = dict(read_rows(data_dir, "embeddings", "vec_id", "embedding"))
    exact_neighbours = brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20)
    scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in exact_neighbours
    }
    neighbours = values(queries.nearest_neighbours(spark, data_dir))
    hits = [(score, scores[q, v]) for q, _, v, score in neighbours if (q, v) in scores]
    assert len(neighbours) == len(scores) and len(hits) >= nearest.TARGET_RECALL * len(
        scores
    )
    assert all(
        actual == pytest.approx(expected, abs=1e-15) for actual, expected in hits
    )


def test_search_on_clustered_vectors_probes_few_shards_and_stays_exact(spark):
    rng = np.random.default_rng(2)
    shuffled_row_counts = []
    for size in (4_000, 16_000):
        points = rng.normal(size=(size // 50, 16)).repeat(50, 0) + rng.normal(
            0, 0.02, (size, 16)
        )
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        vectors = spark.createDataFrame(
            pa.table({"vec_id": range(size), "embedding": [*points]})
        )
        index = nearest.build_index(vectors, shard_values=16 * 400)
        neighbours = nearest.search(index, vectors.where("vec_id % 20 = 0"), k=1)
        shuffled_row_counts.append(count_shuffled_rows(neighbours))
        scores = points[::20] @ points.T
        np.fill_diagonal(scores[:, ::20], -np.inf)
        assert [row[2] for row in values(neighbours)] == scores.argmax(axis=1).tolist()
    assert shuffled_row_counts[1] < 7 * shuffled_row_counts[0] and shuffled_row_counts[
        1
    ] < 0.25 * index.shards * len(scores)
