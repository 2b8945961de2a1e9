"""Approximate nearest-neighbour search by inner product, with one vantage-point tree per shard.

Vectors and queries both have ``vec_id`` and ``embedding`` columns. A row is dropped if its id is
null or its vector is null, zero or has a null or non-finite component. Rows are deduplicated by id,
keeping the lexicographically smallest vector. Vectors of different dimensions are never compared.
Other columns are ignored, and empty input produces an empty result.

The shards are the leaves of a top-level tree fitted on a bounded sample. Each query searches its
own shard first, then only the shards that the same pruning rule does not eliminate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.llm.forest import Arrays, Forest, Matches, Tree, sample_regions
from fieldrx.llm.vantage_tree import Regions, TreeSearch, VantageTree
from fieldrx.storage import checkpoint_measured

NEIGHBOURS = 20
SHARD_VALUES = 2**20

RELAXATIONS = (1.0, 1.5, 2.5, 4.0, 6.0, 9.0)
BRUTE_FORCE = 0.0
TARGET_RECALL = 0.98
SAMPLE_QUERIES = 100


@dataclass(frozen=True)
class VectorIndex:
    forest: Forest
    regions: Regions

    @property
    def shards(self) -> int:
        return int(self.forest.firsts[-1])


def build_index(vectors: DataFrame, shard_values: int = SHARD_VALUES) -> VectorIndex:
    """Index all valid vectors in shards of at most about ``shard_values`` components."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x**2)
    valid_vectors, stats = checkpoint_measured(
        _select_valid_vectors(vectors),
        rows=F.count("*"),
        width=F.max("length"),
        norm=F.sqrt(F.max(squared_norm)),
    )
    dimensions = stats["width"] or 1
    shard_rows = math.ceil(shard_values / dimensions)
    sample, capacity = sample_regions(
        valid_vectors, stats["rows"], dimensions, shard_rows
    )
    regions = Regions(_to_matrix(sample), stats["norm"] or 1.0, capacity)
    forest = Forest.plant(
        valid_vectors,
        dimensions,
        shard_rows,
        lambda block: regions.locate(_to_matrix(block)),
        lambda block: VantageTree.build(
            block["vec_id"], _to_matrix(block), block["length"]
        ),
    )
    return VectorIndex(forest, regions)


def search(
    index: VectorIndex, queries: DataFrame, k: int = NEIGHBOURS, relaxation: float = 1.0
) -> DataFrame:
    """Return the top ``k`` neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact, self-matches are excluded, and ties go to the smaller id. At ``relaxation`` 1
    the search is exact; at r it misses only vectors less than r times closer than the last result.
    """
    neighbours = _search(index, _select_valid_vectors(queries), k, [relaxation])
    return neighbours.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def measure_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    relaxations: Sequence[float] = RELAXATIONS,
    sample_size: int = SAMPLE_QUERIES,
) -> dict[float, float]:
    """Measure recall@k against brute-force search for each relaxation, on a sample of queries."""
    sample = (
        _select_valid_vectors(queries).orderBy(F.xxhash64("vec_id")).limit(sample_size)
    )
    neighbours = _search(index, sample, k, [BRUTE_FORCE, *relaxations])
    pairs = neighbours.groupBy("query_id", "vec_id").agg(
        F.collect_set("relaxation").alias("by")
    )
    recall_exprs = (
        F.avg(F.array_contains("by", float(r)).cast("int")) for r in relaxations
    )
    recalls = (
        pairs.where(F.array_contains("by", BRUTE_FORCE)).agg(*recall_exprs).first()
    )
    return {
        r: 1.0 if recall is None else recall for r, recall in zip(relaxations, recalls)
    }


def tune_relaxation(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
) -> float:
    """Return the largest value in ``RELAXATIONS`` that meets ``target_recall``, or 1 if none do."""
    recalls = measure_recall(index, queries, k)
    return max(
        (r for r, recall in recalls.items() if recall >= target_recall), default=1.0
    )


def _search(
    index: VectorIndex, queries: DataFrame, k: int, relaxations: Sequence[float]
) -> DataFrame:
    regions = index.regions

    def filter_regions(block: Arrays) -> np.ndarray:
        return regions.reached(_to_matrix(block), block["floor"], block["relaxation"])

    def scan_tree(tree: Tree, block: Arrays) -> Matches:
        constraints = block["relaxation"], block["floor"], block["length"]
        top_k = TreeSearch(
            VantageTree(*tree), block["vec_id"], _to_matrix(block), k, *constraints
        )
        match_indices = np.nonzero(top_k.scores > -np.inf)
        return match_indices[0], top_k.ids[match_indices], top_k.scores[match_indices]

    factors = F.explode(F.lit([float(r) for r in relaxations]))
    exploded_queries = queries.withColumns(
        {"relaxation": factors, "floor": F.lit(-math.inf)}
    )
    neighbours = index.forest.search(
        exploded_queries, ["relaxation", "vec_id"], k, filter_regions, scan_tree
    )
    return neighbours.toDF("relaxation", "query_id", "vec_id", "score", "rank")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    by_id = vectors.where(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("vector")).withColumn(
        "length", F.size("vector")
    )


def _to_matrix(block: Arrays) -> np.ndarray:
    return block["vector"].astype(np.float64)
