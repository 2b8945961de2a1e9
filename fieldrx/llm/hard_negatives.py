"""Mine hard negatives for contrastive training: other-label rows that score close to a positive.

Embeddings are quantised to integers so that scores and ties are exact, then indexed in a
distributed R-tree whose top-level tiles are the regions of a ``Forest``. Each anchor is routed
only to tiles whose bounding box could contain a score within one of its score windows.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.llm.batches import broadcast_and_build
from fieldrx.llm.forest import Arrays, Forest, load_tree, sample_regions
from fieldrx.llm.rtree import Boxes, RTree, Tiling, WindowSearch
from fieldrx.operators.ranking import first_per_key, top_per_group
from fieldrx.storage import checkpoint, checkpoint_measured

POSITIVES = 5
NEGATIVES = 5
WINDOW_PERCENT = (80, 100)
SCALE = 256
SHARD_VALUES = 2**20

# Exclusive upper bound on squared norms, and therefore on scores.
MAX_SCORE = 2**62

WINDOW_COLUMNS = ["vec_id", "floor", "ceiling"]


@dataclass(frozen=True)
class BoxIndex:
    """A forest of R-trees with a bounding box for each region."""

    forest: Forest
    regions: Callable[[], Boxes]

    @classmethod
    def build(cls, vectors: DataFrame, shard_values: int = SHARD_VALUES) -> "BoxIndex":
        """Index the output of ``quantise``, with about ``shard_values`` components per tree."""
        vectors, stats = checkpoint_measured(
            vectors, rows=F.count("*"), width=F.max(F.size("vector"))
        )
        dimensions = stats["width"] or 1
        shard_rows = math.ceil(shard_values / dimensions)
        sample, capacity = sample_regions(
            vectors, stats["rows"], dimensions, shard_rows
        )
        tiling = Tiling(sample["vector"], capacity)
        forest = Forest.plant(
            vectors,
            dimensions,
            shard_rows,
            lambda block: tiling.locate(block["vector"]),
            RTree.pack,
        )
        return cls(
            forest,
            broadcast_and_build(
                vectors.sparkSession, Boxes, *_region_bounding_boxes(forest)
            ),
        )

    def best_of_own_label(self, anchors: DataFrame, k: int) -> DataFrame:
        """Return each anchor's top ``k`` same-label neighbours, excluding the anchor itself.

        The result includes ``vec_id``, ``found_id`` and ``score``.
        """
        queries = anchors.withColumns(
            {"floor": F.lit(-MAX_SCORE), "ceiling": F.lit(MAX_SCORE)}
        )
        return self.forest.search(queries, ["vec_id"], k, *self._steps(k, True, dict))

    def best_in_windows(
        self, anchors: DataFrame, windows: DataFrame, k: int
    ) -> DataFrame:
        """Return ``rank``, ``found_id`` and ``score`` of the top ``k`` other-label rows per window.

        ``windows`` has the anchor's ``vec_id``, a ``floor`` and a ``ceiling``. Each anchor has only
        a few windows, so they are collected into one row and the anchor is sent to each tree once.
        """
        distinct_windows = F.sort_array(
            F.collect_set(F.struct("ceiling", "floor"))
        ).alias("own")
        by_anchor = windows.groupBy("vec_id").agg(
            distinct_windows, F.min("floor").alias("floor")
        )
        by_anchor = by_anchor.selectExpr(
            "vec_id", "floor", "own.floor floors", "own.ceiling ceilings"
        )
        # Once k rows score at or below the lowest ceiling, no lower score can make any top k.
        candidates = self.forest.candidates(
            anchors.join(by_anchor, "vec_id"),
            ["vec_id", "floors", "ceilings"],
            k,
            *self._steps(k, False, _unpack_windows),
            sets_floor="score <= ceilings[0]",
        )
        bounds = F.inline(F.arrays_zip("floors", "ceilings")).alias("floor", "ceiling")
        exploded = candidates.select("vec_id", bounds, "found_id", "score")
        in_window = exploded.where("score BETWEEN floor AND ceiling")
        return top_per_group(
            in_window, WINDOW_COLUMNS, [F.desc("score"), "found_id"], k, "rank"
        )

    def _steps(
        self, k: int, same_label: bool, prepare: Callable[[Arrays], Arrays]
    ) -> tuple[Callable, Callable]:
        """Return the region-filter and tree-scan callbacks for a forest search."""
        regions = self.regions
        return (
            lambda block: regions().best_scores(prepare(block), same_label) > -np.inf,
            lambda tree, block: WindowSearch(
                RTree(*tree), prepare(block), k, same_label
            ).matches(),
        )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    num_positives: int = POSITIVES,
    num_negatives: int = NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    scale: int = SCALE,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return (anchor, positive, negative) triplets with the negative's ``rank`` and both scores.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``; ``is_anchor`` is a predicate
    on the id or label. An anchor's positives are the top ``num_positives`` other rows with its
    label, by inner product. Each is paired with the top ``num_negatives`` other-label rows scoring
    within ``window_percent`` of its score. The search is exact, and ties go to the smaller id.

    A positive that scores below zero has an empty window. See ``quantise`` for row validation.
    Extra columns are ignored, and empty input produces an empty result.
    """
    quantised = checkpoint(quantise(vectors, scale))
    # Rows with the same label and vector always tie, so only the smallest few ids can be returned.
    max_copies = max(num_positives + 1, num_negatives)
    candidates = top_per_group(
        quantised, ["label", "vector"], ["vec_id"], max_copies, "copy"
    ).drop("copy")
    index = BoxIndex.build(candidates, shard_values)
    anchors = quantised.where(is_anchor)

    positive_pairs = index.best_of_own_label(anchors, num_positives).selectExpr(
        "vec_id", "found_id AS positive_id", "score AS positive_score"
    )
    low, high = (
        F.col("positive_score").cast("decimal(19)") * pct / 100
        for pct in window_percent
    )
    bounds = {"floor": F.ceil(low).cast("long"), "ceiling": F.floor(high).cast("long")}
    windows = checkpoint(positive_pairs.withColumns(bounds).where("floor <= ceiling"))
    triplets = windows.join(
        index.best_in_windows(anchors, windows, num_negatives), WINDOW_COLUMNS
    )
    return triplets.selectExpr(
        "vec_id AS anchor_id",
        "positive_id",
        "int(rank) AS rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def quantise(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id``, ``label`` and a ``vector`` of floor(``scale`` * x) for each valid row.

    A row is dropped if its id, label or embedding is null, if any component is null or non-finite,
    or if its scores could overflow 64 bits. Rows are deduplicated by id, keeping the smallest
    (label, vector). Shorter vectors are treated as zero-padded.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid = vectors.where(squared_norm_bound < float(MAX_SCORE)).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.transform(scaled, lambda x: F.floor(x).try_cast("int")).alias("vector"),
    )
    return first_per_key(
        valid.dropna(subset=["vec_id", "label"]), ["vec_id"], ["label", "vector"]
    )


def _unpack_windows(block: Arrays) -> Arrays:
    """Convert window bounds to matrices, padding short rows with their last window.

    Each window's floor is clamped to at least its query's floor.
    """
    counts = np.fromiter(map(len, block["floors"]), np.int64)[:, None]
    indices = (
        counts.cumsum(axis=0) - counts + np.minimum(np.arange(counts.max()), counts - 1)
    )
    floors, ceilings = (
        np.concatenate(block[name])[indices] for name in ("floors", "ceilings")
    )
    return block | {
        "floor": np.maximum(floors, block["floor"][:, None]),
        "ceiling": ceilings,
    }


def _region_bounding_boxes(forest: Forest) -> np.ndarray:
    """Compute each region's lower and upper corners from the root boxes of its trees."""

    @F.udf("array<struct<low: long, high: long>>", useArrow=True)
    def get_root_extents(serialised_tree: bytes) -> list[tuple[int, int]]:
        tree = RTree(*load_tree(serialised_tree))
        return list(zip(tree.low[tree.root].tolist(), tree.high[tree.root].tolist()))

    by_axis = forest.trees.select(
        "region", F.posexplode(get_root_extents("tree")).alias("axis", "extent")
    )
    bounds = by_axis.groupBy("region", "axis").agg(
        F.min("extent.low"), F.max("extent.high")
    )
    region, axis, *min_max = (column.to_numpy() for column in bounds.toArrow().columns)
    corners = np.zeros((2, len(forest.firsts) - 1, forest.dimensions + 1), np.int64)
    corners[:, region, axis] = min_max
    return corners
