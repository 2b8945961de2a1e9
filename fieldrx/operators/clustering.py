"""Deterministic k-means for points whose features are shares between 0 and 1.

MLlib seeds k-means per partition, so its clusters depend on how the input is partitioned. Here the
centres are initialized from a grid summary of bounded size, and all sums are exact, so the same
rows always produce the same segments.
"""

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID_CELLS = 200_000
NUM_INIT_RUNS = 12
MAX_INIT_ITERATIONS = 50

# The centres have converged once an iteration reassigns at most this fraction of the points.
CONVERGENCE_TOLERANCE = 0.005


def nearest_centre(columns: Sequence[str], centres: np.ndarray) -> Column:
    """Return a struct of the nearest centre's squared ``distance`` and 1-based ``segment``."""
    distances = (
        " + ".join(
            f"pow(`{name}` - {value}D, 2)" for name, value in zip(columns, centre)
        )
        for centre in centres
    )
    candidates = (
        f"struct({d} AS distance, {n} AS segment)" for n, d in enumerate(distances, 1)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")


def fit_centres(points: DataFrame, columns: Sequence[str], k: int) -> np.ndarray:
    """Initialize ``k`` centres and refine them iteratively over the materialized ``points``.

    Any iteration that reassigns a point lowers the sum of squared distances, so this converges.
    """
    num_bins = int(GRID_CELLS ** (1 / len(columns)))
    cells = points.groupBy(*(F.round(F.col(name) * num_bins) for name in columns))
    cell_stats = cells.agg(_mean_vector(columns), F.count("*").alias("n"))
    summary = sorted(cell_stats.select("mean", "n").collect())
    if not summary:
        return np.zeros((k, len(columns)))
    centres = prev_centres = _init_centres(*map(np.array, zip(*summary)), k)

    for iteration in itertools.count():
        assigned = points.select(
            *columns,
            nearest_centre(columns, centres).alias("nearest"),
            nearest_centre(columns, prev_centres).segment.alias("was"),
        )
        segments = assigned.groupBy("nearest.segment").agg(
            _mean_vector(columns),
            F.count("*").alias("n"),
            F.count_if(F.col("was") != F.col("nearest.segment")).alias("moved"),
            F.max("nearest.distance").alias("spread"),
        )
        stats = segments.collect()
        empty_segments = sorted(set(range(k)) - {row.segment - 1 for row in stats})
        can_split = bool(empty_segments) and max(row.spread for row in stats) > 1e-20
        reassigned_fraction = sum(row.moved for row in stats) / sum(
            row.n for row in stats
        )
        if iteration and reassigned_fraction <= CONVERGENCE_TOLERANCE and not can_split:
            return centres
        prev_centres, centres = centres, centres.copy()
        for row in stats:
            centres[row.segment - 1] = row.mean
        if can_split:
            farthest = (
                assigned.orderBy(F.desc("nearest.distance"), *columns)
                .select(*columns)
                .first()
            )
            centres[empty_segments[0]] = farthest


def _mean_vector(columns: Sequence[str]) -> Column:
    means = (f"double(avg(CAST(`{name}` AS DECIMAL(16, 14))))" for name in columns)
    return F.expr(f"array({', '.join(means)}) AS mean")


def _init_centres(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-cost centres from several k-means++ runs on the weighted grid cells."""
    rng = np.random.default_rng(0)

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        while len(centres) < k:
            probabilities = (
                sampling_weights / sampling_weights.sum()
                if sampling_weights.any()
                else None
            )
            centres = np.vstack([centres, rng.choice(cells, p=probabilities)])
            sampling_weights = weights * sq_distances(centres).min(axis=1)
        labels = None
        for _ in range(MAX_INIT_ITERATIONS):
            prev_labels = labels
            labels = sq_distances(centres).argmin(axis=1)
            if np.array_equal(prev_labels, labels):
                break
            for label in np.unique(labels):
                mask = labels == label
                centres[label] = np.average(cells[mask], axis=0, weights=weights[mask])
        return centres

    best = min(
        (run_kmeans() for _ in range(NUM_INIT_RUNS)),
        key=lambda c: weights @ sq_distances(c).min(axis=1),
    )
    return np.array(sorted(best.tolist(), reverse=True))
