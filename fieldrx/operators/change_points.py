"""Change point detection for level shifts in weekly time series.

Spark aggregates the facts to one row per series, with its length bounded by the number of weeks.
Dynamic programming then finds the exact optimal segmentation, vectorized over a batch of series.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldrx.functions.amounts import to_thousandths
from fieldrx.functions.periods import Period, weeks_between

BATCH_SERIES = 2_000

# An injected shift counts as detected if a change point lies within this many weeks of it.
DETECTION_TOLERANCE_WEEKS = 4


@dataclass(frozen=True)
class SplitRules:
    """Minimum segment length (``min_weeks``) and change point penalty (``cut_cost`` * variance)."""

    min_weeks: int = 13
    cut_cost: float = 14.0

    def __post_init__(self) -> None:
        if self.min_weeks < 1 or self.cut_cost <= 0:
            raise ValueError(
                "a stretch needs at least a week, and a cut a cost above 0"
            )


class Segmentation(NamedTuple):
    """The ``cost`` of each series, with a change point flag (``opens``) and the segment mean
    (``levels``) for each week."""

    cost: np.ndarray
    opens: np.ndarray
    levels: np.ndarray


def build_weekly_series(
    facts_df: DataFrame, baskets: Mapping[str, Column], period: Period
) -> DataFrame:
    """Build ``weeks`` and ``units`` (thousandths) arrays per ``rel_id`` and ``basket`` with facts.

    Weeks are indexed from 0 at the start of ``period``. All facts must fall within the period.
    """
    week = weeks_between(F.lit(period.first), "rx_date").alias("week")
    sums = (
        F.sum(F.when(condition, to_thousandths("trx"))).alias(name)
        for name, condition in baskets.items()
    )
    weekly_df = facts_df.dropna(subset="rel_id").groupBy("rel_id", week).agg(*sums)
    collect_exprs = (
        F.collect_list(
            F.when(units.isNotNull(), F.struct("week", units.alias("units")))
        )
        for units in map(F.col, baskets)
    )
    by_prescriber_df = (
        weekly_df.groupBy("rel_id").agg(*collect_exprs).toDF("rel_id", *baskets)
    )
    series_df = by_prescriber_df.unpivot("rel_id", None, "basket", "entries").where(
        "size(entries) > 0"
    )
    return series_df.selectExpr(
        "rel_id", "basket", "entries.week AS weeks", "entries.units AS units"
    )


def find_change_points(
    series_df: DataFrame, n_weeks: int, params: SplitRules
) -> DataFrame:
    """Return each series' minimum ``cost``, change point weeks (``cuts``) and segment ``levels``.

    The cost is the sum of squared deviations from the segment means plus a penalty per change point.
    """

    def segment_batch(keys: pa.RecordBatch, units: np.ndarray) -> Iterator[list]:
        cost, is_change_point, levels = find_optimal_segmentation(units, params)
        is_segment_start = is_change_point | (np.arange(n_weeks) == 0)
        change_points = _to_list_array(
            is_change_point.nonzero()[1].astype(np.int32), is_change_point
        )
        yield [
            *keys.columns,
            cost / 1000**2,
            change_points,
            _to_list_array(levels[is_segment_start] / 1000, is_segment_start),
        ]

    schema = "rel_id string, basket string, cost double, cuts array<int>, levels array<double>"
    return _map_series(series_df, n_weeks, segment_batch, schema)


def compute_detection_rates(
    series_df: DataFrame, n_weeks: int, params: SplitRules, shifts: Sequence[float]
) -> DataFrame:
    """Return the number of ``series`` tested and their detection rates by ``basket`` and ``shift``.

    Permuting a series' weeks removes level shifts but preserves its noise, gaps and outliers. A
    shift of each size, in standard deviations, is then injected at a random week. ``alarm_rate`` is
    the fraction of series with any change point (the false positive rate at size 0), and
    ``found_rate`` is the fraction with a change point near the injected week. Random draws are
    seeded only by the series key. Constant series are excluded.
    """
    weeks = np.arange(n_weeks)
    n_positions = max(n_weeks - 2 * params.min_weeks + 1, 1)

    def run_trials(keys: pa.RecordBatch, units: np.ndarray) -> Iterator[list]:
        draws = _generate_splitmix64(keys["seed"].to_numpy(), n_weeks + 1)
        permuted = np.take_along_axis(units, draws[:, 1:].argsort(axis=1), axis=1)
        shift_week = params.min_weeks + (draws[:, :1] % np.uint64(n_positions)).astype(
            np.int64
        )
        step = units.std(axis=1, keepdims=True) * (weeks >= shift_week)
        has_variance = np.ptp(units, 1) > 0
        for shift in shifts:
            is_change_point = find_optimal_segmentation(
                permuted + shift * step, params
            ).opens
            is_detected = is_change_point & (
                np.abs(weeks - shift_week) <= DETECTION_TOLERANCE_WEEKS
            )
            shift_sizes = np.full(len(units), float(shift))
            yield [
                keys["basket"],
                shift_sizes,
                has_variance,
                is_change_point.any(axis=1),
                is_detected.any(axis=1),
            ]

    seeded_df = series_df.select(
        "basket", F.xxhash64("rel_id", "basket").alias("seed"), "weeks", "units"
    )
    schema = "basket string, shift double, varies boolean, alarm boolean, found boolean"
    trials_df = _map_series(seeded_df, n_weeks, run_trials, schema).where("varies")
    return trials_df.groupBy("basket", "shift").agg(
        F.count("*").alias("series"),
        F.avg(F.col("alarm").cast("int")).alias("alarm_rate"),
        F.avg(F.when(F.col("shift") != 0, F.col("found").cast("int"))).alias(
            "found_rate"
        ),
    )


def find_optimal_segmentation(values: np.ndarray, params: SplitRules) -> Segmentation:
    """Apply optimal partitioning (Jackson et al., 2005) to each row. Ties go to the longer segment."""
    n_series, n_weeks = values.shape
    centred = (values - values.mean(axis=1, keepdims=True)).T
    penalty = params.cut_cost * (centred**2).mean(axis=0)
    series_idx = np.arange(n_series)
    prefix_sums = np.vstack([np.zeros(n_series), centred.cumsum(axis=0)])

    # A segment reduces the squared error by sum**2 / length. For the weeks before each ``end``,
    # ``best_gain`` holds the maximum gain and ``best_start`` the start of the last segment.
    best_gain = np.zeros((n_weeks + 1, n_series))
    best_start = np.zeros((n_weeks + 1, n_series), np.int64)
    for end in range(params.min_weeks, n_weeks + 1):
        starts = np.r_[0, params.min_weeks : end - params.min_weeks + 1]
        gains = (
            best_gain[starts]
            + (prefix_sums[end] - prefix_sums[starts]) ** 2 / (end - starts)[:, None]
        )
        best_gain[end], best_start[end] = (
            gains.max(axis=0) - penalty,
            starts[gains.argmax(axis=0)],
        )

    is_change_point = np.zeros((n_series, n_weeks), bool)
    change_points = best_start[n_weeks]
    while change_points.any():
        is_change_point[series_idx, change_points] = change_points > 0
        change_points = best_start[change_points, series_idx]

    segment_ids = (is_change_point | (np.arange(n_weeks) == 0)).cumsum() - 1
    means = np.bincount(segment_ids, values.ravel()) / np.bincount(segment_ids)
    levels = means[segment_ids].reshape(values.shape)
    return Segmentation(
        ((values - levels) ** 2).sum(axis=1) + penalty * is_change_point.sum(axis=1),
        is_change_point,
        levels,
    )


def _map_series(
    series_df: DataFrame,
    n_weeks: int,
    batch_fn: Callable[[pa.RecordBatch, np.ndarray], Iterable[list]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch's key columns and dense units matrix (0 for missing weeks)."""
    column_names = StructType.fromDDL(schema).names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, BATCH_SERIES):
                chunk = batch.slice(offset, BATCH_SERIES)
                weeks = chunk["weeks"]
                units = np.zeros((chunk.num_rows, n_weeks))
                rows = np.repeat(np.arange(chunk.num_rows), weeks.value_lengths())
                units[rows, weeks.flatten()] = chunk["units"].flatten()
                for columns in batch_fn(chunk.drop_columns(["weeks", "units"]), units):
                    yield pa.record_batch(columns, column_names)

    return series_df.mapInArrow(process_batches, schema)


def _to_list_array(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, mask.sum(axis=1).cumsum()), values)


def _generate_splitmix64(seeds: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 64-bit integers per seed using SplitMix64."""
    steps = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = seeds.view(np.uint64)[:, None] + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(factor)
    return state
