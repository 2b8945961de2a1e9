"""Change point detection to separate sustained shifts in prescribing volume from weekly noise."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import classify_trend
from fieldrx.functions.periods import Period
from fieldrx.functions.products import is_focus
from fieldrx.operators.change_points import (
    SplitRules,
    compute_detection_rates,
    find_change_points,
    build_weekly_series,
)
from fieldrx.operators.volumes import filter_market_facts, compute_prescriber_volumes
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import overwrite_week
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)

# Sizes of the injected level shifts, in standard deviations of a series' weekly values.
SHIFTS = (0.0, 0.5, 1.0, 2.0)


def volume_change_points(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    rules: SplitRules = SplitRules(),
) -> DataFrame:
    """Detect level shifts in each prescriber's weekly focus and market volume over two years.

    Each series is segmented to minimize ``cost``, with a penalty per change point. ``change_weeks``
    lists the end date of the first week of each new segment, and the levels are the weekly means
    of the last two segments. No masking is applied. The false-alarm rate of ``rules`` on the same
    series is logged and written out (see ``change_point_quality``).
    """
    series = checkpoint(_build_series(Tables.of(spark, data), settings))
    rates = compute_detection_rates(series, _history_weeks(settings), rules, SHIFTS)
    path = f"{resolve_output_folder(spark, output_dir)}/change_point_quality"
    for row in sorted(overwrite_week(rates, path, settings.data_week).collect()):
        logger.info("Change points in shuffled series: %s", row.asDict())

    change_weeks = F.transform(
        "cuts", lambda week_index: _week_end_date(week_index, settings).cast("string")
    )
    return find_change_points(series, _history_weeks(settings), rules).select(
        "rel_id",
        "basket",
        "cost",
        F.size("cuts").alias("change_count"),
        F.array_join(change_weeks, ",").alias("change_weeks"),
        _level_at(-1).alias("current_level"),
        _level_at(-2).alias("previous_level"),
    )


def change_point_quality(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    rules: SplitRules = SplitRules(),
    shifts: Sequence[float] = SHIFTS,
) -> DataFrame:
    """Estimate the false-alarm and detection rates of ``volume_change_points``.

    Each series is tested with its weeks randomly permuted and a level shift of ``shift`` standard
    deviations injected. At shift 0, ``alarm_rate`` is the false-alarm rate. ``found_rate`` is the
    fraction of injected shifts located to within four weeks. Use the results to tune ``rules``.
    """
    series = _build_series(Tables.of(spark, data), settings)
    return compute_detection_rates(series, _history_weeks(settings), rules, shifts)


def trend_evidence(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    rules: SplitRules = SplitRules(),
) -> DataFrame:
    """Check whether a change point supports the reported trend for each prescriber and basket.

    ``evidence`` is ``rise`` or ``fall`` if the latest change point, ``changed_in``, splits the year
    used for the trend, and ``none`` otherwise. ``is_confirmed`` is true if the evidence matches the
    trend: ``rise`` for Growing, ``fall`` for Declining or Gone, and ``none`` for Flat.
    """
    tables = Tables.of(spark, data)
    trend_columns = (
        classify_trend(f"{b}_quarter", f"{b}_trx", settings).alias(b)
        for b in _basket_conditions(settings)
    )
    trends = compute_prescriber_volumes(tables.rx_facts, settings).select(
        "rel_id", *trend_columns
    )
    change_points = find_change_points(
        _build_series(tables, settings), _history_weeks(settings), rules
    )
    latest_changes = change_points.withColumn(
        "changed_in", _week_end_date(F.array_max("cuts"), settings)
    )

    direction = F.when(_level_at(-1) > _level_at(-2), "rise").otherwise("fall")
    evidence_period = Period.weeks_ending(settings.data_week, settings.year_weeks - 1)
    evidence = F.when(evidence_period.covers("changed_in"), direction).otherwise("none")
    expected = F.expr("decode(trend, 'Growing', 'rise', 'Flat', 'none', 'fall')")
    trends_with_changes = trends.unpivot("rel_id", None, "basket", "trend").join(
        latest_changes, ["rel_id", "basket"]
    )
    return trends_with_changes.select(
        "rel_id",
        "basket",
        "trend",
        "changed_in",
        evidence.alias("evidence"),
        (evidence == expected).alias("is_confirmed"),
    )


def _build_series(tables: Tables, settings: Settings) -> DataFrame:
    facts = filter_market_facts(tables.rx_facts, settings, _history_period(settings))
    return build_weekly_series(
        facts, _basket_conditions(settings), _history_period(settings)
    )


def _basket_conditions(settings: Settings) -> dict[str, Column]:
    return {"focus": is_focus(settings), "market": F.lit(True)}


def _history_weeks(settings: Settings) -> int:
    return 2 * settings.year_weeks


def _history_period(settings: Settings) -> Period:
    return Period.weeks_ending(settings.data_week, _history_weeks(settings))


def _week_end_date(week_index: Column, settings: Settings) -> Column:
    return F.date_add(F.lit(_history_period(settings).first), 7 * week_index + 6)


def _level_at(index: int) -> Column:
    return F.try_element_at("levels", F.lit(index))
