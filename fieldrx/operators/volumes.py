"""Aggregations over prescription facts.

Every operator here aggregates before any join. Partial aggregation combines a hot prescriber's
rows within each task, so shuffle size is not affected by skew in the prescriber ids.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.amounts import sum_fact_counts, from_thousandths, to_thousandths
from fieldrx.functions.periods import Period, week_ending
from fieldrx.functions.products import is_focus, is_one_of
from fieldrx.settings import Settings
from fieldrx.sources.schemas import FACT_MONTH


def filter_facts(
    rx: DataFrame, products: Iterable[str], period: Period | None = None
) -> DataFrame:
    """Filter facts by product and, optionally, by period."""
    facts = rx.where(is_one_of(products))
    return filter_by_periods(facts, period) if period else facts


def filter_by_periods(rx: DataFrame, *periods: Period) -> DataFrame:
    """Filter facts to any of the given periods, pruning month partitions when present."""
    if FACT_MONTH in rx.columns:
        month = F.col(FACT_MONTH).cast("string")
        month_filters = (
            month.between(f"{p.first:%Y%m}", f"{p.last:%Y%m}") for p in periods
        )
        rx = rx.where(reduce(Column.__or__, month_filters, F.lit(False)))
    return rx.where(
        reduce(Column.__or__, (p.covers("rx_date") for p in periods), F.lit(False))
    )


def filter_market_facts(
    rx: DataFrame, settings: Settings, period: Period | None = None
) -> DataFrame:
    return filter_facts(rx, settings.market_products, period)


def filter_focus_facts(
    rx: DataFrame, settings: Settings, period: Period | None = None
) -> DataFrame:
    return filter_facts(rx, [settings.focus_product], period)


def compute_focus_totals(
    rx: DataFrame, settings: Settings, period: Period
) -> DataFrame:
    """Compute ``focus_trx`` for each ``rel_id`` with a focus fact in the period."""
    return (
        filter_focus_facts(rx, settings, period)
        .groupBy("rel_id")
        .agg(sum_fact_counts().alias("focus_trx"))
    )


def compute_weekly_totals(facts: DataFrame, settings: Settings) -> DataFrame:
    """Sum ``trx`` by prescriber and ``week_ending``."""
    week = week_ending("rx_date", settings.data_week).alias("week_ending")
    valid_facts = facts.where("rel_id IS NOT NULL AND rx_date IS NOT NULL")
    return valid_facts.groupBy("rel_id", week).agg(sum_fact_counts().alias("trx"))


def compute_conditional_totals(
    facts: DataFrame,
    conditions: Mapping[str, Column],
    keys: Sequence[str] = ("rel_id",),
    decimals: Collection[str] = (),
    **measures: Column,
) -> DataFrame:
    """Sum ``trx`` for each named condition (null if no fact matches) and add any extra ``measures``.

    Pivoting weeks or products into columns keeps the result partitioned by prescriber, so the
    facts are shuffled once and a later join on ``rel_id`` does not shuffle them again.

    Totals are doubles, except those named in ``decimals``, which stay exact for further summing.
    """
    sums = {
        name: F.sum(F.when(condition, F.col("_units")))
        for name, condition in conditions.items()
    }
    grouped = facts.withColumn("_units", to_thousandths("trx")).groupBy(*keys)
    totals = grouped.agg(
        *(expr.alias(name) for name, expr in (sums | measures).items())
    )
    amount_exprs = (from_thousandths(name, name in decimals) for name in conditions)
    return totals.selectExpr(*keys, *amount_exprs, *measures)


def compute_product_totals(
    rx: DataFrame, products: Sequence[str], period: Period
) -> DataFrame:
    """Build a ``by_product`` map per prescriber, from each of ``products`` to its ``trx``."""
    conditions = {
        f"trx_{i}": F.col("product") == code for i, code in enumerate(products)
    }
    totals = compute_conditional_totals(filter_facts(rx, products, period), conditions)
    by_product = F.map_from_arrays(F.lit(list(products)), F.array(*conditions))
    return totals.select("rel_id", by_product.alias("by_product"))


def explode_written_products(df: DataFrame) -> DataFrame:
    """Explode ``by_product`` into one row per ``product`` with positive ``trx``."""
    exploded = df.select("*", F.explode_outer("by_product").alias("product", "trx"))
    return exploded.where(F.col("trx") > 0).drop("by_product")


def compute_prescriber_volumes(rx: DataFrame, settings: Settings) -> DataFrame:
    """Compute all writer report volumes for each id with a market fact in the year.

    Includes focus and market totals for the year and its last quarter, and focus totals for
    the data week and each report month. Spark prunes any aggregates that the caller does not
    use.
    """
    is_focus_product = is_focus(settings)
    months = settings.months.values()
    in_year = settings.year.covers("rx_date")
    in_quarter = settings.quarter.covers("rx_date")
    trend_conditions = {
        "focus_trx": is_focus_product & in_year,
        "market_trx": in_year,
        "focus_quarter": is_focus_product & in_quarter,
        "market_quarter": in_quarter,
    }
    conditions = trend_conditions | {
        "focus_trx_this_week": is_focus_product & settings.week.covers("rx_date")
    }
    for name, month in zip(settings.month_columns, months):
        conditions[name] = is_focus_product & month.covers("rx_date")

    # At month end, the twelve-month window starts slightly earlier than the 52-week window.
    facts = filter_market_facts(rx, settings, Period.spanning(settings.year, *months))
    totals = compute_conditional_totals(facts, conditions, decimals=trend_conditions)
    return totals.dropna(subset="market_trx").fillna(0)


def compute_monthly_volume(rx: DataFrame, settings: Settings) -> DataFrame:
    """Compute monthly focus totals for each prescriber with a focus fact in any report month."""
    months = dict(zip(settings.month_columns, settings.months.values()))
    facts = filter_focus_facts(rx, settings, Period.spanning(*months.values())).dropna(
        subset="rel_id"
    )
    totals = compute_conditional_totals(
        facts, {name: m.covers("rx_date") for name, m in months.items()}
    )
    return totals.dropna(how="all", subset=list(months)).fillna(0)


def compute_recent_activity(rx: DataFrame, settings: Settings) -> DataFrame:
    """Compute each prescriber's last-quarter focus totals and first and last week with positive volume."""
    weeks = {
        f"week_{offset}": settings.weeks_earlier(offset).week
        for offset in range(settings.quarter_weeks)
    }
    totals = compute_conditional_totals(
        filter_focus_facts(rx, settings, settings.quarter).where("rel_id IS NOT NULL"),
        {"trx": F.lit(True)}
        | {name: week.covers("rx_date") for name, week in weeks.items()},
        nrx=sum_fact_counts("nrx"),
    )
    active_weeks = F.array(
        *(F.when(F.col(name) > 0, week.last) for name, week in weeks.items())
    )
    return totals.select(
        "rel_id",
        "trx",
        "nrx",
        F.array_min(active_weeks).alias("first_week"),
        F.array_max(active_weeks).alias("last_week"),
        F.coalesce("week_0", F.lit(0)).alias("trx_this_week"),
    )
