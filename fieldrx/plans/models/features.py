"""Point-in-time prescriber features at each quarter end, with next-quarter outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.amounts import to_thousandths
from fieldrx.functions.periods import Period, is_on_or_before
from fieldrx.functions.products import is_focus, is_one_of
from fieldrx.operators.calls import get_account_calls
from fieldrx.settings import Settings
from fieldrx.sources.tables import Tables

# Each metric sums one activity type over a range of lags; lag 0 is the quarter ending at the cutoff.
HISTORY = {
    "focus_month": ("late_focus", "= 0"),
    "focus_quarter": ("focus", "= 0"),
    "focus_half_year": ("focus", "BETWEEN 0 AND 1"),
    "focus_year": ("focus", "BETWEEN 0 AND 3"),
    "rival_quarter": ("rival", "= 0"),
    "rival_year": ("rival", "BETWEEN 0 AND 3"),
    "other_year": ("other", "BETWEEN 0 AND 3"),
    "calls_month": ("late_calls", "= 0"),
    "calls_quarter": ("calls", "= 0"),
    "calls_half_year": ("calls", "BETWEEN 0 AND 1"),
    "past_scripts": ("scripts", ">= 0"),
}
OUTCOMES = {
    "next_scripts": ("scripts", "= -1"),
    "next_trx": ("focus", "= -1"),
    "next_calls": ("calls", "= -1"),
}
FEATURES = (*(f"log_{name}" for name in HISTORY), "tier", "planned", "decile")

MIDDLE_TIER = 2.5
LATE_DAYS = 28


def build_prescriber_snapshots(
    tables: Tables, settings: Settings, cutoffs: Sequence[int]
) -> DataFrame:
    """Build one row per prescriber and ``cutoff``, the number of quarters before the data week.

    ``HISTORY``, ``FEATURES`` and ``specialty`` use only rows dated up to the cutoff. ``OUTCOMES``
    cover the following quarter and must never be used as features, as that would leak the target.
    """
    metrics = HISTORY | OUTCOMES
    cutoff_col = F.explode(F.lit(list(cutoffs))).alias("cutoff")
    agg_exprs = (
        F.expr(
            f"sum(if(quarter - cutoff {lag_filter}, {activity}, 0)) / 1000 AS {name}"
        )
        for name, (activity, lag_filter) in metrics.items()
    )
    quarterly_activity = _aggregate_quarterly_activity(
        tables, settings, oldest=max(cutoffs) + 4
    )
    plan = tables.call_plan.selectExpr("rel_id", "1D AS planned", "decile")
    profiles = tables.prescribers.select("rel_id", "specialty", "tier").join(
        plan, "rel_id", "left"
    )

    # The join output is already partitioned by prescriber, so the rows exploded per cutoff are
    # aggregated without another shuffle.
    return (
        profiles.repartition("rel_id")
        .join(quarterly_activity, "rel_id", "left")
        .select("*", cutoff_col)
        .groupBy(*profiles.columns, "cutoff")
        .agg(*agg_exprs)
        .fillna({"tier": MIDDLE_TIER})
        .fillna(0)
        .selectExpr(
            "*", *(f"log1p(greatest({name}, 0)) AS log_{name}" for name in HISTORY)
        )
    )


def _aggregate_quarterly_activity(
    tables: Tables, settings: Settings, oldest: int
) -> DataFrame:
    """Sum facts and calls in thousandths per prescriber and quarter, capping lags at ``oldest``."""
    quarter_days = 7 * settings.quarter_weeks
    lookback = Period.weeks_ending(settings.data_week, oldest * settings.quarter_weeks)
    focus = is_focus(settings)
    in_scope = lookback.covers("rx_date") | (
        focus & is_on_or_before("rx_date", settings.data_week)
    )
    facts = tables.rx_facts.where(in_scope).select(
        "rel_id",
        F.col("rx_date").alias("day"),
        "product",
        to_thousandths("trx").alias("units"),
    )
    calls = get_account_calls(tables.call_log, lookback).selectExpr(
        "rel_id", "call_date AS day", "true AS is_call", "1000L AS units"
    )

    age_days = F.datediff(F.lit(settings.data_week), "day")
    is_call = F.col("is_call")
    in_last_month = age_days % quarter_days < LATE_DAYS
    activity_filters = {
        "focus": focus,
        "late_focus": focus & in_last_month,
        "scripts": focus & (F.col("units") > 0),
        "rival": is_one_of(settings.rival_products),
        "other": ~is_one_of(settings.market_products),
        "calls": is_call,
        "late_calls": is_call & in_last_month,
    }
    quarter = F.least(F.floor(age_days / quarter_days), F.lit(oldest)).alias("quarter")
    events = facts.unionByName(calls, allowMissingColumns=True).dropna(subset="rel_id")
    return events.groupBy("rel_id", quarter).agg(
        *(
            F.sum(F.when(condition, F.col("units"))).alias(name)
            for name, condition in activity_filters.items()
        )
    )
