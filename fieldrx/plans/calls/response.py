"""Prescribing activity before and after sales calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, sum_fact_counts, total
from fieldrx.functions.periods import is_on_or_before
from fieldrx.functions.products import is_focus
from fieldrx.operators.calls import get_account_calls
from fieldrx.operators.joins import join_within_days, skew_safe_join
from fieldrx.operators.volumes import filter_focus_facts, filter_market_facts
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sources.tables import TableSource, Tables


def last_call_before_adoption(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each writer's first focus prescription date, latest prior call and prior call count.

    Calls are pre-aggregated by account and day, which limits join fan-out to the number of days.
    """
    tables = Tables.of(spark, data)
    prescriptions = filter_focus_facts(tables.rx_facts, settings).where(
        F.col("trx") > 0
    )
    by_writer = prescriptions.where(
        is_on_or_before("rx_date", settings.data_week)
    ).groupBy("rel_id")
    adopters = by_writer.agg(F.min("rx_date").alias("first_rx_date")).dropna(
        subset="rel_id"
    )
    by_day = get_account_calls(tables.call_log).groupBy("account_id", "call_date")
    daily_calls = by_day.agg(
        F.count("*").alias("calls"),
        F.max(F.struct("call_date_time", "call_id", "rep_id")).alias("last"),
    )

    is_prior_call = F.expr("account_id = rel_id AND call_date < first_rx_date")
    by_adopter = adopters.join(daily_calls, is_prior_call, "left").groupBy(
        "rel_id", "first_rx_date"
    )
    return by_adopter.agg(
        total("calls").alias("calls_before"), F.max("last").alias("last")
    ).select(
        "rel_id",
        "first_rx_date",
        "calls_before",
        "last.call_id",
        "last.rep_id",
        F.datediff("first_rx_date", F.col("last.call_date_time").cast("date")).alias(
            "days_to_rx"
        ),
    )


def call_response_windows(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    days: int = 28,
) -> DataFrame:
    """Return the account's focus and market volume in the windows before and after each call.

    Volumes are computed from daily totals once per account and day, then joined back to the calls.
    ``is_complete`` indicates whether the post-call window has ended by the data week.
    """
    tables = Tables.of(spark, data)
    visit_keys = ["rel_id", "call_date"]
    calls = get_account_calls(tables.call_log).select("call_id", *visit_keys)
    daily_volumes = (
        filter_market_facts(tables.rx_facts, settings)
        .groupBy("rel_id", "rx_date")
        .agg(
            sum_fact_counts("trx", is_focus(settings)).alias("focus"),
            sum_fact_counts().alias("market"),
        )
    )
    visits = calls.select(*visit_keys).distinct()
    rx_in_window = join_within_days(
        visits, daily_volumes, "rel_id", "call_date", "rx_date", (-days, days)
    )

    period_conditions = {
        "before": F.col("days_after") < 0,
        "after": F.col("days_after") > 0,
    }
    aggregations = {
        f"{basket}_{period}": total(basket, condition)
        for basket in ("focus", "market")
        for period, condition in period_conditions.items()
    }
    volumes = rx_in_window.groupBy(*visit_keys).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    responses = skew_safe_join(
        calls, cast_decimals_to_double(volumes), visit_keys
    ).fillna(0.0)
    return responses.select(
        "call_id",
        F.col("rel_id").alias("account_id"),
        "call_date",
        *aggregations,
        (F.date_add("call_date", days) <= settings.data_week).alias("is_complete"),
    )
