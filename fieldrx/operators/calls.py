"""Aggregate sales calls into counts per account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.periods import Period


def get_account_calls(
    call_log_df: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return calls with a non-null account and timestamp, adding ``rel_id`` and ``call_date``.

    Calls are included regardless of status.
    """
    calls_df = call_log_df.where(
        "account_id IS NOT NULL AND call_date_time IS NOT NULL"
    )
    if period:
        calls_df = calls_df.where(period.covers("call_date_time"))
    return calls_df.selectExpr(
        "*", "account_id AS rel_id", "date(call_date_time) AS call_date"
    )


def count_calls(
    call_log_df: DataFrame, period: Period, *agg_exprs: Column
) -> DataFrame:
    """Return the ``calls`` count and any ``agg_exprs`` for each ``rel_id`` called in the period."""
    by_account = get_account_calls(call_log_df, period).groupBy("rel_id")
    return by_account.agg(F.count("*").alias("calls"), *agg_exprs)


def join_call_counts(df: DataFrame, call_counts_df: DataFrame) -> DataFrame:
    """Left-join the ``calls`` column, which is null for prescribers with no calls."""
    return df.join(call_counts_df.select("rel_id", "calls"), "rel_id", "left")
