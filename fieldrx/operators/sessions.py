"""Gap-based sessionization of calls.

Sorting all of a busy rep's calls in one task would not scale, so time is divided into buckets as
wide as the session gap. Calls in the same bucket always share a session and can be pre-aggregated.
The number of rows left to sort per key is then bounded by the number of time buckets.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(timestamp_col: str, gap: timedelta) -> Column:
    """Return the bucket index of a ``TIMESTAMP_NTZ`` column, using buckets of width ``gap``."""
    return F.expr(
        f"(`{timestamp_col}` - TIMESTAMP_NTZ '0001-01-01') div {_interval(gap)}"
    )


def number_sessions(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add ``session_no`` to rows that each span ``first_call`` to ``last_call``.

    A span extends the previous session if it overlaps it or starts at most ``gap`` after it ends.
    """
    window = Window.partitionBy(*keys).orderBy("first_call", "last_call")
    previous_end = F.max("last_call").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_call") > previous_end + F.expr(_interval(gap))
    flagged = spans.withColumn("_is_break", is_new_session)
    return flagged.withColumn("session_no", F.count_if("_is_break").over(window)).drop(
        "_is_break"
    )


def _interval(gap: timedelta) -> str:
    return f"INTERVAL '{gap.total_seconds()}' SECOND"
