"""Process the vendor's change data capture (CDC) feed for the prescriber master.

Updates apply as of their ``effective_date`` regardless of arrival time, so results are unaffected
by out-of-order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.operators.ranking import first_per_key


def update_rejection_reason() -> Column:
    """Return an update's rejection reason, or null if the update is valid."""
    is_known_type = F.coalesce(
        F.col("change_type").isin("upsert", "delete"), F.lit(False)
    )
    is_undated = F.col("effective_date").isNull()
    return F.when(is_undated, "no_effective_date").when(
        ~is_known_type, "unknown_change_type"
    )


def get_valid_updates(updates_df: DataFrame) -> DataFrame:
    """Return valid updates, replacing ``change_type`` with an ``is_deleted`` flag."""
    valid_df = updates_df.where(update_rejection_reason().isNull())
    return valid_df.withColumn("is_deleted", F.col("change_type") == "delete").drop(
        "change_type"
    )


def invalid_updates(updates_df: DataFrame) -> DataFrame:
    return updates_df.withColumn("problem", update_rejection_reason()).dropna(
        subset="problem"
    )


def as_initial_records(prescribers_df: DataFrame) -> DataFrame:
    """Convert master rows to undated updates, which any dated update supersedes."""
    return prescribers_df.selectExpr(
        "*",
        "bigint(NULL) AS update_id",
        "date(NULL) AS effective_date",
        "false AS is_deleted",
    )


def deciding_records(records: DataFrame) -> DataFrame:
    """Return each prescriber's latest record by effective date, which may be a deletion."""
    return first_per_key(
        records, ["rel_id"], [F.desc("effective_date"), F.desc("update_id")]
    )


def build_prescriber_versions(
    prescribers_df: DataFrame, updates_df: DataFrame, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history: one row per prescriber and interval of unchanged ``tracked_cols``.

    ``valid_from`` is inclusive (null: from the beginning) and ``valid_to`` is exclusive (null: still
    current). Updates are first deduplicated to one per prescriber per day, so the number of days
    bounds the size of each window partition.
    """
    columns = ["rel_id", "effective_date", "update_id", "is_deleted", *tracked_cols]
    dedup_keys = ["rel_id", "effective_date"]
    daily_df = first_per_key(
        get_valid_updates(updates_df).select(*columns),
        dedup_keys,
        [F.desc("update_id")],
    )
    states_df = (
        as_initial_records(prescribers_df).select(*columns).unionByName(daily_df)
    )
    states_df = states_df.withColumn(
        "state", F.when(~F.col("is_deleted"), F.struct(*tracked_cols))
    )

    history_window = Window.partitionBy("rel_id").orderBy("effective_date")
    return (
        states_df.withColumn("before", F.lag("state").over(history_window))
        .where(~F.col("state").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.lead("effective_date").over(history_window))
        .where(~F.col("is_deleted"))
        .select(
            "rel_id",
            F.row_number().over(history_window).cast("long").alias("version_no"),
            *tracked_cols,
            F.col("effective_date").alias("valid_from"),
            "valid_to",
        )
    )
