"""Call log topic analysis, deduplication and account matching."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.functions.periods import month_label
from fieldrx.functions.text import folded, null_if_empty, normalize_registry_number
from fieldrx.operators.joins import KeyFilter, flag_unknown, skew_safe_join
from fieldrx.operators.sessions import number_sessions, time_bucket
from fieldrx.settings import UNASSIGNED_CODE
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint, resolve_output_folder

TOPIC_COLUMNS = tuple(f"detail_{position}" for position in range(1, 11))

CLEANED_CALLS = "call_log_without_duplicates"


def detail_topic_mix(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each topic's call count, account count and mean position per territory and month.

    Topics are compared ignoring case and surrounding spaces, and only the first mention in a call
    is counted. ``lead_calls`` counts the calls where the topic was presented first.
    """
    calls = Tables.of(spark, data).call_log.where("call_date_time IS NOT NULL")
    call_topics = calls.fillna({"territory": UNASSIGNED_CODE}).select(
        "territory",
        month_label("call_date_time").alias("call_month"),
        "account_id",
        F.array(*map(folded, TOPIC_COLUMNS)).alias("topics"),
    )
    topics = call_topics.select("*", F.posexplode("topics").alias("at", "topic"))
    first_mentions = topics.where(
        F.array_position("topics", F.col("topic")) == F.col("at") + 1
    )
    return first_mentions.groupBy("territory", "call_month", "topic").agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("at") == 0).alias("lead_calls"),
        F.count_distinct("account_id").alias("accounts"),
        F.avg(F.col("at") + 1).alias("mean_position"),
    )


def duplicate_calls(
    spark: SparkSession,
    data: TableSource,
    output_dir: str | None = None,
    gap: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Write the deduplicated call log and return the duplicate calls.

    Calls are sessionized by rep and account: consecutive calls within ``gap`` of each other belong
    to the same visit. The first call of each visit is kept and the rest are duplicates.
    """
    call_log = Tables.of(spark, data).call_log
    session_keys = ["account_id", "rep_id"]
    calls = call_log.dropna(subset=[*session_keys, "call_date_time"]).select(
        *session_keys,
        "call_id",
        "call_date_time",
        time_bucket("call_date_time", gap).alias("slot"),
    )
    time_buckets = calls.groupBy(*session_keys, "slot").agg(
        F.min(F.struct("call_date_time", "call_id")).alias("first"),
        F.max("call_date_time").alias("last_call"),
        F.count("*").alias("calls"),
    )
    intervals = time_buckets.withColumn("first_call", F.col("first.call_date_time"))
    visit_window = Window.partitionBy(*session_keys, "session_no")
    visits = number_sessions(intervals, session_keys, gap).select(
        *session_keys,
        "slot",
        F.min("first").over(visit_window).alias("kept"),
        F.sum("calls").over(visit_window).alias("visit_size"),
    )

    repeated_calls = skew_safe_join(
        calls, visits.where("visit_size > 1"), [*session_keys, "slot"], "inner"
    )
    duplicates = repeated_calls.where("call_id <> kept.call_id").selectExpr(
        "call_id",
        "kept.call_id AS kept_call_id",
        "bigint(call_date_time - kept.call_date_time) AS seconds_after",
        "visit_size",
    )
    duplicate_filter = KeyFilter(duplicates, ["call_id"])
    path = f"{resolve_output_folder(spark, output_dir)}/{CLEANED_CALLS}"
    write_table(duplicate_filter.excluding(call_log), path)
    return duplicate_filter.rows


def call_account_matching(
    spark: SparkSession, data: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Match each call to a prescriber by account ID, falling back to NPI, then name and ZIP.

    A rule is skipped if it matches multiple prescribers. Calls that remain unmatched are written
    out for manual review.
    """
    tables = Tables.of(spark, data)
    calls = tables.call_log
    prescribers = tables.prescribers
    flagged_calls = flag_unknown(
        calls, "account_id", prescribers.select("rel_id"), "is_unknown"
    )
    needs_fallback = F.col("is_unknown") | F.col("account_id").isNull()
    account_matches = flagged_calls.where(~needs_fallback).selectExpr(
        "call_id", "account_id AS rel_id", "'account' AS matched_by"
    )

    rules = {
        "npi": ([normalize_registry_number("npi")], [normalize_registry_number("npi")]),
        "name_zip": (
            [
                folded("attendee_first_name"),
                folded("attendee_last_name"),
                null_if_empty("zip_code"),
            ],
            [folded("first_name"), folded("last_name"), null_if_empty("zip")],
        ),
    }
    fallback_calls = flagged_calls.where(needs_fallback)
    for rule, (call_key, prescriber_key) in rules.items():
        fallback_calls = _with_unique_match(
            fallback_calls, call_key, prescribers, prescriber_key, f"by_{rule}"
        )
    fallback_calls = checkpoint(
        fallback_calls.withColumn(
            "rel_id", F.coalesce(*(f"by_{rule}" for rule in rules))
        )
    )

    unmatched_calls = fallback_calls.where("rel_id IS NULL").select(*calls.columns)
    write_table(
        unmatched_calls, f"{resolve_output_folder(spark, output_dir)}/unmatched_calls"
    )
    rule_labels = (F.when(F.col(f"by_{rule}").isNotNull(), rule) for rule in rules)
    return account_matches.union(
        fallback_calls.select(
            "call_id", "rel_id", F.coalesce(*rule_labels, F.lit("none"))
        )
    )


def _with_unique_match(
    calls: DataFrame,
    call_key: Sequence[Column],
    prescribers: DataFrame,
    prescriber_key: Sequence[Column],
    output_column: str,
) -> DataFrame:
    """Add the matching prescriber's ID as ``output_column``, or null if there is no unique match."""
    join_keys = [f"_key_{i}" for i in range(len(call_key))]
    by_key = (
        prescribers.withColumns(dict(zip(join_keys, prescriber_key)))
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
    )
    candidates = by_key.agg(
        F.min("rel_id").alias(output_column), F.count("*").alias("holders")
    )
    keyed_calls = calls.withColumns(dict(zip(join_keys, call_key)))
    return skew_safe_join(
        keyed_calls, candidates.where("holders = 1").drop("holders"), join_keys
    ).drop(*join_keys)
