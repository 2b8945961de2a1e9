"""Prescriber-level tables, bucketed so that reports can join them without a shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.privacy import PRIVACY_FLAG
from fieldrx.plans.call_plan.reports import recent_rx_summary
from fieldrx.plans.writers.detail import call_counts, ranked_detail
from fieldrx.session import run_concurrently
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import MART_INPUTS, TableSource, Tables
from fieldrx.storage import resolve_output_folder

BUCKET_ROWS = 1_000_000
MIN_BUCKETS = 8


def prescriber_mart(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the master, call plan and three weekly summaries co-bucketed, and join them by ID.

    Each table is shuffled once, on write. Reports that use this folder for their inputs and
    ``stored_dir`` then join without a shuffle, as does the result: every prescriber in the master
    with their unmasked call plan entry, rank, volumes and calls, or null where there is no match.
    """
    tables = Tables.of(spark, data)
    folder = resolve_output_folder(spark, output_dir)
    tables.require(*MART_INPUTS)
    buckets = buckets or compute_bucket_count(tables.prescribers.count())
    for name in MART_INPUTS:
        write_table(getattr(tables, name), f"{folder}/{name}.parquet", buckets=buckets)

    mart = tables.with_mart(folder)
    detail, calls, recent_rx = run_concurrently(
        spark,
        lambda: ranked_detail(spark, mart, settings, folder),
        lambda: call_counts(spark, mart, settings, folder),
        lambda: recent_rx_summary(spark, mart, settings, folder),
    )
    overview_df = mart.prescribers.select(
        "rel_id", "last_name", "specialty", PRIVACY_FLAG
    )
    for right_df in (
        mart.call_plan.select("rel_id", F.lit(True).alias("in_call_plan"), "decile"),
        detail.select(
            "rel_id", "territory", "territory_rank", "trend", "focus_trx", "market_trx"
        ),
        calls.select("rel_id", "calls", "last_call"),
        recent_rx.selectExpr(
            "rel_id", "trx AS quarter_trx", "last_week AS last_rx_week"
        ),
    ):
        overview_df = overview_df.join(right_df, "rel_id", "left")
    return overview_df.fillna({"in_call_plan": False})


def compute_bucket_count(prescriber_count: int) -> int:
    """Return a power-of-two bucket count, so it changes only when the master doubles in size."""
    return max(2 ** (prescriber_count // BUCKET_ROWS).bit_length(), MIN_BUCKETS)
