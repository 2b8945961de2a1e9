"""Prescriber-level tables that feed the writer reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double
from fieldrx.functions.naming import heading_month
from fieldrx.operators.calls import count_calls
from fieldrx.operators.layout import WRITER_TEMPLATE
from fieldrx.operators.privacy import PRIVACY_FLAG
from fieldrx.operators.volumes import compute_monthly_volume, compute_prescriber_volumes
from fieldrx.operators.writers import with_hierarchy_ranks, align_volumes, rank_detail
from fieldrx.settings import DEFAULTS, LEVELS, Settings
from fieldrx.sinks.tables import overwrite_week
from fieldrx.sources.buckets import repartition_by_bucket
from fieldrx.sources.calendar import month_labels
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import resolve_output_folder


def build_volumes(tables: Tables, settings: Settings) -> DataFrame:
    tables.require("rx_facts", "prescribers", "zip_alignment")
    volumes = repartition_by_bucket(
        compute_prescriber_volumes(tables.rx_facts, settings), tables.buckets
    )
    return align_volumes(volumes, tables.prescribers, tables.zip_alignment, settings)


def build_ranks(tables: Tables, settings: Settings) -> DataFrame:
    """Return only the areas, privacy flag, ``focus_trx`` and ranks of each market writer."""
    volumes = build_volumes(tables, settings).select(
        "rel_id", *LEVELS, PRIVACY_FLAG, "focus_trx"
    )
    return with_hierarchy_ranks(cast_decimals_to_double(volumes))


def build_detail(tables: Tables, settings: Settings) -> DataFrame:
    return rank_detail(build_volumes(tables, settings), settings)


def build_call_counts(tables: Tables, settings: Settings) -> DataFrame:
    return count_calls(
        tables.call_log,
        settings.quarter,
        F.count_distinct("rep_id").alias("reps"),
        F.min("call_date_time").alias("first_call"),
        F.max("call_date_time").alias("last_call"),
    )


def ranked_detail(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each market writer's yearly and monthly volumes, share, trends and ranks.

    All writer reports are derived from this table. It is unmasked, so it is for head office use
    only.
    """
    tables = Tables.of(spark, data)
    path = f"{resolve_output_folder(spark, output_dir)}/ranked_detail"
    detail = build_detail(tables, settings)
    return overwrite_week(detail, path, settings.data_week, buckets=tables.buckets)


def call_counts(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each account's call count and distinct rep count for the last quarter.

    Also records the first and last call timestamps. Accounts missing from the prescriber master
    are included. This table supplies the ``calls`` column of the writer sheets.
    """
    tables = Tables.of(spark, data)
    path = f"{resolve_output_folder(spark, output_dir)}/call_counts"
    counts = build_call_counts(tables, settings)
    return overwrite_week(counts, path, settings.data_week, buckets=tables.buckets)


def labelled_month_volumes(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each prescriber's focus volume for every month heading of the writer sheet.

    The template defines months as offsets from the latest one. This resolves each heading to its
    calendar month and volume for the current data week.
    """
    tables = Tables.of(spark, data)
    settings = replace(settings, report_months=month_labels(tables.report_months))
    template = tables.report_templates.where(F.col("template_name") == WRITER_TEMPLATE)
    headings = template.select(
        F.posexplode("header_cells").alias("position", "cell")
    ).select(
        (F.col("position") + 1).cast("long").alias("column_no"),
        heading_month(F.col("cell"), settings).alias("month"),
    )
    wide_volumes = compute_monthly_volume(tables.rx_facts, settings).toDF(
        "rel_id", *settings.months
    )
    volumes = wide_volumes.unpivot("rel_id", None, "month", "focus_trx")
    heading = F.concat_ws(" ", F.lit(settings.focus_label), "month").alias("heading")
    return volumes.join(headings, "month").select(
        "rel_id", "column_no", heading, "focus_trx"
    )
