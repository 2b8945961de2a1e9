"""Reports on call-plan targets and their recent prescribing activity.

If ``stored_dir`` is set to the output directory of ``recent_rx_summary``, a report reads that
table instead of the fact table.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double
from fieldrx.operators.geography import (
    AREA_NAME,
    filter_geography,
    get_primary_care_areas,
)
from fieldrx.operators.targets import (
    ACTIVITY_COLUMNS,
    CALL_PLAN_COLUMNS,
    NATIONAL,
    build_call_plan_rows,
    join_recent_rx,
    mask_targets,
    project_call_plan,
)
from fieldrx.operators.volumes import compute_recent_activity
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import read_week, overwrite_week
from fieldrx.sources.buckets import repartition_by_bucket
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import resolve_output_folder


def recent_rx_summary(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each prescriber's focus activity for the last quarter, with their primary-care area.

    The call-plan reports are derived from this table. ``first_week`` and ``last_week`` are the end
    dates of the earliest and latest weeks with positive volume. IDs that are unmatched in the
    prescriber master or ZIP alignment are kept with a null area. No masking is applied.
    """
    tables = Tables.of(spark, data)
    tables.require("rx_facts", "prescribers", "zip_alignment_pcp")
    aligned_prescribers = tables.prescribers.join(
        tables.zip_alignment_pcp, "zip", "left"
    )
    summary = compute_recent_activity(tables.rx_facts, settings).join(
        aligned_prescribers, "rel_id", "left"
    )
    summary = summary.select(
        "rel_id",
        "trx",
        "nrx",
        "first_week",
        "last_week",
        F.col("zip").alias("zip_code"),
        "territory",
        "district",
        "trx_this_week",
    )
    path = f"{resolve_output_folder(spark, output_dir)}/recent_rx_summary"
    return overwrite_week(
        cast_decimals_to_double(summary),
        path,
        settings.data_week,
        buckets=tables.buckets,
    )


def call_plan_report(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Return the national list of call-plan targets, sorted by recent volume descending.

    ``trx`` is the last quarter's focus volume, or null if there are no focus facts. Ties are broken
    by decile, then territory and name. ``row_no`` is the sheet row number, starting at 2. Metrics
    for restricted targets are shown unless ``strict_privacy`` is set.
    """
    targets = build_targets(Tables.of(spark, data), settings, stored_dir)
    return build_call_plan_rows(targets, [NATIONAL]).drop(*AREA_NAME)


def call_plan_area_reports(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Split the national list into one sheet per district and territory in the current alignment.

    Targets are assigned to the areas in the call plan, regardless of ZIP. Each sheet preserves the
    national sort order and numbers its rows starting at 2.
    """
    tables = Tables.of(spark, data)
    rows = build_call_plan_rows(
        build_targets(tables, settings, stored_dir), ["district", "territory"]
    )
    aligned_rows = filter_geography(
        rows, get_primary_care_areas(tables.zip_alignment_pcp)
    )
    return aligned_rows.select(
        "area_level", "rel_id", "area_name", "row_no", *CALL_PLAN_COLUMNS
    )


def strict_privacy_call_plan(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Return the national list with prescribing activity masked for restricted targets.

    A target is restricted if flagged in either the call plan or the prescriber master. Its metrics
    are masked before sorting, so it sorts with the inactive targets and its position leaks nothing.
    """
    strict_settings = replace(settings, strict_privacy=True)
    targets = build_targets(Tables.of(spark, data), strict_settings, stored_dir)
    rows = build_call_plan_rows(
        targets, [NATIONAL], ["restricted", "long_decile", *ACTIVITY_COLUMNS]
    )
    return rows.drop(*AREA_NAME)


def build_targets(
    tables: Tables, settings: Settings, stored_dir: str | None = None
) -> DataFrame:
    if stored_dir:
        recent_rx = read_week(
            tables.spark, f"{stored_dir}/recent_rx_summary", settings.data_week
        )
    else:
        tables.require("rx_facts", "call_plan")
        recent_rx = repartition_by_bucket(
            compute_recent_activity(tables.rx_facts, settings), tables.buckets
        )
    targets = join_recent_rx(project_call_plan(tables.call_plan), recent_rx)
    return (
        mask_targets(targets, tables.prescribers)
        if settings.strict_privacy
        else targets
    )
