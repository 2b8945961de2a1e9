"""Intermediate steps of the writer reports, exposed separately to trace how a metric is derived.

These results are unmasked, so they are for head office use only.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import (
    cast_decimals_to_double,
    market_share,
    classify_trend,
)
from fieldrx.operators import volumes
from fieldrx.operators.cohorts import ADDRESS, resolve_address
from fieldrx.operators.geography import (
    AREA_NAME,
    align_prescribers,
    build_area_hierarchy,
    explode_areas,
)
from fieldrx.operators.privacy import (
    PRIVACY_FLAG,
    is_prominent,
    is_restricted,
    is_visible,
)
from fieldrx.operators.writers import is_active_writer, is_ranked_writer, territory_rank
from fieldrx.plans.writers.detail import build_volumes
from fieldrx.settings import DEFAULTS, LEVEL_CODES, LEVELS, Settings
from fieldrx.sources.tables import TableSource, Tables


def trailing_totals(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return yearly volumes, share and this week's volume per ID, even if not in the master."""
    metric_columns = (
        "focus_trx",
        "market_trx",
        market_share().alias("share"),
        "focus_trx_this_week",
    )
    return cast_decimals_to_double(
        _build_prescriber_volumes(spark, data, settings).select(
            "rel_id", *metric_columns
        )
    )


def volume_trends(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return focus and market trends per ID, with their recent and prior weekly averages."""
    prior_weeks = settings.year_weeks - settings.quarter_weeks
    columns = []
    for prefix in ("focus", "market"):
        quarter_column = f"{prefix}_quarter"
        year_column = f"{prefix}_trx"
        columns += [
            (F.expr(f"double({quarter_column})") / settings.quarter_weeks).alias(
                f"{prefix}_recent_average"
            ),
            (F.expr(f"double({year_column} - {quarter_column})") / prior_weeks).alias(
                f"{prefix}_prior_average"
            ),
            classify_trend(quarter_column, year_column, settings).alias(
                f"{prefix}_trend"
            ),
        ]
    return _build_prescriber_volumes(spark, data, settings).select("rel_id", *columns)


def monthly_volumes(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each focus writer's volume with one column per report month, oldest first."""
    return volumes.compute_monthly_volume(Tables.of(spark, data).rx_facts, settings)


def prescriber_alignment(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each prescriber's region, district and territory based on their ZIP code."""
    tables = Tables.of(spark, data)
    columns = [column for level in LEVELS for column in (level, LEVEL_CODES[level])]
    aligned = align_prescribers(tables.prescribers, tables.zip_alignment, columns)
    return aligned.select("rel_id", "zip", *columns)


def prescriber_addresses(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each prescriber's call plan address, or the vendor address if not in the plan."""
    tables = Tables.of(spark, data)
    resolved = resolve_address(tables.prescribers, tables.call_plan)
    return resolved.select("rel_id", *ADDRESS, "in_call_plan")


def listing_reasons(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the listing status or exclusion reason for each prescriber and level.

    This answers the most common question from reps: why is this doctor not on my list?
    """
    tables = Tables.of(spark, data)
    ranked = territory_rank(
        build_volumes(tables, settings).select("rel_id", *LEVELS, "focus_trx")
    )
    aligned = align_prescribers(tables.prescribers, tables.zip_alignment)
    all_prescribers = aligned.select("rel_id", PRIVACY_FLAG, *LEVELS).join(
        ranked.drop(*LEVELS), "rel_id", "left"
    )
    sheets = build_area_hierarchy(tables.zip_alignment).select(*AREA_NAME).distinct()
    rows = explode_areas(all_prescribers, LEVELS).join(
        sheets.withColumn("has_sheet", F.lit(True)), list(AREA_NAME), "left"
    )
    return rows.select("rel_id", *AREA_NAME, _listing_reason(settings).alias("reason"))


def _listing_reason(settings: Settings) -> Column:
    is_territory_level = F.col("area_level") == "territory"
    return (
        F.when(F.col("has_sheet").isNull(), "area_not_reported")
        .when(F.col("territory_rank").isNull(), "no_market_facts")
        .when(is_territory_level & ~is_ranked_writer(settings), "ranked_too_low")
        .when(~is_territory_level & ~is_active_writer(), "no_focus_volume")
        .when(is_visible(), "visible")
        .when(~is_restricted(), "other_flag")
        .when(is_prominent(settings), "masked")
        .otherwise("restricted_unlisted")
    )


def _build_prescriber_volumes(
    spark: SparkSession, data: TableSource, settings: Settings
) -> DataFrame:
    facts = Tables.of(spark, data).rx_facts.where("rel_id IS NOT NULL")
    return volumes.compute_prescriber_volumes(facts, settings)
