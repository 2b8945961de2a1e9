"""Refresh the call plan and measure its reach and coverage gaps."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, ratio, total
from fieldrx.functions.products import is_focus
from fieldrx.functions.text import null_if_empty
from fieldrx.operators.calls import count_calls, join_call_counts
from fieldrx.operators.geography import assign_areas
from fieldrx.operators.privacy import PRIVACY_FLAG, is_visible
from fieldrx.operators.ranking import top_per_group
from fieldrx.operators.volumes import (
    compute_conditional_totals,
    compute_focus_totals,
    filter_market_facts,
)
from fieldrx.settings import DEFAULTS, UNASSIGNED_CODE, Settings
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint, resolve_output_folder

# Call-plan column -> primary-care ZIP alignment column.
AREA_COLUMNS = {
    "terr": "territory",
    "terr_number": "terr_number",
    "district": "district",
    "dist_number": "dist_number",
}

# Call-plan column -> master column, for the targets that a refresh adds.
MASTER_COLUMN_MAP = {
    **{
        name: name
        for name in ("rel_id", "first_name", "last_name", "title", "city", "state")
    },
    **{name: name for name in ("zip", "dea_number", "npi", PRIVACY_FLAG, "tier")},
    "middle_name": "middle_initial",
    "spec_code": "specialty",
    "address": "address1",
}


def call_plan_refresh(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a call plan with current areas and market volumes, adding recent focus writers.

    No target is dropped. Returns each target's area, volume and ``outcome``: added, moved or kept.
    """
    tables = Tables.of(spark, data)
    plan = tables.call_plan
    volumes = compute_conditional_totals(
        filter_market_facts(tables.rx_facts, settings, settings.year),
        {
            "market": F.lit(True),
            "recent": is_focus(settings) & settings.quarter.covers("rx_date"),
        },
    )
    off_plan = tables.prescribers.join(plan, "rel_id", "left_anti").selectExpr(
        *(f"{source} AS {name}" for name, source in MASTER_COLUMN_MAP.items()),
        "false AS planned",
    )
    candidates = plan.withColumn("planned", F.lit(True)).unionByName(off_plan, True)
    targets = candidates.join(volumes, "rel_id", "left").where("planned OR recent > 0")

    aligned_area = F.struct(
        *(F.col(source).alias(name) for name, source in AREA_COLUMNS.items())
    )
    alignment = tables.zip_alignment_pcp.select("zip", aligned_area.alias("on_map"))
    area = F.coalesce("on_map", F.struct(*AREA_COLUMNS))
    area_changed = area != F.struct(*AREA_COLUMNS)
    refreshed = targets.join(alignment, "zip", "left").withColumns(
        {
            **{name: area[name] for name in AREA_COLUMNS},
            "mkt_trx": F.coalesce("market", F.lit(0.0)),
            "outcome": F.when(~F.col("planned"), "added")
            .when(area_changed, "moved")
            .otherwise("kept"),
        }
    )
    refreshed = checkpoint(refreshed.select(*plan.columns, "outcome"))
    write_table(
        refreshed.drop("outcome"),
        f"{resolve_output_folder(spark, output_dir)}/call_plan.parquet",
    )
    return refreshed.select("rel_id", "zip", *AREA_COLUMNS, "mkt_trx", "outcome")


def call_plan_reach(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute last quarter's call reach, frequency and writer counts by territory and tier.

    ``reach`` is the fraction of targets that were called, and ``frequency`` is calls per target
    reached. ``writers`` have positive focus volume in the same quarter; ``reached_writers`` were
    also called.
    """
    tables = Tables.of(spark, data)
    plan_with_calls = join_call_counts(
        tables.call_plan, count_calls(tables.call_log, settings.quarter)
    )
    volumes = compute_focus_totals(tables.rx_facts, settings, settings.quarter)
    targets = plan_with_calls.join(volumes, "rel_id", "left").fillna({"tier": 0})

    is_writer = F.col("focus_trx") > 0
    counts = targets.groupBy(_territory_code().alias("terr_number"), "tier").agg(
        F.count("*").alias("targets"),
        total("calls").alias("calls"),
        F.count("calls").alias("reached"),
        F.count_if(is_writer).alias("writers"),
        F.count_if(is_writer & F.col("calls").isNotNull()).alias("reached_writers"),
    )
    return counts.select(
        "terr_number",
        "tier",
        "targets",
        "calls",
        "reached",
        ratio(F.col("reached"), F.col("targets")).alias("reach"),
        ratio(F.col("calls"), F.col("reached")).alias("frequency"),
        "writers",
        "reached_writers",
    )


def off_plan_opportunities(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    per_territory: int = 25,
) -> DataFrame:
    """Return each territory's top off-plan, uncalled writers of competitor products.

    These are candidates for the next plan: prescribers with no privacy flag, no plan entry and no
    call last quarter. ``priority`` ranks them by the year's competitor volume, limited to the top
    ``per_territory``.
    """
    tables = Tables.of(spark, data)
    off_plan = tables.prescribers.where(is_visible()).join(
        tables.call_plan, "rel_id", "left_anti"
    )
    uncalled = off_plan.join(
        count_calls(tables.call_log, settings.quarter), "rel_id", "left_anti"
    )
    volumes = compute_conditional_totals(
        filter_market_facts(tables.rx_facts, settings, settings.year),
        {"rival_trx": ~is_focus(settings), "focus_trx": is_focus(settings)},
    )
    competitor_writers = volumes.where(F.col("rival_trx") > 0).fillna(0)
    aligned = assign_areas(
        competitor_writers, uncalled, tables.zip_alignment, ["terr_number"]
    )
    sort_keys = [F.desc("rival_trx"), "rel_id"]
    top_writers = top_per_group(
        aligned, ["terr_number"], sort_keys, per_territory, "priority"
    )
    return top_writers.select(
        "rel_id", "terr_number", "priority", "rival_trx", "focus_trx"
    )


def sales_force_overlap(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate prescribers, targets and focus volume by pair of main and primary-care territories.

    Each prescriber is joined to both alignments by ZIP and counted in exactly one territory pair.
    ``share_of_main`` is the pair's fraction of the main territory's focus volume for the year, which
    tells a rep which primary-care colleagues matter most.
    """
    tables = Tables.of(spark, data)
    plan_targets = tables.call_plan.select("rel_id", F.lit(True).alias("is_planned"))
    main_alignment = tables.zip_alignment.select(
        "zip", _territory_code().alias("main_terr_number")
    )
    pcp_alignment = tables.zip_alignment_pcp.select(
        "zip", _territory_code().alias("pcp_terr_number")
    )
    territory_keys = ["main_terr_number", "pcp_terr_number"]
    overlaps = (
        tables.prescribers.join(plan_targets, "rel_id", "left")
        .join(
            compute_focus_totals(tables.rx_facts, settings, settings.year),
            "rel_id",
            "left",
        )
        .join(main_alignment, "zip", "left")
        .join(pcp_alignment, "zip", "left")
        .fillna(UNASSIGNED_CODE, territory_keys)
        .groupBy(*territory_keys)
        .agg(
            F.count("*").alias("prescriber_count"),
            F.count("is_planned").alias("planned"),
            total("focus_trx").alias("focus_trx"),
        )
    )
    main_total = F.sum("focus_trx").over(Window.partitionBy("main_terr_number"))
    return cast_decimals_to_double(
        overlaps.withColumn("share_of_main", ratio(F.col("focus_trx"), main_total))
    )


def _territory_code() -> Column:
    return F.coalesce(null_if_empty("terr_number"), F.lit(UNASSIGNED_CODE))
