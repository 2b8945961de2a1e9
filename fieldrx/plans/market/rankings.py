"""Prescriber rankings and deciles by volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, sum_fact_counts
from fieldrx.functions.periods import Period
from fieldrx.functions.products import product_class
from fieldrx.operators.geography import align_prescribers, assign_areas
from fieldrx.operators.joins import skew_safe_join
from fieldrx.operators.privacy import PRIVACY_FLAG
from fieldrx.operators.ranking import rank_descending, top_per_group, with_preceding_sum
from fieldrx.operators.volumes import (
    compute_conditional_totals,
    filter_facts,
    filter_focus_facts,
    compute_product_totals,
    explode_written_products,
)
from fieldrx.settings import DEFAULTS, LEVELS, Settings
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint, resolve_output_folder


def top_writers(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each territory's top ten writers per focus and competitor product, including ties.

    Prescribers with positive yearly volume are ranked by that volume. The privacy flag is included
    but no masking is applied, so the output is for head office only.
    """
    tables = Tables.of(spark, data)
    totals = compute_product_totals(
        tables.rx_facts, settings.market_products, settings.year
    )
    aligned_totals = totals.join(
        align_prescribers(tables.prescribers, tables.zip_alignment), "rel_id"
    )
    product_volumes = explode_written_products(aligned_totals).select(
        "rel_id", "product", *LEVELS, PRIVACY_FLAG, "trx"
    )
    partition_keys = ["product", *LEVELS]
    order_by = [F.desc("trx")]
    return top_per_group(
        product_volumes,
        partition_keys,
        order_by,
        settings.top_rank,
        "writer_rank",
        ties=True,
    )


def rank_history_backfill(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill weekly territory ranks for the last quarter, each with the previous week's rank.

    Ranks are recomputed from the current facts in a single pass for all weeks.
    """
    tables = Tables.of(spark, data)
    week_offsets = range(settings.quarter_weeks + 1)
    trailing_years = {
        f"back_{offset}": settings.weeks_earlier(offset).year for offset in week_offsets
    }
    facts = filter_focus_facts(
        tables.rx_facts, settings, Period.spanning(*trailing_years.values())
    )
    totals = compute_conditional_totals(
        facts, {name: year.covers("rx_date") for name, year in trailing_years.items()}
    )

    aligned_totals = assign_areas(totals, tables.prescribers, tables.zip_alignment)
    weekly_snapshots = aligned_totals.select(
        "rel_id",
        *LEVELS,
        F.posexplode(F.array(*trailing_years)).alias("back", "focus_trx"),
    )
    rank_partitions = {"territory_rank": ["back", *LEVELS]}
    ranked = rank_descending(
        weekly_snapshots.where(F.col("focus_trx") > 0), "focus_trx", rank_partitions
    )

    previous_week_window = (
        Window.partitionBy("rel_id").orderBy("back").rangeBetween(1, 1)
    )
    history = ranked.select(
        F.date_sub(F.lit(settings.data_week), F.col("back") * 7).alias("data_week"),
        "rel_id",
        *LEVELS,
        "focus_trx",
        "territory_rank",
        F.max("territory_rank").over(previous_week_window).alias("previous_rank"),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/rank_history"
    return write_table(
        history.where(settings.quarter.covers("data_week")), path, ["data_week"]
    )


def market_deciles(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each writer's national decile per product class, with the top writers in decile 10.

    Each decile covers a tenth of total volume rather than of writers, and equal volumes get the
    same decile. The running total is computed over distinct volumes and then joined back.
    """
    facts = filter_facts(
        Tables.of(spark, data).rx_facts, settings.classified_products, settings.year
    )
    by_class = facts.groupBy("rel_id", product_class(settings).alias("product_class"))
    volumes = by_class.agg(sum_fact_counts().alias("trx"))
    writers = checkpoint(volumes.where("rel_id IS NOT NULL AND trx > 0"))
    volume_keys = ["product_class", "trx"]
    distinct_volumes = checkpoint(
        writers.groupBy(*volume_keys).agg(F.sum("trx").alias("volume"))
    )

    class_totals = distinct_volumes.groupBy("product_class").agg(
        F.sum("volume").alias("whole")
    )
    running_totals = with_preceding_sum(
        distinct_volumes, ["product_class"], [F.desc("trx")], "volume", "above"
    )
    deciles = skew_safe_join(
        running_totals, class_totals, ["product_class"]
    ).selectExpr(*volume_keys, "int(10 - (above * 10) div whole) AS decile")
    return cast_decimals_to_double(
        skew_safe_join(writers, deciles, volume_keys).select(
            "rel_id", *volume_keys, "decile"
        )
    )
