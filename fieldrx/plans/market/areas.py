"""Volume and share by area."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.functions.amounts import (
    cast_decimals_to_double,
    sum_fact_counts,
    market_share,
    ratio,
    total,
    classify_trend,
)
from fieldrx.functions.periods import month_label
from fieldrx.operators.calls import count_calls, join_call_counts
from fieldrx.operators.changes import build_prescriber_versions
from fieldrx.operators.geography import align_prescribers, assign_areas
from fieldrx.operators.volumes import compute_conditional_totals, filter_market_facts
from fieldrx.operators.writers import is_active_writer
from fieldrx.plans.writers.detail import build_volumes
from fieldrx.settings import ALL, DEFAULTS, LEVELS, UNASSIGNED_CODE, Settings
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint


def area_scorecard(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up writers, volume, share, trend and calls from territory to national level.

    All known market writers for the year are included, even if flagged or unassigned, so child
    areas sum to their parent. Area columns below a row's own level are set to ``ALL``.
    """
    tables = Tables.of(spark, data)
    calls = count_calls(tables.call_log, settings.quarter)
    metric_columns = ["focus_trx", "market_trx", "focus_quarter", "calls"]
    by_territory = join_call_counts(build_volumes(tables, settings), calls).groupBy(
        *LEVELS
    )
    territories = checkpoint(
        by_territory.agg(
            F.count("*").alias("prescriber_count"),
            F.count_if(is_active_writer()).alias("writers"),
            *(total(name).alias(name) for name in metric_columns),
        )
    )
    aggregations = [
        total(name).alias(name)
        for name in ["prescriber_count", "writers", *metric_columns]
    ]
    area_totals = territories.rollup(*LEVELS).agg(*aggregations).dropna(subset="region")
    # A rollup has no grand total row on empty input, whereas a global aggregate always returns one.
    all_totals = area_totals.unionByName(
        territories.agg(*aggregations), allowMissingColumns=True
    )

    level_labels = (
        F.when(F.col(level).isNotNull(), level) for level in reversed(LEVELS)
    )
    scorecard = all_totals.select(
        F.coalesce(*level_labels, F.lit("national")).alias("area_level"),
        *LEVELS,
        "prescriber_count",
        "writers",
        "focus_trx",
        "market_trx",
        market_share().alias("share"),
        classify_trend("focus_quarter", "focus_trx", settings).alias("trend"),
        "calls",
    )
    return cast_decimals_to_double(scorecard.fillna(ALL, list(LEVELS)))


def product_share_by_month(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each market product's monthly volume, share and prior-month share per district.

    A month with any market fact has a row for each product, so its shares sum to 1. Unaligned facts
    are counted as unassigned. ``previous_share`` is null if the previous month has no facts.
    """
    tables = Tables.of(spark, data)
    products = settings.market_products
    facts = filter_market_facts(tables.rx_facts, settings).where(
        F.col("rx_date") <= settings.data_week
    )
    conditions = {
        f"trx_{i}": F.col("product") == code for i, code in enumerate(products)
    }
    facts_with_month = facts.withColumn("month", F.trunc("rx_date", "month"))
    by_writer = compute_conditional_totals(
        facts_with_month, conditions, ["rel_id", "month"], decimals=conditions
    )
    aligned_totals = assign_areas(
        by_writer,
        tables.prescribers,
        tables.zip_alignment,
        ["district"],
        keep_unknown=True,
    )
    volumes = F.map_from_arrays(F.lit(list(products)), F.array(*map(total, conditions)))
    monthly_volumes = aligned_totals.groupBy("district", "month").agg(
        volumes.alias("volumes")
    )
    product_volumes = monthly_volumes.select(
        "district", "month", F.explode("volumes").alias("product", "trx")
    )

    market_total = F.sum("trx").over(Window.partitionBy("district", "month"))
    product_window = Window.partitionBy("district", "product").orderBy("month")
    has_previous_month = F.lag("month").over(product_window) == F.add_months(
        "month", -1
    )
    shares = product_volumes.withColumn(
        "share", ratio(F.col("trx"), market_total)
    ).select(
        "district",
        month_label("month").alias("report_month"),
        "product",
        "trx",
        "share",
        F.when(has_previous_month, F.lag("share").over(product_window)).alias(
            "previous_share"
        ),
    )
    return cast_decimals_to_double(shares)


def point_in_time_credit(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each territory's volume attributed by point-in-time address and by current address.

    The reports use the current address, so a prescriber's move reassigns a full year of volume.
    Comparing ``dated_trx`` with ``current_trx`` shows which territories gain or lose as a result.
    """
    tables = Tables.of(spark, data)
    versions = build_prescriber_versions(
        tables.prescribers, tables.prescriber_updates, ["zip"]
    )
    territory_history = checkpoint(
        align_prescribers(versions, tables.zip_alignment, ["terr_number"])
    )

    def is_valid_on(as_of_date: Column) -> Column:
        start = F.col("valid_from")
        end = F.col("valid_to")
        return (start.isNull() | (start <= as_of_date)) & (
            end.isNull() | (as_of_date < end)
        )

    dated_territories = territory_history.selectExpr(
        "rel_id AS mover", "valid_from", "valid_to", "terr_number AS origin"
    )
    current_versions = territory_history.where(is_valid_on(F.lit(settings.data_week)))
    current_territories = current_versions.selectExpr("rel_id", "terr_number AS home")

    # A prescriber has at most one version and one total per product each day, which bounds join fan-out.
    by_territory_pair = (
        filter_market_facts(tables.rx_facts, settings, settings.year)
        .groupBy("rel_id", "product", "rx_date")
        .agg(sum_fact_counts().alias("trx"))
        .join(current_territories, "rel_id", "left")
        .join(
            dated_territories,
            (F.col("mover") == F.col("rel_id")) & is_valid_on(F.col("rx_date")),
            "left",
        )
        .fillna(UNASSIGNED_CODE, ["origin", "home"])
        .groupBy("product", "origin", "home")
    )
    credits = by_territory_pair.agg(total().alias("trx")).selectExpr(
        "product",
        "stack(2, origin, trx, NULL, home, NULL, trx) AS (terr_number, dated, current)",
    )
    return cast_decimals_to_double(
        credits.groupBy("terr_number", "product").agg(
            total("dated").alias("dated_trx"), total("current").alias("current_trx")
        )
    )
