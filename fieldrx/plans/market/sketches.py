"""Approximate aggregations using fixed-size sketches, where exact results would be far more expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.periods import month_label
from fieldrx.operators.geography import assign_areas
from fieldrx.operators.volumes import (
    filter_market_facts,
    compute_product_totals,
    explode_written_products,
)
from fieldrx.settings import ALL, DEFAULTS, Settings
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import resolve_output_folder

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 2_000

# Partial sketches from the scan tasks are first merged in this many groups to avoid a single-task merge.
MERGE_GROUPS = 64


def approx_writer_counts(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct writers per product, district and month, with totals across districts and months.

    Distinct counts are not additive, so a HyperLogLog sketch is stored per product, district and
    month. ``combine_writer_sketches`` rolls these up to a coarser grain without rereading the facts.
    """
    tables = Tables.of(spark, data)
    prescriptions = filter_market_facts(tables.rx_facts, settings).where(
        "trx > 0 AND rel_id IS NOT NULL AND rx_date IS NOT NULL"
    )
    month = F.trunc("rx_date", "month").alias("month")
    by_writer = prescriptions.groupBy("rel_id", "product", month).agg(
        F.count("*").alias("fact_rows")
    )
    aligned_counts = assign_areas(
        by_writer,
        tables.prescribers,
        tables.zip_alignment,
        ["district"],
        keep_unknown=True,
    )
    grouped = aligned_counts.groupBy(
        "product", "district", month_label("month").alias("report_month")
    )
    sketches = grouped.agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.hll_sketch_agg(F.xxhash64("rel_id"), HLL_PRECISION).alias("sketch"),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/writer_sketches"
    return combine_writer_sketches(write_table(sketches, path))


def combine_writer_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct writers from any subset of stored sketches, with totals across districts and months."""
    dimensions = ["district", "report_month"]
    grouping_sets = [
        ["product", *subset]
        for subset in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    counts = sketches.groupingSets(grouping_sets, "product", *dimensions).agg(
        F.sum("fact_rows").alias("fact_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("writers"),
    )
    return counts.fillna(ALL, dimensions)


def approx_volume_percentiles(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper percentiles of yearly volume per writer, to guide tier thresholds.

    Returns one row per specialty and market product, plus one per product for ``ALL`` specialties.
    Only positive volumes are included. ``writers`` is exact, and each percentile is an observed
    volume close to the true rank.
    """
    tables = Tables.of(spark, data)
    totals = compute_product_totals(
        tables.rx_facts, settings.market_products, settings.year
    )
    prescribers = tables.prescribers.fillna({"specialty": "unknown"})
    writers = explode_written_products(totals.join(prescribers, "rel_id"))
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "trx", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    grouped = writers.groupingSets(
        [["specialty", "product"], ["product"]], "specialty", "product"
    )
    return grouped.agg(
        F.count("*").alias("writers"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    ).fillna({"specialty": ALL})


def approx_heavy_prescribers(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    share: float = 0.002,
) -> DataFrame:
    """Find the heavy hitters in each product's feed, such as clinics that report under a single ID.

    Every ID with at least ``share`` of a product's rows is returned, and none with less than half
    of that. A frequent-items sketch with m counters has an error of at most 3.5 / m of the rows, so
    14 / ``share`` counters limit the error to ``share`` / 4. The threshold is 0.75 * ``share``.
    """
    facts = filter_market_facts(Tables.of(spark, data).rx_facts, settings).where(
        "rel_id IS NOT NULL"
    )
    num_counters = round(14 / share)
    top_k = round(2 / share)
    salted_facts = facts.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
    partial_sketches = salted_facts.groupBy("product", "group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(rel_id, {num_counters})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("product").agg(
        F.sum("rows").alias("product_rows"),
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
    )
    frequent_items = merged_sketches.selectExpr(
        "product",
        "product_rows",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (rel_id, estimated_rows)",
    )
    heavy_hitters = frequent_items.where(
        F.col("estimated_rows") >= 0.75 * share * F.col("product_rows")
    )
    return heavy_hitters.select("product", "rel_id", "product_rows", "estimated_rows")
