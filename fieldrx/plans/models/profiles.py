"""Prescriber segmentation and lookalike search based on prescribing profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import ratio
from fieldrx.functions.products import is_focus, is_one_of
from fieldrx.operators.clustering import fit_centres, nearest_centre
from fieldrx.operators.neighbours import nearest_neighbours
from fieldrx.operators.privacy import is_visible
from fieldrx.operators.volumes import compute_conditional_totals, filter_facts
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint, resolve_output_folder


def prescriber_segments(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Cluster prescribers by product class mix and save the cluster centres and sizes.

    Runs k-means on each class's share of the prescriber's positive volume for the year. The result
    is deterministic for the same input facts.
    """
    class_filters = {
        f"{name}_share": is_one_of(codes)
        for name, codes in settings.product_classes.items()
    }
    facts = _get_positive_facts(Tables.of(spark, data), settings)
    volumes = compute_conditional_totals(facts, class_filters, decimals=class_filters)
    # Scale to integers before dividing so equal mixes get identical shares regardless of volume.
    scaled_total = sum(map(F.col, class_filters)) * 1000
    shares = (
        ratio(F.col(name) * 1000, scaled_total).alias(name) for name in class_filters
    )
    product_mix = checkpoint(volumes.fillna(0).select("rel_id", *shares))

    centres = fit_centres(product_mix, list(class_filters), segments)
    assignments = product_mix.withColumn(
        "segment", nearest_centre(list(class_filters), centres).segment
    )
    summary = assignments.groupBy("segment").agg(
        F.count("*").alias("prescriber_count"),
        *(F.avg(name).alias(name) for name in class_filters),
    )
    write_table(summary, f"{resolve_output_folder(spark, output_dir)}/segments")
    return assignments


def lookalike_targets(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    neighbours: int = 3,
    slack: float = 1.0,
) -> DataFrame:
    """Find the most similar focus writers for each prescriber with rival but no focus volume.

    The feature vector holds the log annual volume of each non-focus product. ``slack`` trades a
    little accuracy for a much smaller nearest-neighbour search; 0 makes it exact.
    """
    tables = Tables.of(spark, data)
    other_products = [
        code for code in settings.classified_products if code != settings.focus_product
    ]
    product_filters = {
        f"trx_{i}": F.col("product") == code for i, code in enumerate(other_products)
    }
    market_filters = {
        "focus": is_focus(settings),
        "rival": is_one_of(settings.rival_products),
    }
    volumes = compute_conditional_totals(
        _get_positive_facts(tables, settings), product_filters | market_filters
    ).fillna(0)
    profiles = checkpoint(
        volumes.where("focus > 0 OR rival > 0")
        .join(tables.prescribers.where(is_visible()), "rel_id", "left_semi")
        .select(
            F.col("rel_id").alias("id"),
            F.array(*map(F.log1p, product_filters)).alias("vector"),
            (F.col("focus") > 0).alias("is_writer"),
        )
    )
    targets = profiles.where("NOT is_writer").drop("is_writer")
    writers = profiles.where("is_writer").drop("is_writer")
    return nearest_neighbours(targets, writers, neighbours, slack).selectExpr(
        "id AS rel_id",
        "int(neighbour_no) AS neighbour_no",
        "neighbour AS writer_rel_id",
        "distance",
    )


def _get_positive_facts(tables: Tables, settings: Settings) -> DataFrame:
    facts = filter_facts(tables.rx_facts, settings.classified_products, settings.year)
    return facts.where("trx > 0 AND rel_id IS NOT NULL")
