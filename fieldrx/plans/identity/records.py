"""Detection of duplicate prescriber IDs, which distort ranks and may have conflicting privacy flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, total
from fieldrx.functions.text import folded, null_if_empty, normalize_registry_number
from fieldrx.operators.graphs import connected_components
from fieldrx.operators.joins import skew_safe_join
from fieldrx.operators.privacy import is_restricted
from fieldrx.operators.similarity import find_similar_pairs
from fieldrx.operators.volumes import compute_focus_totals
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint

REGISTRY_ID_COLUMNS = ("npi", "dea_number")
RECORDS_PER_TILE = 500


def prescriber_identity_clusters(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster IDs by shared registry numbers and add each cluster's volume and privacy status.

    IDs that share a number are linked to the lowest such ID rather than pairwise, so the edge
    count stays linear even when a number is widely shared.
    """
    tables = Tables.of(spark, data)
    prescribers = tables.prescribers
    normalized = prescribers.select(
        "rel_id",
        *(normalize_registry_number(name).alias(name) for name in REGISTRY_ID_COLUMNS)
    )
    registry_numbers = normalized.unpivot("rel_id", None, "registry", "number").dropna()
    number_counts = registry_numbers.groupBy("registry", "number").agg(
        F.min("rel_id").alias("b"), F.count("*").alias("holders")
    )
    edges = skew_safe_join(
        registry_numbers,
        number_counts.where("holders > 1"),
        ["registry", "number"],
        "inner",
    )
    roots = connected_components(edges.withColumnRenamed("rel_id", "a")).toDF(
        "rel_id", "root"
    )

    members = prescribers.join(roots, "rel_id", "left").select(
        "rel_id",
        F.coalesce("root", "rel_id").alias("cluster_id"),
        is_restricted().alias("flagged"),
    )
    volumes = members.join(
        compute_focus_totals(tables.rx_facts, settings, settings.year), "rel_id", "left"
    )
    clusters = volumes.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.bool_or("flagged").alias("any_restricted"),
        total("focus_trx").alias("cluster_focus_trx"),
    )
    return skew_safe_join(
        members, cast_decimals_to_double(clusters), ["cluster_id"]
    ).select("rel_id", *clusters.columns)


def similar_prescriber_records(
    spark: SparkSession, data: TableSource, max_edits: int = 2
) -> DataFrame:
    """Return all record pairs in the same ZIP whose names are within edit distance ``max_edits``.

    The similarity search runs on distinct names. Records that share a name are salted into tiles of
    bounded size, so no single task has to generate all the pairs for a common name.
    """
    full_name = F.concat(folded("first_name"), F.lit(" "), folded("last_name")).alias(
        "name"
    )
    prescribers = Tables.of(spark, data).prescribers
    records = prescribers.select(
        "rel_id", null_if_empty("zip").alias("zip"), full_name
    ).dropna()
    name_counts = records.groupBy("zip", "name").agg(F.count("*").alias("records"))
    name_counts = checkpoint(
        name_counts.withColumn("tiles", F.ceil(F.col("records") / RECORDS_PER_TILE))
    )
    salted_records = skew_safe_join(
        records, name_counts.where("tiles > 1"), ["zip", "name"]
    ).selectExpr(
        "rel_id", "zip", "name", "coalesce(pmod(hash(rel_id), tiles), 0) AS tile"
    )

    exact_matches = name_counts.where("records > 1").selectExpr(
        "struct(*) AS a", "struct(*) AS b", "0"
    )
    pairs = (
        find_similar_pairs(name_counts, "zip", "name", max_edits)
        .union(exact_matches)
        .selectExpr("*", "a.zip", "a.name AS name_a", "b.name AS name_b")
        .withColumn("tile_a", F.expr("explode(sequence(0, a.tiles - 1))"))
        .withColumn("tile_b", F.expr("explode(sequence(0, b.tiles - 1))"))
        .join(
            salted_records.toDF("one", "zip", "name_a", "tile_a"),
            ["zip", "name_a", "tile_a"],
        )
        .join(
            salted_records.toDF("other", "zip", "name_b", "tile_b"),
            ["zip", "name_b", "tile_b"],
        )
    )
    return pairs.where("distance > 0 OR one < other").selectExpr(
        "least(one, other) AS rel_id_a",
        "greatest(one, other) AS rel_id_b",
        "zip",
        "distance",
    )
