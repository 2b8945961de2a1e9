"""Territory proposals for prescribers whose ZIP is missing from the alignment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, total
from fieldrx.operators.joins import skew_safe_join
from fieldrx.operators.prefixes import (
    compute_leave_one_out_accuracy,
    count_prefix_votes,
    predict_labels,
)
from fieldrx.operators.volumes import compute_prescriber_volumes
from fieldrx.settings import DEFAULTS, UNASSIGNED_CODE, Settings
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint


def unaligned_zip_proposals(spark: SparkSession, data: TableSource) -> DataFrame:
    """Propose a territory for every prescriber whose ZIP is missing from the alignment.

    Each ZIP is first stripped of its suffix and zero-padded. The assigned ZIPs with the longest
    matching prefix then vote on the territory, and ``support`` is the winning vote share.
    ``accuracy`` is the leave-one-out accuracy on assigned ZIPs at the same prefix length. It is
    null at length five, where the cleaned ZIP is an exact match. No territory is proposed for a
    ZIP that cannot be cleaned or has no matching prefix.
    """
    tables = Tables.of(spark, data)
    tables.require("prescribers", "zip_alignment")
    is_assigned_zip = F.col("zip").rlike(r"\A[0-9]{5}\z") & (
        F.col("terr_number") != UNASSIGNED_CODE
    )
    labeled_zips = tables.zip_alignment.where(is_assigned_zip).selectExpr(
        "zip AS code", "terr_number AS label"
    )
    votes = checkpoint(count_prefix_votes(labeled_zips))

    unaligned_prescribers = tables.prescribers.join(
        tables.zip_alignment, "zip", "left_anti"
    )
    unaligned_zips = unaligned_prescribers.select(
        "rel_id", "zip", clean_zip("zip").alias("code")
    )
    proposals = predict_labels(unaligned_zips.select("code").distinct(), votes)
    scored_proposals = proposals.join(
        compute_leave_one_out_accuracy(labeled_zips, votes), "prefix_length", "left"
    )
    return skew_safe_join(unaligned_zips, scored_proposals, ["code"]).selectExpr(
        "rel_id",
        "zip",
        "code AS clean_zip",
        "coalesce(prefix_length, 0) AS prefix_length",
        "label AS terr_number",
        "support",
        "accuracy",
    )


def proposed_territory_gains(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the prescriber count and yearly volume each territory would gain from the ZIP proposals.

    ``repaired`` counts prescribers whose ZIP only needed cleaning. ``expected_wrong`` estimates how
    many of the others would be misassigned, based on leave-one-out accuracy. The row with a null
    ``terr_number`` covers prescribers who would remain unaligned.
    """
    tables = Tables.of(spark, data)
    volumes = compute_prescriber_volumes(tables.rx_facts, settings)
    proposals = unaligned_zip_proposals(spark, tables).join(volumes, "rel_id", "left")
    gains = proposals.groupBy("terr_number").agg(
        F.count("*").alias("prescribers"),
        F.count_if(F.col("prefix_length") == F.length("clean_zip")).alias("repaired"),
        F.coalesce(F.sum(1 - F.col("accuracy")), F.lit(0.0)).alias("expected_wrong"),
        *(total(name).alias(name) for name in ("focus_trx", "market_trx")),
    )
    return cast_decimals_to_double(gains)


def clean_zip(column: str) -> Column:
    """Strip a ZIP's suffix, trim it and zero-pad it to five digits; return null if it is invalid."""
    digits = F.trim(F.substring_index(column, "-", 1))
    return F.when(digits.rlike(r"\A[0-9]{3,5}\z"), F.lpad(digits, 5, "0"))
