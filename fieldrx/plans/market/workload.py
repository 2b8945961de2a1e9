"""Rebalance workload across the territories in each district."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, sum_fact_counts, total
from fieldrx.operators.ranking import sum_before
from fieldrx.operators.volumes import filter_market_facts
from fieldrx.settings import DEFAULTS, UNASSIGNED_CODE, Settings
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint

DISTRICT_KEY = ["dist_number"]
TERRITORY_KEY = ["dist_number", "terr_number"]


def territory_rebalance(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose a territory for every ZIP so that no territory is overloaded.

    A territory is overloaded if its market volume exceeds the district mean by more than the
    volume of the district's busiest ZIP. Only ZIPs in overloaded territories are reassigned.
    Geographic adjacency is not considered.
    """
    tables = Tables.of(spark, data)
    facts = filter_market_facts(tables.rx_facts, settings, settings.year).where(
        "trx > 0"
    )
    prescriber_totals = facts.groupBy("rel_id").agg(sum_fact_counts().alias("trx"))
    by_zip = prescriber_totals.join(tables.prescribers, "rel_id").groupBy("zip")
    workloads = by_zip.agg(total().cast("decimal(18, 3)").alias("workload"))

    is_assigned = (F.col("dist_number") != UNASSIGNED_CODE) & (
        F.col("terr_number") != UNASSIGNED_CODE
    )
    zips = tables.zip_alignment.where(is_assigned).select("zip", *TERRITORY_KEY)
    zips = checkpoint(zips.join(workloads, "zip", "left").fillna(0))
    proposal = zips.join(propose_moves(zips), "zip", "left")
    new_territory = F.coalesce("receiver", "terr_number").alias("new_terr_number")
    return cast_decimals_to_double(proposal.select(*zips.columns, new_territory))


def propose_moves(zips: DataFrame) -> DataFrame:
    """Return each ``zip`` to reassign and its destination territory, ``receiver``.

    Expects one row per ZIP with its ``workload``. An overloaded territory releases its busiest ZIPs
    until it is within the limit, which minimises moves and keeps it above the mean. Cumulative sums
    give each moved ZIP a start offset and each below-mean territory a range of spare capacity. A
    ZIP is assigned to the range containing its offset, so a receiver exceeds the mean by at most
    one ZIP.

    Workloads are scaled by the district's territory count to keep the mean exact. Window partition
    sizes are bounded by the number of ZIPs.
    """
    district_window = Window.partitionBy(*DISTRICT_KEY)
    territory_count = F.count("*").over(district_window).cast("int")
    territories = (
        zips.groupBy(*TERRITORY_KEY)
        .agg(F.sum("workload").alias("load"), F.max("workload").alias("busiest"))
        .select(
            *TERRITORY_KEY,
            territory_count.alias("size"),
            (
                F.col("load") * territory_count - F.sum("load").over(district_window)
            ).alias("surplus"),
            (F.max("busiest").over(district_window) * territory_count).alias("margin"),
        )
    )

    weight_desc = [F.desc("weight"), "zip"]
    moved_zips = (
        zips.join(territories, TERRITORY_KEY)
        .withColumn("weight", F.col("workload") * F.col("size"))
        .withColumn("given", sum_before("weight", TERRITORY_KEY, weight_desc))
        .where("surplus - given > margin")
        .select(
            "zip",
            *DISTRICT_KEY,
            sum_before("weight", DISTRICT_KEY, weight_desc).alias("at"),
        )
    )
    spare_capacity = (
        territories.where("surplus < 0")
        .selectExpr(*DISTRICT_KEY, "terr_number AS receiver", "-surplus AS room")
        .withColumn(
            "at", sum_before("room", DISTRICT_KEY, [F.desc("room"), "receiver"])
        )
    )
    offsets = moved_zips.unionByName(spare_capacity, allowMissingColumns=True)
    receiver = F.last("receiver", ignorenulls=True).over(
        district_window.orderBy("at", "zip")
    )
    return offsets.select("zip", receiver.alias("receiver")).where("zip IS NOT NULL")
