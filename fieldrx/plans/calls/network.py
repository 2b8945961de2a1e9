"""Graph analysis of follow-up call chains and shared group calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.graphs import follow_links, page_rank
from fieldrx.operators.joins import skew_safe_join
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import force_sort_merge_join

GROUP_CALL = "Group Detail"


def call_chain_roots(spark: SparkSession, data: TableSource) -> DataFrame:
    """Resolve each call to the root of its chain, at any depth.

    A chain is ``orphaned`` if its root references a parent missing from the log. A call whose
    ancestors form a cycle has no root and gets the status ``loop``.
    """
    calls = Tables.of(spark, data).call_log.selectExpr(
        "call_id AS id", "parent_call_id AS parent"
    )
    children = calls.dropna(subset="parent")
    parents = force_sort_merge_join(calls.selectExpr("id AS parent"))
    child_roots = follow_links(children.join(parents, "parent", "left_semi"))
    orphans = children.join(parents, "parent", "left_anti")

    descendants = child_roots.dropna(subset="root").selectExpr(
        "root", "1 AS calls", "false AS is_orphan"
    )
    members = descendants.union(
        orphans.selectExpr("id AS root", "0 AS calls", "true AS is_orphan")
    )
    chains = members.groupBy("root").agg(
        F.sum("calls").alias("followers"), F.bool_or("is_orphan").alias("is_orphan")
    )

    call_roots = calls.join(
        child_roots.withColumn("is_child", F.lit(True)), "id", "left"
    ).selectExpr(
        "id", "if(is_child, root, id) AS root", "if(is_child, depth, 0) AS depth"
    )
    has_root = F.col("root").isNotNull()
    status = (
        F.when(~has_root, "loop")
        .when(F.col("is_orphan"), "orphaned")
        .otherwise("complete")
    )
    return skew_safe_join(call_roots, chains, ["root"]).select(
        F.col("id").alias("call_id"),
        F.col("root").alias("root_call_id"),
        "depth",
        F.when(has_root, F.coalesce("followers", F.lit(0)) + 1).alias("chain_size"),
        status.alias("chain_status"),
    )


def peer_influence(
    spark: SparkSession,
    data: TableSource,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Find local opinion leaders by their PageRank among the accounts that share group calls.

    Two accounts are peers if one attended a group call whose parent call belongs to the other. Only
    accounts with a peer are scored. The ``influence`` scores sum to 1, and each has a relative
    error of at most ``tolerance``.
    """
    calls = Tables.of(spark, data).call_log
    attendees = calls.where(F.col("call_type") == GROUP_CALL).selectExpr(
        "account_id AS a", "parent_call_id AS call_id"
    )
    edges = attendees.join(calls.selectExpr("call_id", "account_id AS b"), "call_id")
    return page_rank(edges, damping, tolerance).toDF("account_id", "peers", "influence")
