"""Graph algorithms on edge lists: root resolution, connected components and PageRank.

Each pass is checkpointed to shared storage. This truncates the lineage and limits recomputation
after an executor failure to the current pass.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.storage import get_small_row_threshold, write_with_metrics

STEPS_PER_PASS = 8


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve each id to its root by following ``id`` -> ``parent`` links.

    Returns ``id``, ``root`` and ``depth``; the last two are null for an id that leads to a cycle.
    Pointer jumping doubles the distance covered in each pass, so a chain of n links takes about
    log2(n) passes. If any pending id has a root, the closest one resolves, so the loop can stop
    after a pass without progress. Both join inputs are plain tables, which lets Spark split the
    skewed partition of a common ancestor.
    """
    initial_state = links.selectExpr(
        "id", "parent AS root", "1L AS depth", "false AS done"
    )
    pending, metrics = write_with_metrics(initial_state, open=F.count("*"))
    resolved: list[DataFrame] = []
    while metrics["open"] and metrics.get("done", True):
        all_nodes = reduce(DataFrame.unionByName, resolved, pending)
        next_hops = all_nodes.selectExpr(
            "id AS root", "struct(root, depth, done) AS onward"
        )
        next_state = pending.join(next_hops, "root", "left").selectExpr(
            "id",
            "coalesce(onward.root, root) AS root",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.done, true) AS done",
        )
        state, metrics = write_with_metrics(
            next_state, open=F.count_if(~F.col("done")), done=F.count_if("done")
        )
        resolved.append(state.where("done"))
        pending = state.where("NOT done")

    cyclic = pending.selectExpr(
        "id", "if(done, root, NULL) AS root", "bigint(NULL) AS depth"
    )
    return reduce(DataFrame.unionByName, (df.drop("done") for df in resolved), cyclic)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``id`` of the ``a``-``b`` edges to its component's lowest id, ``root``.

    Every id links to its lowest neighbour and the resulting trees are contracted to their roots.
    Two passes at least halve the number of ids that still have edges.
    """
    edges, metrics = write_with_metrics(_canonicalize_edges(edges), count=F.count("*"))
    roots = None
    while metrics["count"]:
        parent_links = edges.groupBy(F.col("a").alias("id")).agg(
            F.min("b").alias("parent")
        )
        merged = follow_links(parent_links).drop("depth")
        roots = (
            merged
            if roots is None
            else _replace_with_roots(roots, "root", merged).unionByName(merged)
        )
        contracted = _replace_with_roots(
            _replace_with_roots(edges, "a", merged), "b", merged
        )
        edges, metrics = write_with_metrics(
            _canonicalize_edges(contracted), count=F.count("*")
        )
    return edges.toDF("id", "root") if roots is None else roots


def page_rank(edges: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """Compute degree (``peers``) and PageRank (``rank``) per ``id`` of undirected ``a``-``b`` edges.

    The ranks sum to 1. Iteration stops once every rank is guaranteed to be within the relative
    ``tolerance``: in an undirected graph, if a power iteration step would change no score by more
    than r per neighbour, no error exceeds r / (1 - damping) per neighbour. Chebyshev acceleration
    converges in about a third of the steps of plain power iteration.
    """
    canonical_edges = _canonicalize_edges(edges)
    symmetric_edges = canonical_edges.selectExpr("stack(2, a, b, b, a) AS (id, peer)")
    arcs, _ = write_with_metrics(symmetric_edges, count=F.count("*"))
    degrees = arcs.groupBy("id").agg(F.count("*").alias("peers"))
    nodes, node_metrics = write_with_metrics(degrees, count=F.count("*"))

    # Salt the arcs of high-degree nodes into shards of bounded size. A self-loop on each node
    # carries its own state through the aggregation, so that a step reads the state only once.
    num_shards = F.ceil(F.col("peers") / get_small_row_threshold(edges.sparkSession))
    salted = arcs.join(nodes, "id").select(
        "id", "peer", F.pmod(F.xxhash64("peer"), num_shards)
    )
    self_loops = nodes.select("id", "id", F.lit(0))
    arcs, _ = write_with_metrics(
        salted.union(self_loops).toDF("id", "peer", "shard"), count=F.count("*")
    )
    shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard")
    agg_exprs = [
        F.expr(
            f"{1 - damping}D + {damping}D * sum(if(id = peer, 0, score / peers)) AS plain"
        ),
        *(
            F.expr(f"max(if(id = peer, {c}, NULL)) AS {c}")
            for c in ("peers", "score", "before")
        ),
    ]

    state = nodes.selectExpr("id", "peers", "1D AS score", "1D AS before")
    error_per_peer = F.expr(f"max(residual / peers) / {1 - damping}D")
    relative_error = error_per_peer * F.expr(
        f"max(peers / greatest(before, {1 - damping}D))"
    )
    weight, error = None, float(node_metrics["count"])
    while error > tolerance / (1 + tolerance):
        for _ in range(STEPS_PER_PASS):
            contributions = (
                state.select("*", shard_ids).join(arcs, ["id", "shard"]).groupBy("peer")
            )
            state = contributions.agg(*agg_exprs).selectExpr(
                "peer AS id",
                "peers",
                f"before + {weight or 1}D * (plain - before) AS score",
                "score AS before",
                "abs(plain - score) AS residual",
            )
            weight = 1 / (1 - damping**2 * (weight or 2) / 4)
        state, metrics = write_with_metrics(state, error=relative_error)
        error = metrics["error"]
    return state.select(
        "id", "peers", (F.col("before") / max(node_metrics["count"], 1)).alias("rank")
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a`` > ``b``, and deduplicate."""
    return (
        edges.where("a <> b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their roots."""
    joined = df.join(roots.toDF(column, "_new"), column, "left")
    return joined.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
