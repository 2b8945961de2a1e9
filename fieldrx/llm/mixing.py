"""Interleave sources at target weights with Pfair scheduling, using only Spark SQL expressions.

Each source gets a document quota proportional to its weight and capped at its size, with any
shortfall redistributed to the other sources. Each quota is sampled at random and split into blocks.
Given n slots, block j of b is released at floor(j * n / b) and due before ceil((j + 1) * n / b).
Each slot is assigned to the released block with the earliest deadline. After any number of slots,
every source therefore deviates from its share by less than one block.

Sources with the same block count are scheduled round-robin within each window. There are fewer than
sqrt(2n) such groups, so few blocks compete for a slot regardless of the number of sources.

Blocks are scheduled from counts alone. Documents are shuffled once, into buckets where they are
numbered and assigned their block's slot.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.llm.corpus import row_struct
from fieldrx.llm.deadlines import earliest_deadline_first
from fieldrx.operators.ranking import number_rows, sum_before, with_preceding_sum
from fieldrx.storage import (
    broadcast_if_small,
    checkpoint,
    checkpoint_measured,
    size_in_bytes,
)

BLOCK_DOCS = 4
TEMPERATURE = 2.0

# With no explicit size, the mixture grows until exhausted sources account for this fraction of the
# documents. Small sources thus cannot cap its size, and large ones keep their exact proportions.
EXHAUSTION_THRESHOLD = 0.25

SCHEDULE_COLUMNS = (
    "weight",
    "share",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

_FRACTIONS = 2**20


def fixed_weights(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Build a DataFrame of ``source`` and ``weight`` from a mapping."""
    rows = (
        F.struct(
            F.lit(source).cast("string").alias("source"),
            F.lit(float(weight)).alias("weight"),
        )
        for source, weight in weights.items()
    )
    return spark.range(1).select(F.inline(F.array(*rows)))


def tempered_weights(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """Weight each source by its row count to the power 1 / ``temperature``, normalised to sum to 1.

    Null is treated as a source of its own.
    """
    tempered_count = F.pow("count", 1 / temperature)
    counts, totals = checkpoint_measured(
        docs.groupBy("source").count(), flat=F.sum(tempered_count)
    )
    return counts.select(
        "source", (tempered_count / (totals["flat"] or 1)).alias("weight")
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options: int) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, unchanged and in mixture order."""
    mixture = _schedule(docs, weights, **options).where("selected")
    return mixture.orderBy("position").select("row.*")


def schedule_sources(docs: DataFrame, weights: DataFrame, **options: int) -> DataFrame:
    """Add ``SCHEDULE_COLUMNS`` to every row of ``docs``, replacing columns of the same name.

    ``weights`` has ``source`` and ``weight`` columns and need not be normalised. The ``size``
    option is the number of rows to mark ``selected``; see ``EXHAUSTION_THRESHOLD`` for the default.
    In the result, ``weight`` is the source's target share and ``share`` its realised share.
    ``block`` is the zero-based block index within the source. Blocks hold at most ``block_docs``
    documents, in an order determined by ``seed``. Deadline ties are broken by source name, and
    ``position`` is the mixture's sort key. Unselected rows have a null slot.

    Sources without a positive weight contribute no rows, and weights of empty sources are ignored.
    Every row counts once, including duplicates, whatever its text length and even with no text.
    Empty input produces an empty result.
    """
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in SCHEDULE_COLUMNS
    ]
    return _schedule(docs, weights, **options).select(
        *passthrough_columns, *SCHEDULE_COLUMNS
    )


def mixture_shares(
    docs: DataFrame, weights: DataFrame, size: int | None = None
) -> DataFrame:
    """Return each source's target and realised shares and its selected and excluded row counts."""
    counts = checkpoint(docs.groupBy(_source_key()).agg(F.count("*").alias("docs")))
    quotas = counts.join(
        _compute_quotas(counts, weights, size)[0], ["origin", "docs"], "left"
    ).fillna(0)
    return quotas.selectExpr(
        "origin.source",
        "weight AS target_share",
        "share AS realised_share",
        "quota AS taken",
        "docs - quota AS left_out",
    )


def _schedule(
    docs: DataFrame,
    weights: DataFrame,
    size: int | None = None,
    block_docs: int = BLOCK_DOCS,
    seed: int = 0,
) -> DataFrame:
    hash_columns = [name for name in ("doc_id", "text") if name in docs.columns]
    rows = docs.select(
        _source_key(),
        F.xxhash64(F.lit(seed), *hash_columns).alias("draw"),
        row_struct(docs),
    )
    quotas, num_sources = _compute_quotas(
        rows.groupBy("origin").agg(F.count("*").alias("docs")), weights, size
    )
    block_counts = quotas.withColumn(
        "blocks", _div(F.col("quota") + block_docs - 1, block_docs)
    )
    peer_counts = block_counts.groupBy("blocks").agg(F.count("*").alias("peers"))
    sources = number_rows(
        block_counts, ["blocks"], ["origin"], "turn", 0, num_sources
    ).join(peer_counts, "blocks")
    sources, totals = checkpoint_measured(
        sources, slots=F.sum("blocks"), bytes=size_in_bytes(sources.schema)
    )
    num_slots = totals["slots"] or 1
    source_lookup = broadcast_if_small(sources, totals["bytes"])

    # Split a source of n rows into sqrt(n) hash buckets that are sorted independently.
    bucket = F.coalesce(F.pmod("draw", F.ceil(F.sqrt("docs"))), "draw")
    rows = rows.join(source_lookup, "origin", "left").withColumn("bucket", bucket)
    bucket_blocks = _pieces(rows.where("quota > 0"))
    distinct_blocks = bucket_blocks.where(
        (F.col("first") == 0) | (F.col("block") > _block_index(F.col("first") - 1))
    )
    scheduled_jobs = earliest_deadline_first(
        _build_block_jobs(distinct_blocks, num_slots), num_slots
    )
    timing = F.struct("release", "deadline", "slot").alias("timing")
    scheduled_blocks = bucket_blocks.join(
        checkpoint(scheduled_jobs.select("job.*", timing)), ["origin", "block"]
    )
    return _assign_slots(rows, scheduled_blocks, block_docs).withColumn(
        "selected", F.col("slot").isNotNull()
    )


def _source_key() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _to_exact_integer(value: Column) -> Column:
    """Cast an integer to decimal so that multiplying it by another cannot overflow."""
    return value.cast("decimal(19, 0)")


def _block_index(doc_index: Column) -> Column:
    """Map a document's index within its source to a block. Block sizes differ by at most one."""
    return F.when(
        doc_index < F.col("quota"),
        _div(_to_exact_integer(doc_index) * F.col("blocks"), F.col("quota")),
    )


def _compute_quotas(
    counts: DataFrame, weights: DataFrame, size: int | None
) -> tuple[DataFrame, int]:
    """Return each weighted source's ``weight``, ``quota`` and ``share``, and the source count."""
    weight = F.col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < float("inf")))
    target_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum(weight).alias("weight")
    )
    sources, totals = checkpoint_measured(
        counts.join(target_weights, "origin").withColumn("everyone", F.lit(0)),
        count=F.count("*"),
        docs=F.coalesce(F.sum("docs"), F.lit(0)),
        weight=F.sum("weight"),
    )
    sources = sources.withColumn("weight", weight / (totals["weight"] or 1))
    num_sources = totals["count"]
    raw_quota = F.least(
        "docs",
        weight * _docs_per_unit_weight(sources, num_sources, totals["docs"], size),
    )

    # Carry each source's rounding remainder to the next so that the quotas sum to the target size.
    fraction = F.round((raw_quota - F.floor(raw_quota)) * _FRACTIONS).cast("long")
    sources = sources.withColumn("fraction", fraction)
    with_carry = with_preceding_sum(
        sources, ["everyone"], ["origin"], "fraction", "carry", num_sources
    )
    increment = _div(
        (F.col("carry") + _FRACTIONS // 2) % _FRACTIONS + fraction, _FRACTIONS
    )
    quotas, quota_totals = checkpoint_measured(
        with_carry.select(
            "origin", "docs", "weight", (F.floor(raw_quota) + increment).alias("quota")
        ),
        size=F.sum("quota"),
    )
    return (
        quotas.withColumn("share", F.col("quota") / (quota_totals["size"] or 1)),
        num_sources,
    )


def _docs_per_unit_weight(
    sources: DataFrame, num_sources: int, docs: int, size: int | None
) -> float:
    """Return the number of documents allocated per unit of weight to non-exhausted sources."""
    exhaustion_point = F.try_divide("docs", "weight")
    for name in ("docs", "weight"):
        order_by = [exhaustion_point.desc(), "origin"]
        sources = with_preceding_sum(
            sources, ["everyone"], order_by, name, f"later_{name}", num_sources
        )
    exhausted_docs = docs - F.col("later_docs") - F.col("docs")
    if size is None:
        scale = F.when(exhausted_docs < EXHAUSTION_THRESHOLD * docs, exhaustion_point)
    else:
        scale = F.try_divide(
            size - exhausted_docs, F.col("later_weight") + F.col("weight")
        )
    return max(sources.agg(F.max(scale)).first()[0] or 0.0, 0.0)


def _pieces(rows: DataFrame) -> DataFrame:
    """Return one row per overlapping ``bucket`` and ``block``; ``first`` is the bucket's offset."""
    counts = rows.groupBy(
        "origin", "quota", "blocks", "turn", "peers", "bucket"
    ).count()
    buckets = counts.withColumn("first", sum_before("count", ["origin"], ["bucket"]))
    first = F.col("first")
    last = F.least(F.col("first") + F.col("count"), "quota") - 1
    # Each bucket row explodes into many, so set an explicit partition count AQE won't coalesce.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    repartitioned = checkpoint(
        buckets.where("first < quota").repartition(num_partitions, "origin", "bucket")
    )
    return repartitioned.withColumn(
        "block", F.explode(F.sequence(_block_index(first), _block_index(last)))
    )


def _build_block_jobs(blocks: DataFrame, num_slots: int) -> DataFrame:
    """Compute each block's release time and deadline.

    Sources with the same block count share a window, which is subdivided in ``turn`` order.
    """
    total_turns = F.col("blocks") * F.col("peers")
    scaled_turn = (
        _to_exact_integer(F.col("block") * F.col("peers") + F.col("turn")) * num_slots
    )
    return blocks.select(
        F.struct("origin", "block").alias("job"),
        _div(scaled_turn, total_turns).alias("release"),
        _div(scaled_turn + num_slots + total_turns - 1, total_turns).alias("deadline"),
    )


def _assign_slots(
    rows: DataFrame, scheduled_blocks: DataFrame, block_docs: int
) -> DataFrame:
    """Number the rows within each source and attach their block's ``timing``.

    Uses a union and window functions, since joining on block would shuffle the text again.
    """
    combined = rows.drop("docs", "turn", "peers").unionByName(
        scheduled_blocks.select("origin", "bucket", "first", "block", "timing"),
        allowMissingColumns=True,
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    bucket_window = Window.partitionBy("origin", "bucket").orderBy(
        F.asc_nulls_first("draw"), tiebreaker
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    doc_index = (
        F.first("first").over(running_window) + F.count("draw").over(running_window) - 1
    )
    position = F.col("timing.slot") * block_docs + F.col("number") % block_docs
    return (
        combined.withColumn("number", doc_index)
        .withColumn("block", F.coalesce("block", _block_index(F.col("number"))))
        .withColumn(
            "timing",
            F.max("timing").over(Window.partitionBy("origin", "bucket", "block")),
        )
        .where(F.col("draw").isNotNull())
        .select(
            "row", "weight", "share", "block", "timing.*", position.alias("position")
        )
    )
