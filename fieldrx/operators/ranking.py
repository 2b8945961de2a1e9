"""Ranks, row numbers and running totals for groups of any size.

A plain window sorts each group in a single task, which does not scale to a region or the whole
country. These operators count their input first. Small inputs use a plain window. Larger inputs
are range-partitioned into slices that are sorted in parallel, and each slice is then offset by
the totals of the preceding slices.

Counting checkpoints the input. If the input is already cheap to reread and an upper bound on its
row count is known, pass that bound as ``rows`` to skip this step.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldrx.operators.joins import skew_safe_join
from fieldrx.storage import checkpoint, checkpoint_counted, get_small_row_threshold

Order = Sequence[Column | str]

# An aggregate function (``F.min`` or ``F.max``) and its input column.
Extreme = tuple[Callable[[Column], Column], Column]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``."""
    return top_per_group(df, keys, order, 1, "_place").drop("_place")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    limit: int,
    name: str,
    ties: bool = False,
) -> DataFrame:
    """Rank each group's rows in column ``name`` and keep ranks up to ``limit``.

    If ``ties`` is set, tied rows share a rank. Spark applies the limit in each task before the
    shuffle, so skewed groups are reduced early.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(name, (F.rank() if ties else F.row_number()).over(window))
    return ranked.where(F.col(name) <= limit).withColumn(name, F.col(name).cast("long"))


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    name: str,
    start: int = 1,
    rows: int | None = None,
) -> DataFrame:
    """Number the rows of each group from ``start``. ``order`` should leave no ties."""
    df, rows = _ensure_row_count(df, rows)
    if rows <= get_small_row_threshold(df.sparkSession):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return df.withColumn(name, row_number.cast("long") + (start - 1))

    sorted_df = _range_partition(df, group_cols, order, rows).sortWithinPartitions(
        *group_cols, *order
    )
    sliced = checkpoint(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
    sizes = sliced.groupBy("_slice").agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_from")
    )
    offsets = sizes.select(
        "_slice", (_sum_preceding_slices("_rows") - F.col("_from")).alias("_shift")
    )
    numbered = skew_safe_join(sliced, offsets, ["_slice"])
    return numbered.select(
        *df.columns, (F.col("_position") + F.col("_shift") + start).alias(name)
    )


def sum_before(weight: str, group_cols: Sequence[str], order: Order) -> Column:
    """Sum ``weight`` over preceding rows with a plain window. Use for groups of bounded size."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(running_window) - F.col(weight)


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Order,
    weight: str,
    name: str,
    rows: int | None = None,
) -> DataFrame:
    """Add the sum of ``weight`` over the group's preceding rows. ``order`` should leave no ties."""
    df, rows = _ensure_row_count(df, rows)
    if rows <= get_small_row_threshold(df.sparkSession):
        return df.withColumn(name, sum_before(weight, group_cols, order))

    sliced = checkpoint(_range_partition(df, group_cols, order, rows))
    totals = sliced.groupBy("_slice").agg(F.sum(weight).alias("_total"))
    offsets = totals.select("_slice", _sum_preceding_slices("_total").alias("_offset"))
    running_sum = F.col("_offset") + sum_before(weight, ["_slice"], order)
    return skew_safe_join(sliced, offsets, ["_slice"]).select(
        *df.columns, running_sum.alias(name)
    )


def rank_descending(
    df: DataFrame,
    value_col: str,
    ranks: Mapping[str, Sequence[str]],
    rows: int | None = None,
) -> DataFrame:
    """Add one rank column per entry of ``ranks``, which maps output names to grouping columns.

    A rank is 1 plus the number of rows in the group with a greater ``value_col``. Large inputs are
    ranked using their distinct values and counts, which avoids sorting a large group or a large
    set of tied rows.
    """
    df, rows = _ensure_row_count(df, rows)
    if rows <= get_small_row_threshold(df.sparkSession):
        rank_cols = {
            name: F.rank().over(_contest(cols, value_col))
            for name, cols in ranks.items()
        }
        return df.withColumns(
            {name: rank.cast("long") for name, rank in rank_cols.items()}
        )

    keys = [
        *dict.fromkeys(column for cols in ranks.values() for column in cols),
        value_col,
    ]
    tie_key = F.struct(*keys).alias("_tie")
    ties = _rank_ties(
        df.groupBy(*keys).agg(F.count("*").alias("_rows")), value_col, ranks, tie_key
    )
    return skew_safe_join(df.select("*", tie_key), ties, ["_tie"]).drop("_tie")


def with_running_extremes(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    lesser: Mapping[str, Extreme],
    greater: Mapping[str, Extreme],
    rows: int | None = None,
) -> DataFrame:
    """Add min/max columns over the group's rows with a ``lesser`` or ``greater`` ``value_col``.

    ``value_col`` should be unique within each group. The result is null where no row qualifies.
    """
    df, rows = _ensure_row_count(df, rows)
    extremes = {**lesser, **greater}

    def build_window(name: str, keys: Sequence[str], order_col: str) -> WindowSpec:
        window = Window.partitionBy(*keys).orderBy(
            order_col if name in lesser else F.desc(order_col)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def build_extremes(keys: Sequence[str]) -> dict[str, Column]:
        return {
            n: agg(col).over(build_window(n, keys, value_col))
            for n, (agg, col) in extremes.items()
        }

    if rows <= get_small_row_threshold(df.sparkSession):
        return df.withColumns(build_extremes(group_cols))

    sliced = checkpoint(_range_partition(df, group_cols, [value_col], rows))
    stats = sliced.groupBy("_slice").agg(
        *(agg(col).alias(n) for n, (agg, col) in extremes.items())
    )
    cross_slice = (
        agg(name)
        .over(build_window(name, ["_slice.group"], "_slice.number"))
        .alias(f"_{name}")
        for name, (agg, _) in extremes.items()
    )
    combined = (
        (F.least if extremes[name][0] is F.min else F.greatest)(
            in_slice, f"_{name}"
        ).alias(name)
        for name, in_slice in build_extremes(["_slice"]).items()
    )
    return skew_safe_join(
        sliced, stats.select("_slice", *cross_slice), ["_slice"]
    ).select(*df.columns, *combined)


def _ensure_row_count(df: DataFrame, rows: int | None) -> tuple[DataFrame, int]:
    return checkpoint_counted(df) if rows is None else (df, rows)


def _rank_ties(
    ties: DataFrame, value_col: str, ranks: Mapping[str, Sequence[str]], tie_key: Column
) -> DataFrame:
    """Compute the ranks for each ``tie_key``, which represents ``_rows`` tied rows."""
    ties, count = checkpoint_counted(ties)
    if count <= get_small_row_threshold(ties.sparkSession):
        windows = {name: _contest(cols, value_col) for name, cols in ranks.items()}
        running = (F.sum("_rows").over(window) for window in windows.values())
        tied = (
            F.sum("_rows").over(window.rangeBetween(0, 0))
            for window in windows.values()
        )
        return ties.select(
            tie_key, *((a - b + 1).alias(n) for n, a, b in zip(ranks, running, tied))
        )

    # Compute all ranks in a single sort, keyed by rank name and that rank's grouping columns.
    keys = [column for column in ties.columns if column not in (value_col, "_rows")]

    def build_group_key(name: str) -> Column:
        key_cols = (
            F.when(F.lit(key in ranks[name]), F.col(key)).alias(key) for key in keys
        )
        return F.struct(F.lit(name).alias("_rank"), *key_cols)

    group_key = F.explode(F.array(*map(build_group_key, ranks))).alias("_contest")
    exploded = ties.select(
        tie_key, F.struct(value_col).alias(value_col), "_rows", group_key
    )
    counts = exploded.groupBy("_contest", value_col).agg(F.sum("_rows").alias("_equal"))
    max_rows = count * len(ranks)
    counts = with_preceding_sum(
        counts, ["_contest"], [F.desc(value_col)], "_equal", "_above", max_rows
    )
    rank_cols = {
        name: F.when(F.col("_contest._rank") == name, F.col("_above") + 1)
        for name in ranks
    }
    by_tie = exploded.join(counts, ["_contest", value_col]).groupBy("_tie")
    return by_tie.agg(*(F.max(rank_cols[name]).alias(name) for name in ranks))


def _contest(group_cols: Sequence[str], value_col: str) -> WindowSpec:
    return Window.partitionBy(*group_cols).orderBy(F.desc(value_col))


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order: Order, rows: int
) -> DataFrame:
    """Range-partition ``df`` and add a ``_slice`` key made of the group and partition ID.

    Range boundaries are sampled, so the result must be checkpointed before it is reused. Spark
    collects a few hundred sample rows per partition, so the partition count is limited to what
    ``rows`` or the available cores require. The key is a struct because structs with null fields
    still match in joins.
    """
    spark = df.sparkSession
    target_partitions = max(
        rows // max(get_small_row_threshold(spark), 1) + 1,
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = min(
        target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    key = F.struct(
        F.struct(*group_cols).alias("group"), F.spark_partition_id().alias("number")
    )
    return df.repartitionByRange(num_partitions, *group_cols, *order).withColumn(
        "_slice", key
    )


def _sum_preceding_slices(weight: str) -> Column:
    return sum_before(weight, ["_slice.group"], ["_slice.number"])
