"""Diff two input snapshots, or verify a snapshot against its stored checksums."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.checksums import (
    DAYS,
    ChecksumTree,
    as_date,
    changed_rows,
    differing_nodes,
)
from fieldrx.plans.upkeep.seals import (
    DAY_COLUMNS,
    current_tree,
    open_table,
    sealed_tree,
)
from fieldrx.session import run_concurrently
from fieldrx.sinks.tables import write_table
from fieldrx.sources.schemas import SCHEMAS
from fieldrx.sources.tables import MART_INPUTS, InputError
from fieldrx.storage import resolve_output_folder


def diff_snapshots(
    spark: SparkSession,
    old_dir: str,
    new_dir: str,
    tables: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Write each table's removed and added rows, and return their counts by record key.

    Whole rows are compared, so an update is one removal and one addition, and duplicates count
    separately. The record key is ``call_id``, falling back to ``rel_id``, then the first column. For
    prescribers in both snapshots of the master or plan, ``changed_columns`` lists what differs.

    Stored checksums are compared first when available. Unchanged tables are then skipped, and
    only the differing days of the other tables are read.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    for table_name in tables:
        run_concurrently(
            spark,
            *(
                partial(open_table, spark, path, table_name)
                for path in (old_dir, new_dir)
            ),
        )

    def diff_table(table_name: str) -> DataFrame:
        tree_loaders = (
            partial(current_tree, spark, path, table_name)
            for path in (old_dir, new_dir)
        )
        changes = changed_rows(*run_concurrently(spark, *tree_loaders))
        return _summarize_by_record(
            table_name, write_table(changes, f"{output_folder}/{table_name}_changes")
        )

    return _compare_tables(spark, tables, diff_table)


def verify_snapshot(
    spark: SparkSession, snapshot_dir: str, tables: Sequence[str]
) -> DataFrame:
    """Return the days in each table whose rows no longer match the snapshot's stored checksums.

    Requires a full scan. ``rows_gained`` is 0 where rows were only modified, and ``day`` is null
    for undated rows. The result is empty for an intact snapshot.
    """

    def verify_table(table_name: str) -> DataFrame:
        df, path = open_table(spark, snapshot_dir, table_name)
        stored_tree, _ = sealed_tree(df, table_name, path)
        if stored_tree is None:
            raise InputError(f"{path} holds no checksums")
        changed_days, _ = differing_nodes(
            stored_tree, ChecksumTree.build(df, DAY_COLUMNS.get(table_name)), DAYS
        )
        day = as_date(F.col("day"))
        row_count_delta = F.col("gained")
        return changed_days.rows.select(
            day.alias("day"), row_count_delta.alias("rows_gained")
        )

    return _compare_tables(spark, tables, verify_table)


def _compare_tables(
    spark: SparkSession, tables: Sequence[str], compare: Callable[[str], DataFrame]
) -> DataFrame:
    if not (table_names := list(dict.fromkeys(tables))):
        raise InputError("choose at least one table")
    results = run_concurrently(spark, *(partial(compare, name) for name in table_names))
    tagged_results = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in zip(table_names, results)
    )
    return reduce(DataFrame.union, tagged_results)


def _summarize_by_record(table_name: str, changes: DataFrame) -> DataFrame:
    columns = SCHEMAS[table_name].names
    key = next(
        column for column in ("call_id", "rel_id", columns[0]) if column in columns
    )
    changed_columns = F.lit(None).cast("string")
    if table_name in MART_INPUTS:
        old, new = (
            F.max(F.when(F.col(n) > 0, F.struct(*columns)))
            for n in ("removed", "added")
        )
        diff_exprs = (F.when(~old[c].eqNullSafe(new[c]), c) for c in sorted(columns))
        changed_columns = F.when(
            old.isNotNull() & new.isNotNull(), F.concat_ws(",", *diff_exprs)
        )
    return changes.groupBy(F.col(key).cast("string").alias("record_id")).agg(
        F.sum("removed").alias("removed_rows"),
        F.sum("added").alias("added_rows"),
        changed_columns.alias("changed_columns"),
    )
