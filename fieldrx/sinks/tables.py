"""Parquet tables that are overwritten in full or by weekly partition."""

from collections.abc import Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldrx.operators.geography import AREA_NAME
from fieldrx.sources.buckets import read_parquet, write_buckets
from fieldrx.sources.tables import InputError
from fieldrx.storage import hidden_sibling_path, list_names, commit_staged_folder


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), buckets: int = 0
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table.

    The existing table stays in place until the new one is complete, so ``df`` may read from it.
    Tables with one row per prescriber can use ``buckets`` instead of partitions.
    """
    spark = df.sparkSession
    commit_staged_folder(spark, stage_table(df, path, partition_by, buckets), path)
    return read_parquet(spark, path) if buckets else read_table(spark, path, df.schema)


def stage_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), buckets: int = 0
) -> str:
    """Write ``df`` to a hidden staging folder next to ``path`` and return the staging path."""
    staging_path = hidden_sibling_path(path, "staged")
    if buckets:
        write_buckets(df, staging_path, buckets)
        return staging_path
    # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    output = df.hint("rebalance", *partition_by) if partition_by else df
    output.write.parquet(staging_path, partitionBy=list(partition_by))
    return staging_path


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with an explicit schema so a partition value like ``01`` is not inferred as 1."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def write_batch(df: DataFrame, path: str, batch: str) -> None:
    """Overwrite one ``batch`` partition, so that replaying the batch is idempotent."""
    partition_path = f"{path}/batch={quote(batch, safe='')}"
    commit_staged_folder(
        df.sparkSession, stage_table(df, partition_path), partition_path
    )


def week_partition_path(path: str, data_week: date) -> str:
    return f"{path}/data_week={data_week}"


def overwrite_week(
    df: DataFrame,
    path: str,
    data_week: date,
    partition_by: Sequence[str] = (),
    buckets: int = 0,
) -> DataFrame:
    """Overwrite one ``data_week`` partition and return its rows."""
    stored = write_table(
        df.drop("data_week"),
        week_partition_path(path, data_week),
        partition_by,
        buckets,
    )
    return stored.withColumn("data_week", F.lit(data_week)).selectExpr(*df.columns)


def has_week(spark: SparkSession, path: str, data_week: date) -> bool:
    return bool(list_names(spark, week_partition_path(path, data_week)))


def read_week(spark: SparkSession, path: str, data_week: date) -> DataFrame:
    """Read a partition written by ``overwrite_week``, raising ``InputError`` if it is missing."""
    if not has_week(spark, path, data_week):
        raise InputError(f"{path} has not been stored for the week ending {data_week}")
    return read_parquet(spark, week_partition_path(path, data_week))


def write_area_reports(df: DataFrame, path: str, data_week: date) -> None:
    """Write sheet rows partitioned by week, level and area, without a worksheet's row limit.

    A rerun overwrites the entire week, not just the areas present in ``df``. Otherwise, an area
    emptied by late reversals would retain stale rows.
    """
    overwrite_week(df, path, data_week, AREA_NAME)


def read_area_reports(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all published weeks.

    Empty partition values are read back as null. Area names are never null, so nulls are restored
    to empty strings.
    """
    return read_table(spark, path, schema).fillna({"area_name": ""})
