"""Read and write Parquet folders bucketed by prescriber for shuffle-free joins on ``rel_id``.

Spark stores bucketing metadata in its catalog. This module stores it in a sidecar file instead and
registers a table only while writing or opening the folder. No shared metastore is required, the
folder can be renamed, and other readers see plain Parquet.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fieldrx.storage import to_absolute_path, create_text, read_text

BUCKET_KEY = "rel_id"


def write_buckets(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write a new folder with one file per bucket, sorted by prescriber."""
    writer = repartition_by_bucket(df, num_buckets).write.bucketBy(
        num_buckets, BUCKET_KEY
    )
    with _temp_external_table(df.sparkSession) as table_name:
        writer.sortBy(BUCKET_KEY).saveAsTable(
            table_name, "parquet", path=to_absolute_path(df.sparkSession, path)
        )
    # Store the schema too, since an empty table has no data files to infer it from.
    metadata = {"buckets": num_buckets, "columns": df.schema.toNullable().toDDL()}
    create_text(df.sparkSession, f"{path}/_buckets", json.dumps(metadata))


def repartition_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Co-partition with a bucketed table so a join won't shuffle it. No-op for 0 buckets."""
    return df.repartition(num_buckets, BUCKET_KEY) if num_buckets else df


def bucket_count(spark: SparkSession, path: str) -> int:
    """Return the number of buckets in a folder, or 0 if it is not bucketed."""
    return _read_bucket_metadata(spark, path).get("buckets", 0)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, preserving any bucketing from ``write_buckets``."""
    if not (metadata := _read_bucket_metadata(spark, path)):
        return spark.read.parquet(path)
    location = to_absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_external_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({metadata['columns']}) USING parquet "
            f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {metadata['buckets']} BUCKETS "
            f"LOCATION '{location}'"
        )
        return spark.table(table_name)


def _read_bucket_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(read_text(spark, f"{path}/_buckets") or "{}")


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit, leaving its files intact."""
    table_name = f"fieldrx_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
