"""File pruning for incremental reads of the fact table.

Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so filtering on ``loaded_at`` scans
every file. To avoid this, an index stores the maximum ``loaded_at`` per file. Files are keyed by
path, size and modification time, so rewritten files are reindexed. A lost index can be rebuilt
with one full scan.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.sources.files import scan_files

FILE = ["file_path", "file_size", "file_modification_time"]

# Maximum number of paths in a file filter. Above this limit, fall back to a full scan.
MAX_NAMED_FILES = 20_000


class FactFiles(NamedTuple):
    """A single ``scan`` of the fact table and the root ``folder`` of its data files."""

    scan: DataFrame
    folder: str


def index_files(
    facts: DataFrame, folder: str, previous_index: DataFrame | None = None
) -> DataFrame:
    """Compute ``last_loaded`` for each file of ``facts``, which must be a plain scan of ``folder``.

    Files already in ``previous_index`` are not read.
    """
    key_cols = [f"_metadata.{name}" for name in FILE]

    def build_index(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(F.max("loaded_at").alias("last_loaded"))

    if previous_index is None:
        return build_index(facts)
    files_df = scan_files(facts.sparkSession, folder).select(*key_cols)
    unindexed_df = filter_by_files(
        facts, files_df.join(previous_index, FILE, "left_anti")
    )
    return (
        previous_index.join(files_df, FILE, "left_semi")
        .unionByName(build_index(unindexed_df))
        .distinct()
    )


def filter_by_files(scan: DataFrame, files: DataFrame) -> DataFrame:
    """Restrict ``scan`` to ``files``, or return it unfiltered above ``MAX_NAMED_FILES`` files."""
    paths = [path for (path,) in files.select("file_path").take(MAX_NAMED_FILES + 1)]
    if len(paths) > MAX_NAMED_FILES:
        return scan
    return scan.where(F.col("_metadata.file_path").isin(paths))
