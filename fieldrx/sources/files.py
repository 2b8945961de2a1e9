"""List and filter files as DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Scan a folder recursively, returning the ``roster_files`` columns plus ``length``.

    Files are read only if ``content`` is used. Distributed file systems don't track creation
    time, so ``created_at`` holds the modification time.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=glob
    )
    return reader.load(folder).select(
        F.col("path").alias("file_path"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("created_at"),
        "content",
        "length",
    )


def filter_files_by_name(files: DataFrame, pattern: str) -> DataFrame:
    """Return the files whose name matches the regex ``pattern``, anchored at the start."""
    return files.where(F.col("file_name").rlike(f"^(?:{pattern})"))


def find_latest_file(files: DataFrame, pattern: str) -> str | None:
    """Return the path of the latest matching file, if any, without reading file contents."""
    candidates_df = filter_files_by_name(files, pattern).select(
        "created_at", "file_path"
    )
    latest_file = candidates_df.orderBy(
        F.desc("created_at"), F.desc("file_path")
    ).first()
    return latest_file.file_path if latest_file else None
