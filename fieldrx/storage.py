"""Helpers for cluster shared storage, reliable checkpoints and small metadata files."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Maximum row count at which a DataFrame may be sorted in a single task.
SMALL_ROW_THRESHOLD_KEY = "spark.fieldrx.smallRows"
DEFAULT_SMALL_ROW_THRESHOLD = 100_000

# Maximum measured size, in bytes, at which a DataFrame may be broadcast.
BROADCAST_THRESHOLD_KEY = "spark.fieldrx.broadcastBytes"
DEFAULT_BROADCAST_THRESHOLD = 32 * 2**20

# Journal file that records each table's backup path while a multi-table commit is in progress.
SWAP_JOURNAL = "_swapping"

_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="fieldrx-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, requested: str | None = None) -> str:
    """Return ``requested`` if given, otherwise a unique path under the shared folder."""
    return (
        requested.rstrip("/")
        if requested
        else f"{shared_folder(spark)}/fieldrx/{uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def checkpoint_measured(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute the aggregates ``measures`` in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(value.alias(name) for name, value in measures.items())
    )
    return checkpoint(observed), observation.get


def write_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint_measured``, but materialize ``df`` as Parquet in the shared folder.

    Intended for iterative algorithms. A checkpoint inherits its plan's size estimate, which each
    self-join squares, whereas a Parquet table gives Spark its actual size.
    """
    observation = Observation()
    scratch = _SCRATCH_FOLDER.get()
    path = (
        f"{scratch}/{uuid4().hex}"
        if scratch
        else resolve_output_folder(df.sparkSession)
    )
    observed = df.observe(
        observation, *(value.alias(name) for name, value in measures.items())
    )
    observed.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), observation.get


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder that ``write_with_metrics`` writes to, and delete it on exit."""
    folder = resolve_output_folder(spark)
    token = _SCRATCH_FOLDER.set(folder)
    try:
        yield folder
    finally:
        _SCRATCH_FOLDER.reset(token)
        remove_own_folder(spark, folder)


def checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, metrics = checkpoint_measured(df, rows=F.count("*"))
    return checkpointed, metrics["rows"]


def get_small_row_threshold(spark: SparkSession) -> int:
    return int(
        spark.conf.get(SMALL_ROW_THRESHOLD_KEY, str(DEFAULT_SMALL_ROW_THRESHOLD))
    )


def size_in_bytes(fields: Iterable[StructField]) -> Column:
    """Return a size aggregate for ``fields``: 8 bytes per value plus string and binary lengths."""
    return F.expr(f"coalesce(sum({_row_size_expr(fields)}), 0)")


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_THRESHOLD))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    return (
        F.broadcast(df)
        if size_bytes <= get_broadcast_threshold(df.sparkSession)
        else df
    )


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for ``df``, regardless of Spark's size estimates.

    Spark estimates a projection of a wide table as a fraction of the compressed file size. The
    in-memory size can be a hundred times larger, and a checkpoint inherits the estimate.
    """
    return df.hint("merge")


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved as Spark's readers resolve it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Like ``to_qualified_uri``, but unescaped, for use as a table location."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a metadata folder, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def hidden_sibling_path(path: str, purpose: str) -> str:
    """Return a unique path in a hidden sibling folder of ``path``, which readers ignore."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}.{purpose}/{name.replace('=', '-')}-{uuid4().hex}"


def commit_staged_folder(spark: SparkSession, staged: str, path: str) -> None:
    """Rename the completed ``staged`` folder to ``path``, archiving any existing data first."""
    backup_path = archive_path(spark, path)
    try:
        _rename(spark, staged, path)
    except OSError:
        if backup_path:
            _rename(spark, backup_path, path)
        raise


def commit_staged_folders(
    spark: SparkSession, folder: str, staged: Mapping[str, str]
) -> None:
    """Move several staged folders into ``folder`` as one all-or-nothing commit.

    A failure rolls back the swaps made so far. If the process is killed, ``resolve_committed_path``
    still resolves to the previous versions, and the next call restores them first.
    """
    _rollback_swaps(spark, folder)
    existing = {name for name in staged if exists(spark, f"{folder}/{name}")}
    journal = {
        name: hidden_sibling_path(name, "replaced") if name in existing else None
        for name in staged
    }
    create_text(spark, f"{folder}/{SWAP_JOURNAL}", json.dumps(journal))
    try:
        for name, staged_path in staged.items():
            if name in existing:
                archive_path(spark, f"{folder}/{name}", f"{folder}/{journal[name]}")
            _rename(spark, staged_path, f"{folder}/{name}")
        archive_path(spark, f"{folder}/{SWAP_JOURNAL}")
    except Exception:
        _rollback_swaps(spark, folder)
        raise


def resolve_committed_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of ``name`` as of the last completed ``commit_staged_folders`` call."""
    backup_path = _read_pending_swaps(spark, folder).get(name)
    has_backup = backup_path and exists(spark, f"{folder}/{backup_path}")
    return f"{folder}/{backup_path if has_backup else name}"


def archive_path(
    spark: SparkSession, path: str, retired: str | None = None
) -> str | None:
    """Move ``path``, if it exists, to a backup location (under ``.replaced`` by default)."""
    if not exists(spark, path):
        return None
    retired = retired or hidden_sibling_path(path, "replaced")
    make_folder(spark, retired.rpartition("/")[0])
    _rename(spark, path, retired)
    return retired


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a uniquely named folder. The caller must have created it in this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def change_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Recursively replace the file name suffix ``old`` with ``new`` under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    listing = fs.listFiles(hadoop_path, True)
    paths = []
    while listing.hasNext():
        paths.append(listing.next().getPath())
    for path in paths:
        name = path.toString()
        if name.endswith(old):
            _rename(spark, name, name.removesuffix(old) + new)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, so readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def _row_size_expr(fields: Iterable[StructField], prefix: str = "") -> str:
    terms = ["8L"]
    for field in fields:
        name = f"{prefix}`{field.name}`"
        terms.append("8")
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_expr(field.dataType, f"{name}."))
        elif isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({name}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType)):
            raise TypeError(f"cannot measure the collection {name}")
    return " + ".join(terms)


def _read_pending_swaps(spark: SparkSession, folder: str) -> dict[str, str | None]:
    return json.loads(read_text(spark, f"{folder}/{SWAP_JOURNAL}") or "{}")


def _rollback_swaps(spark: SparkSession, folder: str) -> None:
    for name, backup_path in _read_pending_swaps(spark, folder).items():
        if backup_path is None:
            archive_path(spark, f"{folder}/{name}")
        elif exists(spark, f"{folder}/{backup_path}"):
            commit_staged_folder(spark, f"{folder}/{backup_path}", f"{folder}/{name}")
    archive_path(spark, f"{folder}/{SWAP_JOURNAL}")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
