"""Helpers for the few steps that run Python inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, islice
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS = 10_000

Record = dict[str, Any]


class TaskFolder:
    """Access a shared storage folder from a Spark task, where the Hadoop client is unavailable."""

    def __init__(self, uri: str) -> None:
        self.filesystem, self.path = FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )

    def open(self, name: str) -> pa.NativeFile:
        return self.filesystem.open_input_file(f"{self.path}/{name}")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to ``name`` once complete.

        This prevents a failed or duplicate task attempt from leaving a partial file at ``name``.
        """
        temp_path = f"{self.path}/.{uuid4().hex}"
        stream = self.filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except Exception:
            self.filesystem.delete_file(temp_path)
            raise
        self.filesystem.move(temp_path, f"{self.path}/{name}")


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[Record]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, in Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = iter(transform(row for batch in batches for row in batch.to_pylist()))
        while chunk := list(islice(rows, BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def flat_map_rows(
    df: DataFrame, transform: Callable[[Record], Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Apply ``transform`` to each row and flatten the results."""
    return map_rows(df, lambda rows: chain.from_iterable(map(transform, rows)), schema)


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work if it has fewer input files than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if len(df.inputFiles()) < parallelism else df
