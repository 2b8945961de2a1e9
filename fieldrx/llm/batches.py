"""Helpers for processing text in Python workers in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldrx.llm.corpus import text_or_empty

GROUP_BYTES = 2**21
ROW_BYTES = 64
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Built = TypeVar("Built")


def set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``2 * GROUP_BYTES`` unless the session already sets a limit.

    A task holds several copies of each batch, in both the JVM and Python, including off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 2 * GROUP_BYTES)


def with_utf8(docs: DataFrame, keep_cols: Sequence[Column | str] = ()) -> DataFrame:
    """Select ``keep_cols`` followed by the text as bytes, as ``iter_text_batches`` expects."""
    return docs.select(*keep_cols, text_or_empty().cast("binary").alias("utf8"))


def iter_text_batches(batches: Batches) -> Iterator[tuple[list[pa.Array], list[bytes]]]:
    """Yield ``(passthrough columns, texts)`` in slices of about ``GROUP_BYTES`` of text."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // GROUP_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            *passthrough, texts = batch.slice(start, end - start).columns
            yield passthrough, texts.to_pylist()


def annotate(
    docs: DataFrame,
    annotate_fn: Callable[[list[bytes]], Iterable[tuple]],
    fields_ddl: str,
    keep_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` plus the ``fields_ddl`` columns that ``annotate_fn`` yields per text."""
    text_df = with_utf8(docs, keep_cols)
    annotation_schema = StructType.fromDDL(fields_ddl)
    schema = StructType([*text_df.schema[:-1], *annotation_schema])
    names = schema.names
    types = to_arrow_schema(annotation_schema).types

    def annotate_partition(batches: Batches) -> Batches:
        for passthrough, texts in iter_text_batches(batches):
            columns = map(pa.array, zip(*annotate_fn(texts)), types)
            yield pa.record_batch([*passthrough, *columns], names=names)

    return text_df.mapInArrow(annotate_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    process_fn: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
    schema: StructType | str,
    batch_rows: int,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``process_fn`` to batches of complete groups, passing each group's start offset.

    Unlike ``applyInArrow``, this makes one call per ``batch_rows`` rows, however small the groups.
    Keys must be non-null integers, and the caller must bound the group size.
    """

    def find_group_starts(table: pa.Table) -> np.ndarray:
        key_changed = np.any(
            [np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0
        )
        return np.flatnonzero(np.append(True, key_changed))

    def map_partition(batches: Batches) -> Batches:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            for offset in range(0, batch.num_rows, batch_rows):
                table = pa.Table.from_batches(
                    [*pending, batch.slice(offset, batch_rows)]
                )
                starts = find_group_starts(table)
                pending = table.slice(starts[-1]).to_batches()
                if len(starts) > 1:
                    yield process_fn(table.slice(0, starts[-1]), starts[:-1])
        if pending:
            yield process_fn(pa.Table.from_batches(pending), np.zeros(1, np.int64))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(map_partition, schema)
    )


def broadcast_and_build(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that calls ``factory(*args)`` once per process.

    The caller must bound the size of ``args``.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_create
