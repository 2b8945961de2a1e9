"""Base class and source reader for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldrx.sinks.keyed_table import KeyedTable
from fieldrx.sources.schemas import SCHEMAS


def stream_table(
    spark: SparkSession, input_path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files recursively from ``input_path`` with the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_path)


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint in ``folder``.

    After a restart, Spark replays the unfinished batch with the same batch ID. Each table skips
    batches it has already committed, so ``apply`` resumes where it was interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the single stream that ``apply`` processes."""

    @abstractmethod
    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query with ``trigger`` options, e.g. ``processingTime="1 hour"``."""
        writer = self.prepare(*streams).writeStream.outputMode("update")
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.apply(str(batch_id), batch_df)
        )
        writer = writer.trigger(**trigger) if trigger else writer
        return writer.start(checkpointLocation=f"{self.folder}/progress")

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys, **options)
