"""Plain Parquet tables with a batch commit log, for clusters without a table format."""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldrx.operators.joins import KeyFilter
from fieldrx.storage import create_text, list_names, read_text

Transform = Callable[[DataFrame], DataFrame]

MAX_BATCH_FOLDERS = 16


class BatchedTable:
    """A single-writer table that appends batches without reading existing data.

    Each batch is written to its own folder, optionally partitioned by ``part``, and committed by
    adding a small log file. Readers see the previous snapshot until that file exists, and replays
    of a committed batch are ignored. ``combine`` merges the batches' rows on read. A partition
    that reaches ``max_folders`` is compacted into one folder without rewriting other partitions.
    Files are never deleted; see ``unused_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Transform = lambda df: df,
        part: Column | None = None,
        max_folders: int = MAX_BATCH_FOLDERS,
    ) -> None:
        self.spark = spark
        self.path = path
        self.combine = combine
        self.part = part
        self.file_schema = StructType.fromDDL(schema)
        self.max_folders = max_folders

    def exists(self) -> bool:
        return bool(self._log())

    def has_applied(self, batch: str) -> bool:
        return any(
            entry.partition("-")[2] == quote(batch, safe="") for entry in self._log()
        )

    def read(self) -> DataFrame:
        return self.combine(self.scan(self.folders())).select(*self.file_schema.names)

    def read_by_key(self, keys: Sequence[str]) -> DataFrame:
        """Read the table, shuffling only the base rows that later batches may have changed.

        The base is each partition's oldest folder. Equivalent to ``read`` provided that ``combine``
        groups by non-null ``keys`` and every batch is already grouped by them.
        """
        partitions = self.parts().values()
        snapshot = self.scan(
            [folders[0] for folders in partitions if len(folders) == 1]
        )
        if change_folders := [
            folder for folders in partitions for folder in folders[1:]
        ]:
            changes = self.scan(change_folders)
            base = self.scan([folders[0] for folders in partitions if len(folders) > 1])
            affected, unaffected = KeyFilter(changes.select(*keys), keys).split(base)
            merged = self.combine(affected.unionByName(changes))
            snapshot = snapshot.unionByName(unaffected).unionByName(merged)
        return snapshot

    def append(self, batch: str, rows: DataFrame, regroup: bool = True) -> None:
        """Append a batch. If ``regroup`` is false, each task writes one file per partition."""
        if self.has_applied(batch):
            return
        full_partitions = (
            folders
            for folders in self.parts().values()
            if len(folders) >= self.max_folders
        )
        if folders_to_compact := [
            folder for folders in full_partitions for folder in folders
        ]:
            self.commit(
                uuid4().hex,
                self.combine(self.scan(folders_to_compact)),
                self.part,
                folders_to_compact,
            )
        self.commit(batch, rows, self.part, regroup=regroup)

    def commit(
        self,
        batch: str,
        rows: DataFrame,
        part: Column | None,
        replaced_folders: Iterable[str] = (),
        regroup: bool = True,
    ) -> list[str]:
        """Commit ``rows`` in place of ``replaced_folders`` and return the new folders."""
        version = f"{len(self._log()):09}"
        obsolete_folders = set(replaced_folders)
        batch_folder = f"{version}-{uuid4().hex}"
        cast_columns = [
            F.col(f.name).cast(f.dataType).alias(f.name) for f in self.file_schema
        ]
        if part is None:
            self._in_order(rows.select(*cast_columns)).write.parquet(
                self.location(batch_folder)
            )
            new_folders = [batch_folder]
        else:
            with_partition = rows.select(*cast_columns, part.alias("part"))
            output = (
                with_partition.hint("rebalance", "part") if regroup else with_partition
            )
            self._in_order(output, "part").write.parquet(
                self.location(batch_folder), partitionBy="part"
            )
            children = list_names(self.spark, self.location(batch_folder))
            new_folders = [
                f"{batch_folder}/{folder}"
                for folder in children
                if folder.startswith("part=")
            ]
        active_folders = [
            folder for folder in self.folders() if folder not in obsolete_folders
        ] + new_folders
        log_entry_path = f"{self.path}/_log/{version}-{quote(batch, safe='')}"
        create_text(self.spark, log_entry_path, json.dumps(active_folders))
        return new_folders

    def folders(self) -> list[str]:
        """Return the folders in the current snapshot, oldest first."""
        log = self._log()
        return (
            json.loads(read_text(self.spark, f"{self.path}/_log/{log[-1]}"))
            if log
            else []
        )

    def parts(self) -> dict[str, list[str]]:
        folders_by_partition = defaultdict(list)
        for folder in self.folders():
            folders_by_partition[folder.partition("=")[2]].append(folder)
        return dict(folders_by_partition)

    def scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = (
                F.lit(None).cast(f.dataType).alias(f.name) for f in self.file_schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(self.file_schema).parquet(
            *map(self.location, folders)
        )

    def location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def unused_folders(self) -> list[str]:
        """Return the folders that a retention job may delete while no write is in progress."""
        existing_folders = set()
        for batch_folder in list_names(self.spark, f"{self.path}/data"):
            children = list_names(self.spark, self.location(batch_folder))
            existing_folders |= {
                f"{batch_folder}/{child}"
                for child in children
                if child.startswith("part=")
            } or {batch_folder}
        return [
            self.location(folder)
            for folder in sorted(existing_folders - set(self.folders()))
        ]

    def _in_order(self, rows: DataFrame, *leading_columns: str) -> DataFrame:
        return rows

    def _log(self) -> list[str]:
        return list_names(self.spark, f"{self.path}/_log")


def merge_aggregates(
    keys: Sequence[str], **agg_functions: Callable[[str], Column]
) -> Transform:
    """Return a transform that merges partial aggregates by ``keys``.

    Columns are summed unless ``agg_functions`` specifies a different aggregation.
    """

    def combine(df: DataFrame) -> DataFrame:
        value_columns = (name for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(
            *(agg_functions.get(c, F.sum)(c).alias(c) for c in value_columns)
        )

    return combine
