"""Merge-on-read upserts and deletes on top of a batched table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldrx.operators.joins import KeyFilter
from fieldrx.operators.ranking import first_per_key
from fieldrx.sinks.batched_table import BatchedTable, Transform, merge_aggregates
from fieldrx.storage import get_broadcast_threshold, size_in_bytes


class KeyedTable(BatchedTable):
    """A table with one row per non-null key. Batches write only changes; the latest version wins.

    Files are sorted by the first key column. Put the date first so that a batch can skip older data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **layout_options,
    ) -> None:
        versioned_schema = f"{schema}, _version BIGINT, _deleted BOOLEAN"
        super().__init__(spark, path, versioned_schema, self._current, **layout_options)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)

    def read(self, prefilter: Transform | None = None) -> DataFrame:
        """Return the current rows. ``prefilter`` may filter on key columns before deduplication."""
        partitions = self.parts().values()
        base = self.scan([folders[0] for folders in partitions])
        change_folders = [folder for folders in partitions for folder in folders[1:]]
        if not change_folders:
            snapshot = prefilter(base) if prefilter else base
        elif prefilter:
            snapshot = self._current(prefilter(self.scan(self.folders())))
        elif self._are_few(changes := self.scan(change_folders)):
            # Broadcast the changes to avoid shuffling the base data.
            snapshot = base.join(F.broadcast(changes), self.keys, "left_anti")
            snapshot = snapshot.unionByName(self._current(changes))
        else:
            snapshot = self._current(base.unionByName(changes))
        return snapshot.where("NOT _deleted").selectExpr(*self.schema.names)

    def upsert(
        self, batch: str, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys that are in ``replacing`` but not in ``rows``."""
        changes = self._as_changes(rows)
        if replacing is not None and self.folders():
            with_tombstones = changes.unionByName(
                self._as_changes(replacing, deleted=True)
            )
            changes = first_per_key(with_tombstones, self.keys, ["_deleted"])
        self.append(batch, changes)

    def merge(self, batch: str, rows: DataFrame, combine: Transform) -> KeyFilter:
        """Merge ``rows`` (one per key) with the stored rows using ``combine`` and upsert the result.

        Returns a filter on the batch's keys for updating dependent tables.
        """
        key_filter = KeyFilter(rows.select(*self.schema.names), self.keys)
        if not self.has_applied(batch):
            if self.folders():
                rows = combine(
                    self.read(key_filter.matching).unionByName(key_filter.rows)
                )
            self.upsert(batch, rows)
        return key_filter

    def accumulate(
        self, batch: str, rows: DataFrame, **agg_functions: Callable[[str], Column]
    ) -> KeyFilter:
        """Merge partial aggregates into the table using ``merge_aggregates``."""
        return self.merge(batch, rows, merge_aggregates(self.keys, **agg_functions))

    def replace(self, batch: str, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        if not self.has_applied(batch):
            self.commit(batch, self._as_changes(rows), self.part, self.folders())

    def _are_few(self, changes: DataFrame) -> bool:
        (key_bytes,) = changes.agg(
            size_in_bytes(self.schema[key] for key in self.keys)
        ).first()
        return key_bytes <= get_broadcast_threshold(self.spark)

    def _current(self, versions: DataFrame) -> DataFrame:
        return first_per_key(versions, self.keys, [F.desc("_version")]).where(
            "NOT _deleted"
        )

    def _in_order(self, rows: DataFrame, *leading_columns: str) -> DataFrame:
        return rows.sortWithinPartitions(*leading_columns, self.keys[0])

    def _as_changes(self, rows: DataFrame, deleted: bool = False) -> DataFrame:
        cast_exprs = (
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        )
        return rows.selectExpr(
            *cast_exprs, f"{len(self._log())}L AS _version", f"{deleted} AS _deleted"
        )
