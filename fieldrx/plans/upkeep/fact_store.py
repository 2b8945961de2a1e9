"""Prescription fact store that uses compaction to keep reads fast as deliveries accumulate."""

from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, sum_fact_counts
from fieldrx.functions.periods import Period, month_label
from fieldrx.sinks.batched_table import BatchedTable
from fieldrx.sources.arrivals import FactFiles
from fieldrx.sources.schemas import FACT_MONTH, SCHEMAS
from fieldrx.storage import remove_own_folder

LANDED = "landed"
ACTIVE = "active"
ARCHIVE = "archive"
UNDATED = "undated"


class FactStore:
    """Fact table with a landing area that ``compact`` repartitions by section and month.

    Each change is one atomic commit, so an interrupted job never loses or duplicates rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = BatchedTable(spark, folder, SCHEMAS["rx_facts"].toDDL())
        self._made_here: set[str] = set()

    def land(self, batch_id: str, facts: DataFrame) -> None:
        """Append ``facts`` partitioned by load date, unless ``batch_id`` was already applied."""
        if not self.table.has_applied(batch_id):
            partition = F.concat_ws("-", F.lit(LANDED), F.col("loaded_at").cast("date"))
            self._made_here.update(self.table.commit(batch_id, facts, partition))

    def compact(self, data_week: date, lookback_weeks: int) -> None:
        """Compact landed facts into monthly partitions and archive facts older than the lookback.

        Only partitions that gain or lose rows are rewritten, into evenly sized files. Superseded
        folders are deleted only if this instance wrote them. Those from earlier runs are left for
        a retention job; ``table.unused_folders`` lists them.
        """
        cutoff = Period.weeks_ending(data_week, lookback_weeks).first
        partitions = self.table.parts()
        section = F.when(F.col("rx_date") < cutoff, ARCHIVE).otherwise(ACTIVE)
        target = F.concat_ws(
            "-", section, F.coalesce(month_label("rx_date"), F.lit(UNDATED))
        )

        def is_compaction_candidate(section: str, month: str) -> bool:
            cutoff_month = f"{cutoff:%Y%m}"
            return {ACTIVE: month <= cutoff_month, ARCHIVE: month >= cutoff_month}.get(
                section, True
            )

        groups = self._groups()
        candidate_dfs = (
            self.table.scan(folders).select(
                F.lit("-".join(key)).alias("old"), target.alias("new")
            )
            for key, folders in groups.items()
            if is_compaction_candidate(*key)
        )
        moves = (
            reduce(DataFrame.union, candidate_dfs)
            .where("old <> new")
            .distinct()
            .collect()
        )
        if not moves:
            return
        affected = {partition for move in moves for partition in move}
        replaced = groups[LANDED, ""] + [
            f for name in affected for f in partitions.get(name, ())
        ]
        written = self.table.commit(
            uuid4().hex, self.table.scan(replaced), target, replaced
        )
        for folder in self._made_here.intersection(replaced):
            remove_own_folder(self.table.spark, self.table.location(folder))
        self._made_here = self._made_here.difference(replaced).union(written)

    def facts(self) -> DataFrame:
        """Return all facts with ``section`` and ``rx_month`` columns for partition pruning."""
        derived_month = F.coalesce(month_label("rx_date"), F.lit(UNDATED))
        partition_dfs = (
            self.table.scan(folders).withColumns(
                {
                    "section": F.lit(section),
                    FACT_MONTH: F.lit(month) if month else derived_month,
                }
            )
            for (section, month), folders in self._groups().items()
        )
        return reduce(DataFrame.union, partition_dfs)

    def files(self) -> FactFiles | None:
        """Return the current data files, or None if the store is empty."""
        folders = self.table.folders()
        return (
            FactFiles(self.table.scan(folders), self.table.location(""))
            if folders
            else None
        )

    def summary(self) -> DataFrame:
        """Return control totals per section and month."""
        by_month = self.facts().groupBy("section", FACT_MONTH)
        totals = by_month.agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("rel_id").alias("prescriber_count"),
            sum_fact_counts("trx").alias("trx"),
            sum_fact_counts("nrx").alias("nrx"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        return cast_decimals_to_double(totals)

    def _groups(self) -> dict[tuple[str, str], list[str]]:
        """Group folders by section and month. Landing folders form one group with no month."""
        groups: dict[tuple[str, str], list[str]] = {(LANDED, ""): []}
        for partition, folders in self.table.parts().items():
            section, _, month = partition.partition("-")
            groups.setdefault((section, "" if section == LANDED else month), []).extend(
                folders
            )
        return groups
