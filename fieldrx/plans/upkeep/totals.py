"""Weekly totals, updated incrementally with each delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, sum_fact_counts
from fieldrx.functions.periods import month_label, week_ending
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.batched_table import BatchedTable, merge_aggregates
from fieldrx.sinks.tables import write_batch

KEYS = ("rel_id", "product", "week_ending")


class WeeklyTotals:
    """A stored table of totals per prescriber, product and week.

    Facts are assigned to weeks by event date, so late rows and reversals restate past weeks. Each
    batch is stored as partial aggregates, merged on read and periodically compacted by month. Merge
    cost therefore depends on batch size, not lateness. Reapplying a batch is a no-op.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.folder, self.settings = folder, settings
        self.table = BatchedTable(
            spark,
            f"{folder}/totals",
            """rel_id STRING, product STRING, week_ending DATE, trx DECIMAL(18, 3),
            nrx DECIMAL(18, 3), fact_rows BIGINT, last_loaded_at TIMESTAMP_NTZ""",
            merge_aggregates(KEYS, last_loaded_at=F.max),
            part=month_label("week_ending"),
        )

    def apply(self, batch_id: str, facts: DataFrame) -> None:
        """Merge a batch of facts into the totals, quarantining rows with a null key column."""
        if self.table.has_applied(batch_id):
            return
        has_key = F.expr(
            "rel_id IS NOT NULL AND product IS NOT NULL AND rx_date IS NOT NULL"
        )
        write_batch(facts.where(~has_key), f"{self.folder}/set_aside", batch_id)

        week = week_ending("rx_date", self.settings.data_week).alias("week_ending")
        by_week = facts.where(has_key).groupBy("rel_id", "product", week)
        totals = by_week.agg(
            sum_fact_counts("trx").alias("trx"),
            sum_fact_counts("nrx").alias("nrx"),
            F.count("*").alias("fact_rows"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        # The aggregation already produces evenly sized partitions, so skip the second shuffle.
        self.table.append(batch_id, totals, regroup=False)

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self.table.read_by_key(KEYS))
