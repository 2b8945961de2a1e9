"""The job on the stream of ``prescriber_updates``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrx.operators.changes import invalid_updates, get_valid_updates
from fieldrx.operators.joins import KeyFilter
from fieldrx.operators.privacy import is_restricted
from fieldrx.sinks.tables import write_batch
from fieldrx.sources.tables import Tables
from fieldrx.streaming.job import StreamJob


class RestrictedPrescribers(StreamJob):
    """Track the prescribers whose metrics must be masked, so opt-outs take effect immediately.

    The list is seeded from the prescriber master. The job stores all update IDs to deduplicate
    redeliveries, and each prescriber's latest update so an out-of-order one cannot overwrite it.
    """

    def __init__(self, tables: Tables, folder: str) -> None:
        super().__init__(tables.spark, folder)
        self.at_start = tables.prescribers.where(is_restricted()).selectExpr(
            "rel_id", "false AS newly_restricted"
        )
        self.seen = self.table("seen", "update_id BIGINT", keys=["update_id"])
        self.decisions = self.table(
            "decisions",
            """rel_id STRING, updates_seen BIGINT,
            latest STRUCT<effective_date DATE, update_id BIGINT, restricts BOOLEAN>""",
            keys=["rel_id"],
        )
        self.restricted = self.table(
            "restricted",
            """rel_id STRING, update_id BIGINT, effective_date DATE,
            updates_seen BIGINT, newly_restricted BOOLEAN""",
            keys=["rel_id"],
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        default_cols = (
            "NULL AS update_id",
            "NULL AS effective_date",
            "0 AS updates_seen",
        )
        self.restricted.upsert(
            "opening master", self.at_start.selectExpr("*", *default_cols)
        )
        return updates

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        write_batch(invalid_updates(batch_df), f"{self.folder}/quarantine", batch_id)
        restricts = (is_restricted() & ~F.col("is_deleted")).alias("restricts")
        valid = get_valid_updates(batch_df).select(
            "rel_id", "effective_date", "update_id", restricts
        )
        incoming = KeyFilter(valid.distinct(), ["update_id"])
        unseen = incoming.rows.join(
            self.seen.read(incoming.matching), "update_id", "left_anti"
        )
        by_prescriber = unseen.groupBy("rel_id").agg(
            F.count("*").alias("updates_seen"),
            F.max(F.struct("effective_date", "update_id", "restricts")).alias("latest"),
        )
        changed = self.decisions.accumulate(batch_id, by_prescriber, latest=F.max)

        opt_outs = (
            self.decisions.read(changed.matching)
            .select("*", "latest.*")
            .where("restricts")
        )
        upserts = opt_outs.join(self.at_start, "rel_id", "left").fillna(
            {"newly_restricted": True}
        )
        self.restricted.upsert(
            batch_id, upserts, replacing=self.restricted.read(changed.matching)
        )
        # Commit the update IDs last, so a replayed batch still treats the same updates as new.
        self.seen.upsert(batch_id, incoming.rows)

    def result(self) -> DataFrame:
        return self.restricted.read()
