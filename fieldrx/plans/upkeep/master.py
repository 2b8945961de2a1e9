"""Current state and history of the prescriber master, built from the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.changes import (
    as_initial_records,
    deciding_records,
    invalid_updates,
    build_prescriber_versions,
    get_valid_updates,
)
from fieldrx.operators.privacy import PRIVACY_FLAG
from fieldrx.sinks.keyed_table import KeyedTable
from fieldrx.sinks.tables import write_batch, write_table
from fieldrx.sources.schemas import MASTER_COLUMNS, SCHEMAS
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import resolve_output_folder


class PrescriberMaster:
    """Prescriber master table that accepts change feed batches in any order.

    Each row stores its effective date, and deleted prescribers are kept as tombstones.
    This prevents a late-arriving older update from overwriting a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        metadata_ddl = "update_id BIGINT, effective_date DATE, is_deleted BOOLEAN"
        schema = f"{SCHEMAS['prescribers'].toDDL()}, {metadata_ddl}"
        self.table = KeyedTable(spark, f"{folder}/master", schema, keys=["rel_id"])

    def open_with(self, prescribers: DataFrame) -> None:
        """Load the vendor's full master as the initial snapshot for the change feed."""
        self.table.merge(
            "opening master", as_initial_records(prescribers), deciding_records
        )

    def apply(self, batch_id: str, updates: DataFrame) -> None:
        """Upsert a batch of updates and quarantine the invalid ones."""
        if self.table.has_applied(batch_id):
            return
        write_batch(invalid_updates(updates), f"{self.folder}/quarantine", batch_id)
        latest_df = deciding_records(
            get_valid_updates(updates).select(*self.table.schema.names)
        )
        self.table.merge(batch_id, latest_df, deciding_records)

    def read(self) -> DataFrame:
        current = self.table.read().where("NOT is_deleted")
        return current.select(
            "rel_id", *MASTER_COLUMNS, F.col("update_id").alias("last_update_id")
        )


def prescriber_history(
    spark: SparkSession, data: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each prescriber's ZIP code and privacy flag.

    These two values determine which sheet a prescriber appears on and what it shows, so they are
    needed to audit or reproduce a past report.
    """
    tables = Tables.of(spark, data)
    history = build_prescriber_versions(
        tables.prescribers, tables.prescriber_updates, ["zip", PRIVACY_FLAG]
    )
    return write_table(
        history, f"{resolve_output_folder(spark, output_dir)}/prescriber_history"
    )
