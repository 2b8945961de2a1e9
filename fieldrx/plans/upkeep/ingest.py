"""Ingestion of vendor deliveries and roster files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, sum_fact_counts
from fieldrx.functions.periods import month_label
from fieldrx.functions.products import is_one_of
from fieldrx.functions.text import null_if_empty
from fieldrx.operators.recipients import is_valid_recipient
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import write_table
from fieldrx.sources.arrivals import FactFiles
from fieldrx.sources.deliveries import FACTS_SCHEMA, read_deliveries
from fieldrx.sources.rosters import FIELD_ROSTER, read_rosters
from fieldrx.sources.schemas import FACT_MONTH
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint, resolve_output_folder

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def delivery_rejection_reason(settings: Settings) -> Column:
    """Return the first failed check or ``ACCEPTED``. Reversals, zeros and duplicates are valid."""
    products = {
        *settings.classified_products,
        *settings.market_products,
        *settings.retired_products,
    }
    return (
        F.when(null_if_empty("rel_id").isNull(), "no_prescriber")
        .when(F.col("rx_date").isNull(), "no_date")
        .when(F.col("trx").isNull(), "no_amount")
        .when(
            F.col("product").isNull() | ~is_one_of(sorted(products)), "unknown_product"
        )
        .when(F.col("loaded_at").isNull(), "no_load_time")
        .when(F.col("rx_date") > F.col("loaded_at").cast("date"), "future_date")
        .when(F.abs("nrx") > F.abs("trx"), "nrx_above_trx")
        .otherwise(ACCEPTED)
    )


class DeliveredFacts:
    """Ingested vendor rows, partitioned by status (accepted or quarantined) and month.

    The folder is the file sink of a checkpointed streaming query. Each delivery is parsed once, and
    its valid and invalid rows are committed together, giving exactly-once ingestion across reruns
    and interruptions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def ingest(self, input_dir: str, multiline: bool = False) -> None:
        """Validate and store the unprocessed files in ``input_dir``."""
        is_valid = F.col("outcome") == ACCEPTED
        parse_error = F.when(F.col("unparsable").isNotNull(), "unparsable")
        df = (
            read_deliveries(self.spark, input_dir, multiline)
            .withColumn(
                "outcome",
                F.coalesce(parse_error, delivery_rejection_reason(self.settings)),
            )
            .withColumn("status", F.when(is_valid, ACCEPTED).otherwise(QUARANTINED))
            .withColumn(
                FACT_MONTH, F.when(is_valid, month_label("rx_date")).otherwise("none")
            )
        )
        writer = df.writeStream.partitionBy("status", FACT_MONTH).trigger(
            availableNow=True
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress")
        writer.start(f"{self.folder}/rows", "parquet").awaitTermination()

    def accepted(self) -> DataFrame:
        """Return the valid rows, with the ``rx_facts`` schema plus ``rx_month``."""
        return (
            self._stored()
            .where(F.col("status") == ACCEPTED)
            .select(*FACTS_SCHEMA.names, FACT_MONTH)
        )

    def files(self) -> FactFiles:
        return FactFiles(self.accepted(), f"{self.folder}/rows")

    def quarantined(self) -> DataFrame:
        """Return the rejected rows with their ``outcome``, plus the raw text of unparsable rows."""
        return (
            self._stored()
            .where(F.col("status") == QUARANTINED)
            .drop("status", FACT_MONTH)
        )

    def summary(self) -> DataFrame:
        """Return the row count and volume of all deliveries by load date and outcome."""
        load_date = F.col("loaded_at").cast("date").alias("load_date")
        by_day = self._stored().groupBy(load_date, "outcome")
        return cast_decimals_to_double(
            by_day.agg(F.count("*").alias("row_count"), sum_fact_counts().alias("trx"))
        )

    def _stored(self) -> DataFrame:
        extra_ddl = (
            f"unparsable STRING, outcome STRING, status STRING, {FACT_MONTH} STRING"
        )
        return self.spark.read.schema(f"{FACTS_SCHEMA.toDDL()}, {extra_ddl}").parquet(
            f"{self.folder}/rows"
        )


def roster_workbook_ingest(
    spark: SparkSession, data: TableSource, output_dir: str | None = None
) -> DataFrame:
    """Ingest all field rosters, and record each rejected file with the reason.

    Each row holds an area ID and its owner's email address as strings, plus the source file and
    sheet row. Files are parsed in parallel, and a corrupt file does not block the others.
    """
    folder = resolve_output_folder(spark, output_dir)
    parsed_df = checkpoint(
        read_rosters(Tables.of(spark, data).roster_files, FIELD_ROSTER)
    )
    errors_df = parsed_df.dropna(subset="problem").select("file_path", "problem")
    write_table(errors_df, f"{folder}/roster_problems")
    roster_df = parsed_df.where(F.col("problem").isNull()).select(
        "file_path",
        "source_row",
        "geo_id",
        "email",
        is_valid_recipient().alias("email_valid"),
    )
    return write_table(roster_df, f"{folder}/roster_rows")
