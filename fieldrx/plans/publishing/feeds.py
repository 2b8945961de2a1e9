"""End-to-end weekly pipeline from the raw feeds to the writer workbooks and messages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.periods import month_label
from fieldrx.operators.changes import (
    as_initial_records,
    deciding_records,
    invalid_updates,
    get_valid_updates,
)
from fieldrx.operators.privacy import PRIVACY_FLAG
from fieldrx.operators.writers import HIERARCHY_RANKS
from fieldrx.plans.calls.log import CLEANED_CALLS, duplicate_calls
from fieldrx.plans.publishing.run import RunOptions
from fieldrx.plans.publishing.writer_run import WORKBOOK_INPUTS, publish_week
from fieldrx.plans.upkeep.ingest import ACCEPTED, QUARANTINED, delivery_rejection_reason
from fieldrx.session import run_concurrently
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import read_table, write_table
from fieldrx.sources.calendar import current_data_week
from fieldrx.sources.schemas import FACT_MONTH
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import resolve_output_folder


def feeds_to_reports_run(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Validate the facts, apply the change feed, deduplicate calls, and publish the week.

    Writes the cleaned tables to ``feeds/<week>``, along with the rejected rows, their rejection
    reasons, and a ``stage_counts`` table of rows read, kept and rejected per stage. Nothing is
    published unless all three stages succeed. Returns the key metrics for every writer sheet row.
    """
    tables = Tables.of(spark, data)
    output_root = resolve_output_folder(spark, output_dir)
    tables.require(*WORKBOOK_INPUTS, "area_roster", "prescriber_updates")
    folder = f"{output_root}/feeds/{current_data_week(tables.data_weeks)}"
    (facts, quarantined), (master, invalid_updates), (calls, duplicates) = (
        run_concurrently(
            spark,
            lambda: _validate_facts(tables, settings, folder),
            lambda: _merge_master(tables, folder),
            lambda: _drop_duplicate_calls(tables, folder),
        )
    )
    rejected = {
        "rx_facts": quarantined,
        "prescriber_updates": invalid_updates,
        "call_log": duplicates,
    }
    counts = (
        _count_stage_rows(name, getattr(tables, name), df)
        for name, df in rejected.items()
    )
    write_table(reduce(DataFrame.union, counts), f"{folder}/stage_counts")

    cleaned_tables = tables.replacing(
        rx_facts=facts, prescribers=master, call_log=calls
    )
    publication, _ = publish_week(cleaned_tables, settings, output_root, options)
    metric_cols = (
        *HIERARCHY_RANKS,
        "calls",
        PRIVACY_FLAG,
        "zip",
        "trend",
        "focus_trx",
        "market_trx",
    )
    return publication.rows.select(
        "area_level", "rel_id", "area_name", "row_no", *metric_cols
    )


def _validate_facts(
    tables: Tables, settings: Settings, folder: str
) -> tuple[DataFrame, DataFrame]:
    is_valid = F.col("outcome") == ACCEPTED
    validated = tables.rx_facts.withColumn(
        "outcome", delivery_rejection_reason(settings)
    ).withColumns(
        {
            "status": F.when(is_valid, ACCEPTED).otherwise(QUARANTINED),
            FACT_MONTH: F.when(is_valid, month_label("rx_date")).otherwise("none"),
        }
    )
    stored = write_table(validated, f"{folder}/rx_facts", ["status", FACT_MONTH])
    return tuple(
        stored.where(F.col("status") == status) for status in (ACCEPTED, QUARANTINED)
    )


def _merge_master(tables: Tables, folder: str) -> tuple[DataFrame, DataFrame]:
    snapshot = as_initial_records(tables.prescribers)
    updates = tables.prescriber_updates
    records = deciding_records(
        snapshot.union(get_valid_updates(updates).select(*snapshot.columns))
    )
    return (
        write_table(
            records.where("NOT is_deleted").drop("is_deleted"), f"{folder}/prescribers"
        ),
        write_table(invalid_updates(updates), f"{folder}/invalid_updates"),
    )


def _drop_duplicate_calls(tables: Tables, folder: str) -> tuple[DataFrame, DataFrame]:
    duplicates = duplicate_calls(tables.spark, tables, folder)
    reasons = duplicates.selectExpr(
        "call_id", "concat('duplicate of ', kept_call_id) AS problem"
    )
    return (
        read_table(tables.spark, f"{folder}/{CLEANED_CALLS}", tables.call_log.schema),
        write_table(
            tables.call_log.join(reasons, "call_id"), f"{folder}/duplicate_calls"
        ),
    )


def _count_stage_rows(
    stage: str, input_rows: DataFrame, rejected_rows: DataFrame
) -> DataFrame:
    flags = input_rows.selectExpr("false AS aside").union(
        rejected_rows.selectExpr("true")
    )
    return flags.selectExpr(
        f"'{stage}' AS stage",
        "count_if(NOT aside) AS rows_read",
        "count_if(NOT aside) - count_if(aside) AS rows_kept",
        "count_if(aside) AS rows_set_aside",
    )
