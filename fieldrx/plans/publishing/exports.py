"""Parquet and CSV exports of the writer reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.text import as_text_cell
from fieldrx.operators.geography import AREA_NAME
from fieldrx.plans.writers.reports import build_writer_rows
from fieldrx.settings import DEFAULTS, LEVELS, Settings
from fieldrx.sinks.csv_files import read_sheet_csv, write_sheet_csv
from fieldrx.sinks.tables import read_area_reports, write_area_reports
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import resolve_output_folder


def area_reports(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the writer reports for all three levels as Parquet, partitioned by week and area."""
    path = f"{resolve_output_folder(spark, output_dir)}/area_reports"
    return publish_area_reports(Tables.of(spark, data), path, settings)


def publish_area_reports(
    tables: Tables,
    path: str,
    settings: Settings = DEFAULTS,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Write or overwrite one week's reports under ``path`` and return all stored weeks.

    Rerun this to restate a week after late-arriving facts. Other weeks are left untouched.
    """
    rows = build_writer_rows(tables, settings, levels)
    write_area_reports(rows, path, settings.data_week)
    return read_area_reports(tables.spark, path, rows.schema)


def spreadsheet_text_export(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each territory's report as a CSV file and read the files back for verification.

    CSV has no cell types, so ZIP code, NPI and data week are prefixed with an apostrophe to make
    spreadsheets treat them as text.
    """
    rows = build_writer_rows(
        Tables.of(spark, data), settings, ["territory"]
    ).withColumns(
        {
            "zip": as_text_cell(F.col("zip")),
            "npi": as_text_cell(F.col("npi")),
            "data_week": as_text_cell(F.date_format("data_week", "yyyyMMdd")),
        }
    )
    folder = f"{resolve_output_folder(spark, output_dir)}/territory_csv"
    schema = rows.drop(*AREA_NAME).schema
    write_sheet_csv(rows, schema.names, folder)
    return read_sheet_csv(spark, folder, schema).select(
        "rel_id",
        "territory",
        "row_no",
        "last_name",
        "address1",
        "address2",
        "zip",
        "npi",
        "data_week",
        "focus_trx",
    )
