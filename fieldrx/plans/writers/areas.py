"""The area hierarchy and sheet layout of the writer workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import total
from fieldrx.operators import geography
from fieldrx.operators.geography import AREA_KEY, AREA_NAME
from fieldrx.operators.layout import (
    NEW_WRITER_TEMPLATE,
    SHEET_SOURCE,
    WRITER_TEMPLATE,
    with_sheet_source,
    get_workbook_areas,
    build_writer_sheets,
)
from fieldrx.operators.privacy import PRIVACY_FLAG
from fieldrx.operators.writers import (
    get_disclosable_writers,
    explode_writers_to_sheets,
    territory_rank,
)
from fieldrx.plans.writers.detail import build_volumes
from fieldrx.plans.writers.reports import build_new_writer_rows
from fieldrx.session import run_concurrently
from fieldrx.settings import DEFAULTS, LEVELS, Settings
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint


def area_hierarchy(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each reported area with its parent, sort position, and ZIP and prescriber counts.

    Includes every named region, district and territory in the ZIP alignment, except unassigned
    regions and districts and their descendants. ``area_no`` orders siblings by name, matching the
    workbook tab order.
    """
    tables = Tables.of(spark, data)
    prescribers_per_zip = tables.prescribers.groupBy("zip").agg(
        F.count("*").alias("residents")
    )
    areas = geography.build_area_hierarchy(
        tables.zip_alignment.join(prescribers_per_zip, "zip", "left"),
        [F.count("*").alias("zip_count"), total("residents").alias("prescriber_count")],
    )
    numbered_areas = geography.number_areas(areas)
    return numbered_areas.select(*AREA_KEY, "area_no", "zip_count", "prescriber_count")


def workbook_sheets(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the file name, sheets and row counts of every workbook without writing any files.

    Each workbook starts with the area's ``own`` sheet, even if it is empty, followed by a ``new``
    sheet if there are new writers, and then a ``child`` sheet for each direct child area.
    """
    tables = Tables.of(spark, data)
    areas = checkpoint(get_workbook_areas(tables.zip_alignment, settings))
    volumes = build_volumes(tables, settings).select(*LEVELS, PRIVACY_FLAG, "focus_trx")
    ranked, new_writer_counts = run_concurrently(
        spark,
        lambda: territory_rank(volumes),
        lambda: checkpoint(
            _count_sheet_rows(build_new_writer_rows(tables, areas, settings))
        ),
    )
    writer_counts = _count_sheet_rows(
        explode_writers_to_sheets(
            get_disclosable_writers(ranked, settings), areas, settings
        )
    )

    row_counts = with_sheet_source(writer_counts, WRITER_TEMPLATE).unionByName(
        with_sheet_source(new_writer_counts, NEW_WRITER_TEMPLATE)
    )
    sheets = build_writer_sheets(areas, {NEW_WRITER_TEMPLATE: new_writer_counts})
    sheets_with_counts = sheets.join(
        row_counts.drop(*AREA_NAME), list(SHEET_SOURCE), "left"
    )
    return sheets_with_counts.drop(*SHEET_SOURCE).fillna({"row_count": 0})


def _count_sheet_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*AREA_NAME).agg(F.count("*").alias("row_count"))
