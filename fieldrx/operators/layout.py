"""Workbook layout: the sheets in each workbook and the row order within each sheet."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.functions import naming
from fieldrx.operators.geography import (
    AREA_KEY,
    AREA_NAME,
    build_area_hierarchy,
    filter_geography,
    parent_level,
)
from fieldrx.operators.ranking import Order, number_rows
from fieldrx.settings import Settings
from fieldrx.storage import get_small_row_threshold

FIRST_DATA_ROW = 2

# Identifies a sheet's content: the rows of one area name at one level, rendered by one template.
SHEET_SOURCE = ("template_name", "source_level", "source_name")

WRITER_TEMPLATE = "writer_sheet"
NEW_WRITER_TEMPLATE = "new_writer_sheet"
CALL_PLAN_TEMPLATE = "call_plan_sheet"
SUNSET_TEMPLATE = "sunset_sheet"

# Kind and name of the optional sheets. Non-empty ones follow an area's main sheet in this order.
EXTRA_SHEETS = {
    NEW_WRITER_TEMPLATE: ("new", naming.NEW_WRITER_SHEET),
    SUNSET_TEMPLATE: ("sunset", naming.SUNSET_SHEET),
}


def number_sheet_rows(
    df: DataFrame, order: Order, row_count: int | None = None
) -> DataFrame:
    """Add ``row_no``, a row's position on its area's sheet, starting below the header."""
    return number_rows(df, AREA_NAME, order, "row_no", FIRST_DATA_ROW, row_count)


def number_by_name(df: DataFrame) -> DataFrame:
    return number_sheet_rows(df, ["last_name", "rel_id"])


def build_sheet_rows(
    prescribers: DataFrame,
    max_rows: int,
    to_sheets: Callable[[DataFrame], DataFrame],
    sort_columns: Sequence[str],
    descending: int = 0,
) -> DataFrame:
    """Explode the materialized ``prescribers`` (at most ``max_rows``) into numbered sheet rows.

    The first ``descending`` sort columns are sorted in descending order. For large inputs, only
    the sort columns go through the sort, and the other columns are joined back on ``rel_id``.
    """
    order = [*map(F.desc, sort_columns[:descending]), *sort_columns[descending:]]
    if max_rows <= get_small_row_threshold(prescribers.sparkSession):
        return number_sheet_rows(to_sheets(prescribers), order, max_rows)
    numbered = number_sheet_rows(
        to_sheets(prescribers).select(*AREA_NAME, *sort_columns), order, max_rows
    )
    return prescribers.join(numbered.select(*AREA_NAME, "rel_id", "row_no"), "rel_id")


def with_sheet_source(df: DataFrame, template_name: str) -> DataFrame:
    """Add the ``SHEET_SOURCE`` columns, which link an area's rows or sheets to a template."""
    source = (F.lit(template_name), F.col("area_level"), F.col("area_name"))
    return df.withColumns(dict(zip(SHEET_SOURCE, source)))


def get_workbook_areas(alignment: DataFrame, settings: Settings) -> DataFrame:
    """Return the areas that get a writer workbook, with the workbook's ``file_name``."""
    return build_area_hierarchy(alignment).withColumn(
        "file_name", naming.writer_file_name(settings)
    )


def areas_with_rows(areas: DataFrame, df: DataFrame) -> DataFrame:
    return filter_geography(areas, df.select(*AREA_NAME).distinct())


def build_writer_sheets(
    areas: DataFrame, extra_rows: Mapping[str, DataFrame]
) -> DataFrame:
    """List each workbook's sheets in order: main sheet, non-empty extra sheets, then child areas.

    The list is built from the areas rather than their rows, so an empty area still gets a workbook.
    """

    def build_extra_sheets(template: str) -> DataFrame:
        kind, name = map(F.lit, EXTRA_SHEETS[template])
        non_empty_areas = with_sheet_source(
            areas_with_rows(areas, extra_rows[template]), template
        )
        return non_empty_areas.withColumns({"sheet_name": name, "sheet_kind": kind})

    main_sheets = with_sheet_source(areas, WRITER_TEMPLATE).withColumns(
        {"sheet_name": naming.writer_sheet_name(), "sheet_kind": F.lit("own")}
    )
    keyed_by_parent = main_sheets.select(
        parent_level().alias("area_level"),
        F.col("parent_name").alias("area_name"),
        *SHEET_SOURCE,
        "sheet_name",
        F.lit("child").alias("sheet_kind"),
    )
    child_sheets = areas.join(keyed_by_parent, list(AREA_NAME))
    sheets = reduce(
        DataFrame.unionByName,
        [main_sheets, *map(build_extra_sheets, extra_rows), child_sheets],
    )

    kinds = ["own", *(kind for kind, _ in EXTRA_SHEETS.values()), "child"]
    kind_order = F.array_position(F.lit(kinds), F.col("sheet_kind"))
    workbook_window = Window.partitionBy(*AREA_KEY).orderBy(kind_order, "source_name")
    return sheets.select(
        *AREA_KEY,
        F.row_number().over(workbook_window).cast("long").alias("sheet_no"),
        "file_name",
        "sheet_name",
        "sheet_kind",
        *SHEET_SOURCE,
    )
