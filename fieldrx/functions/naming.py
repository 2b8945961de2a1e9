"""Expressions for file names, sheet names, headings and email text.

They read the ``area_level``, ``parent_name`` and ``area_name`` columns of an area row.
"""

import re
from collections.abc import Callable, Sequence
from html import escape

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from fieldrx.settings import LEVELS, Settings

# Static text: two sheet names, the email subject and the banner for redirected test emails.
NEW_WRITER_SHEET = "New This Week"
SUNSET_SHEET = "Sunsetted This Week"
SUBJECT_TEMPLATE = "%s %s Writers for Week Ending %s"
TEST_BANNER_TEMPLATE = "<h3>This email is for testing and is only being sent to these recipients:<ul>{items}</ul></h3>"


def safe_area_name(column: str) -> Column:
    """Replace slashes in an area name with hyphens, as file and sheet names cannot contain them."""
    return F.translate(column, "/", "-")


def writer_file_name(settings: Settings) -> Column:
    """Build the file name of a writer workbook.

    Territory file names include the district because territory names are not unique.
    """
    level = F.col("area_level")
    name = safe_area_name("area_name")
    qualified_name = F.concat_ws("-", safe_area_name("parent_name"), name)
    prefix = F.lit(settings.file_prefix)
    title = F.when(level == "region", level).otherwise(_level_title())
    area = F.when(level == "territory", qualified_name).otherwise(name)
    return _unique_file_name(
        lambda week: F.format_string("%s %s %s %s.xlsx", prefix, title, week, area),
        settings,
    )


def writer_sheet_name() -> Column:
    prefix = F.when(F.col("area_level") == "district", "District ").otherwise("")
    return F.concat(prefix, safe_area_name("area_name"))


def call_plan_file_name(settings: Settings) -> Column:
    name = F.when(F.col("area_level") != "national", safe_area_name("area_name"))
    return _unique_file_name(
        lambda week: F.concat(
            F.concat_ws("-", "area_level", name, week), F.lit(".xlsx")
        ),
        settings,
    )


def heading_month(heading: Column, settings: Settings) -> Column:
    """Map headings ``Focus C12`` (oldest) through ``Focus C1`` to months, and others to null."""
    initial = settings.focus_label[0]
    rest = settings.focus_label[1:]
    pattern = rf"^(?iu:{re.escape(initial)}){re.escape(rest)} [Cc](\d+)"
    months_back = F.regexp_extract(heading, pattern, 1).try_cast("int")
    months = F.lit(list(settings.months)).cast("array<string>")
    return F.when(
        months_back.between(1, 12), F.try_element_at(months, 13 - months_back)
    )


def label_month_columns(headings: Column, settings: Settings) -> Column:
    """Replace relative months in the ``headings`` array with calendar months."""
    label = F.lit(f"{settings.focus_label} ")
    return F.transform(
        headings,
        lambda cell: F.coalesce(F.concat(label, heading_month(cell, settings)), cell),
    )


def message_subject(settings: Settings) -> Column:
    week = F.lit(settings.data_week.isoformat())
    return F.format_string(SUBJECT_TEMPLATE, _level_title(), "area_name", week)


def message_body(template: Column, settings: Settings) -> Column:
    """Substitute the area-level placeholder, then ``{data_week}``, and remove newlines."""
    placeholder = F.concat(F.lit("{"), "area_level", F.lit("}"))
    with_area = F.replace(template, placeholder, F.col("area_name"))
    with_week = F.replace(
        with_area, F.lit("{data_week}"), F.lit(settings.data_week.isoformat())
    )
    return F.replace(with_week, F.lit("\n"), F.lit(""))


def redirect_banner(recipients: Sequence[str]) -> Column:
    return F.lit(
        TEST_BANNER_TEMPLATE.format(
            items="".join(f"<li>{escape(address)}</li>" for address in recipients)
        )
    )


def _unique_file_name(
    build_name: Callable[[Column], Column], settings: Settings
) -> Column:
    """Resolve file name collisions between distinct area names, such as A/B and A-B.

    The first area in sort order keeps the name; the others get ``_2``, ``_3``, etc. after the week.
    This uses a window function, so apply it to all areas before filtering.
    """
    week = F.lit(settings.data_week.isoformat())
    rank = F.dense_rank().over(
        Window.partitionBy(build_name(week)).orderBy("area_name")
    )
    return build_name(F.concat_ws("_", week, F.nullif(rank, F.lit(1))))


def _level_title() -> Column:
    # Avoid ``initcap``: its first call takes seconds on each executor to build Unicode tables.
    return F.coalesce(
        *(F.when(F.col("area_level") == level, level.title()) for level in LEVELS)
    )
