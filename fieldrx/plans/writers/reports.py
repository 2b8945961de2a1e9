"""The writer lists of every area.

Each report builds what it needs from the raw tables. Given ``stored_dir``, the folder into which
``ranked_detail`` and ``call_counts`` were stored, it reads those instead of the facts and calls.
If the week was closed into that folder, the new writers come from there too.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double
from fieldrx.operators.calls import count_calls, join_call_counts
from fieldrx.operators.cohorts import (
    SUNSET_COLUMNS,
    new_writers,
    new_writers_by_area,
    find_sunset_writers,
)
from fieldrx.operators.geography import (
    AREA_NAME,
    align_prescribers,
    build_area_hierarchy,
    explode_workbook_areas,
)
from fieldrx.operators.joins import skew_safe_join
from fieldrx.operators.layout import build_sheet_rows
from fieldrx.operators.privacy import PRIVACY_FLAG, mask_restricted
from fieldrx.operators.ranking import rank_descending
from fieldrx.operators.writers import (
    HIERARCHY_RANKS,
    INDICATORS,
    is_active_writer,
    with_hierarchy_ranks,
    masked_columns,
    get_disclosable_writers,
    sheet_order,
    with_current_records,
    with_writer_metrics,
    writer_rows,
)
from fieldrx.plans.writers.detail import build_volumes
from fieldrx.settings import DEFAULTS, LEVELS, NATION, NATION_CODE, Settings
from fieldrx.sinks.tables import has_week, read_week
from fieldrx.sources.buckets import repartition_by_bucket
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint_counted


def region_report(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Each region's writers of the focus product in rank order; restricted ones masked and last.

    A sheet lists the region's prescribers with focus volume in the year, each with ranks, last
    quarter's calls, master record, share, trends and volumes. A restricted prescriber appears only
    if prominent, without ranks or volumes. ``row_no`` is the sheet row, from 2 under the headings.
    """
    rows = build_writer_rows(Tables.of(spark, data), settings, ["region"], stored_dir)
    return rows.drop(*AREA_NAME)


def district_report(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Each district's writers of the focus product, in the order that their region shows them.

    Columns, selection and masking are those of ``region_report``. Districts of one name share a
    sheet, and a district outside any reported region has none.
    """
    rows = build_writer_rows(Tables.of(spark, data), settings, ["district"], stored_dir)
    return rows.drop(*AREA_NAME)


def territory_report(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Each territory's market writers, including those whom the rep has yet to win over.

    Unlike the levels above, a territory sheet needs no focus volume, only a territory rank short of
    ``territory_rank_limit``. Columns, order and masking are those of ``region_report``.
    """
    rows = build_writer_rows(
        Tables.of(spark, data), settings, ["territory"], stored_dir
    )
    return rows.drop(*AREA_NAME)


def national_writer_report(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    stored_dir: str | None = None,
) -> DataFrame:
    """The whole country's writers as one ranked list, for a sales force without regions.

    ``national_rank`` compares all market writers by the year's focus volume. Selection and masking
    are those of ``region_report``, except that prescribers whom the map cannot place are listed
    too.
    """
    writers, count = build_writers(Tables.of(spark, data), settings, stored_dir)
    return build_national_rows(writers, count, settings).select(
        "rel_id",
        "area_name",
        F.lit(NATION_CODE).alias("area_code"),
        "row_no",
        "national_rank",
        "district",
        "territory",
        "calls",
        "share",
        "trend",
        "focus_trx",
    )


def strict_privacy_writer_report(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    stored_dir: str | None = None,
) -> DataFrame:
    """The writer lists of all three levels, with nothing that depends on a masked volume.

    Ordinary ranks skip the places of masked prescribers, whose neighbours so bracket their volume.
    Here the ranks count visible prescribers only, and share and trends are masked too. All that a
    list still tells about a restricted prescriber is that they meet the rule for being named on it.
    The settings ``gapless_ranks`` and ``strict_privacy`` give any report or run these rules.
    """
    strict = replace(settings, gapless_ranks=True, strict_privacy=True)
    rows = build_writer_rows(Tables.of(spark, data), strict, LEVELS, stored_dir)
    figures = (*HIERARCHY_RANKS, *INDICATORS, "focus_trx", "market_trx")
    return rows.select(*AREA_NAME, "rel_id", "row_no", PRIVACY_FLAG, *figures)


def new_this_week_report(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    stored_dir: str | None = None,
) -> DataFrame:
    """Each area's prescribers who wrote the focus product this week after two years without.

    A week counts once its focus volume reaches a whole prescription. A new writer is placed by the
    call plan's address if they are in the plan, else by the vendor's, and has a row at each level
    whose area gets a workbook. Restricted ones are listed unless ``strict_privacy`` is set.
    """
    tables = Tables.of(spark, data)
    return build_new_writer_rows(
        tables, build_area_hierarchy(tables.zip_alignment), settings, stored_dir
    )


def sunset_report(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Each area's prescribers who still wrote a retired product this week, and so need a visit.

    A prescriber whose retired volume is above 0 has a row at each level whose area gets a workbook.
    Restricted ones are listed without that volume.
    """
    tables = Tables.of(spark, data)
    tables.require("rx_facts", "prescribers", "zip_alignment")
    return build_sunset_rows(
        tables, build_area_hierarchy(tables.zip_alignment), settings
    )


def build_sunset_rows(
    tables: Tables, areas: DataFrame, settings: Settings
) -> DataFrame:
    volumes = find_sunset_writers(tables.rx_facts, settings)
    writers = skew_safe_join(tables.prescribers, volumes, ["rel_id"], "inner")
    masked = mask_restricted(writers, ["retired_trx"])
    placed = align_prescribers(
        masked, tables.zip_alignment, region=settings.unplaced_region
    )
    rel_id, *shown = SUNSET_COLUMNS
    rows = explode_workbook_areas(placed, areas).select(
        "area_level", rel_id, "area_name", *shown
    )
    return cast_decimals_to_double(rows)


def build_writers(
    tables: Tables, settings: Settings, stored_dir: str | None = None
) -> tuple[DataFrame, int]:
    """Every market writer's record, figures, calls and ranks, and how many writers there are.

    The wide rows are stored once, here. Ranking and numbering store only the columns they sort by.
    """
    if stored_dir:
        detail, calls = (
            read_week(tables.spark, f"{stored_dir}/{name}", settings.data_week)
            for name in ("ranked_detail", "call_counts")
        )
        current = with_current_records(detail, tables.prescribers)
        return checkpoint_counted(join_call_counts(current, calls))
    tables.require("rx_facts", "prescribers", "zip_alignment", "call_log")
    figures = with_writer_metrics(build_volumes(tables, settings), settings)
    calls = repartition_by_bucket(
        count_calls(tables.call_log, settings.quarter), tables.buckets
    )
    writers, count = checkpoint_counted(join_call_counts(figures, calls))
    return with_hierarchy_ranks(writers, count), count


def build_writer_rows(
    tables: Tables,
    settings: Settings,
    levels: Sequence[str],
    stored_dir: str | None = None,
) -> DataFrame:
    writers, count = build_writers(tables, settings, stored_dir)
    return writer_rows(
        writers, count, build_area_hierarchy(tables.zip_alignment), settings, levels
    )


def build_national_rows(
    writers: DataFrame, count: int, settings: Settings
) -> DataFrame:
    def to_sheet(people: DataFrame) -> DataFrame:
        return people.withColumns(
            {"area_level": F.lit("national"), "area_name": F.lit(NATION)}
        )

    ranked = rank_descending(
        to_sheet(writers), "focus_trx", {"national_rank": AREA_NAME}, count
    )
    active = ranked.where(is_active_writer()).drop(*AREA_NAME)
    listed = get_disclosable_writers(active, settings, count, {"national_rank": ()})
    masked = mask_restricted(listed, ["national_rank", *masked_columns(settings)])
    return build_sheet_rows(masked, count, to_sheet, sheet_order("national_rank"))


def build_new_writer_rows(
    tables: Tables, areas: DataFrame, settings: Settings, stored_dir: str | None = None
) -> DataFrame:
    tables.require("rx_facts", "prescribers", "call_plan")
    if stored_dir and has_week(
        tables.spark, f"{stored_dir}/new_writers", settings.data_week
    ):
        new = read_week(tables.spark, f"{stored_dir}/new_writers", settings.data_week)
    else:
        new = new_writers(tables.rx_facts, settings)
    return new_writers_by_area(
        new, tables.prescribers, tables.call_plan, tables.zip_alignment, areas, settings
    )
