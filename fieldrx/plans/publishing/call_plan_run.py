"""Weekly call plan job: publishes national, district and territory workbooks and messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.naming import call_plan_file_name, safe_area_name
from fieldrx.operators.geography import (
    AREA_NAME,
    filter_levels,
    get_primary_care_areas,
    create_national_area,
)
from fieldrx.operators.layout import CALL_PLAN_TEMPLATE, with_sheet_source
from fieldrx.operators.messages import build_call_plan_outbox
from fieldrx.operators.recipients import (
    apply_fixed_recipients,
    join_workbook_recipients,
    redirect_recipients,
)
from fieldrx.operators.targets import (
    CALL_PLAN_COLUMNS,
    NATIONAL,
    build_call_plan_rows,
    explode_targets,
)
from fieldrx.plans.call_plan.reports import build_targets
from fieldrx.plans.publishing.run import (
    Run,
    RunOptions,
    SheetContent,
    get_job_folder,
    with_recipient,
)
from fieldrx.session import run_concurrently
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.workbooks import sheet_row_count
from fieldrx.sources.calendar import current_data_week
from fieldrx.sources.rosters import FIELD_ROSTER, read_latest_roster
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import resolve_output_folder

CALL_PLAN_LEVELS = (NATIONAL, "district", "territory")


def weekly_call_plan_run(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the call plan report at all three levels and return one manifest row per area.

    Each area gets a single-sheet workbook. The national workbook goes to a fixed recipient list,
    and the others go to the area owner in the latest roster workbook. The manifest lists each
    area's file, row count, count of rows with TRx volume, and recipient. Use ``publish_call_plan``
    to customize the run options.
    """
    options = RunOptions(levels=CALL_PLAN_LEVELS)
    return publish_call_plan(spark, data, settings, output_dir, options)


def publish_call_plan(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Publish the current week's call plan report, by default at the national level only."""
    tables = Tables.of(spark, data)
    tables.require(
        "call_plan", "rx_facts", "zip_alignment_pcp", "roster_files", "report_templates"
    )
    settings = replace(settings, data_week=current_data_week(tables.data_weeks))
    if options.headings_only:
        tables = tables.replacing(call_plan=tables.call_plan.limit(0))
    requested_levels = (NATIONAL,) if options.levels is None else options.levels
    levels = [level for level in CALL_PLAN_LEVELS if level in requested_levels]
    if not levels:
        raise ValueError(
            f"choose at least one of the levels {', '.join(CALL_PLAN_LEVELS)}"
        )

    folder = get_job_folder(
        resolve_output_folder(spark, output_dir), "call_plan", options
    )
    run = Run(spark, folder, settings, options, levels)
    areas, targets = run_concurrently(
        spark,
        lambda: run.table("areas", lambda: _build_areas(tables, settings)),
        lambda: run.table("targets", lambda: build_targets(tables, settings)),
    )
    sheets = with_sheet_source(
        filter_levels(areas, levels), CALL_PLAN_TEMPLATE
    ).withColumns({"sheet_no": F.lit(1), "sheet_name": safe_area_name("area_name")})
    rows = build_call_plan_rows(targets, levels, is_stored=True)
    content = SheetContent(CALL_PLAN_TEMPLATE, rows, CALL_PLAN_COLUMNS)
    receipts, area_recipients = run_concurrently(
        spark,
        lambda: run.publish(sheets, [content], tables.report_templates),
        lambda: _assign_recipients(areas, tables, settings, options),
    )
    outbox = run.queue(build_call_plan_outbox(area_recipients, settings), receipts)
    return run.store_manifest(
        _build_manifest(with_recipient(areas, outbox), targets, receipts, settings)
    )


def _assign_recipients(
    areas: DataFrame, tables: Tables, settings: Settings, options: RunOptions
) -> DataFrame:
    """Assign fixed recipients to the national area and the latest roster's owners to the rest."""
    if options.test_to:
        return redirect_recipients(areas, options.test_to)
    _, roster = read_latest_roster(tables.roster_files, FIELD_ROSTER)
    return apply_fixed_recipients(
        join_workbook_recipients(areas, roster), NATIONAL, settings.mail.national_to
    )


def _build_areas(tables: Tables, settings: Settings) -> DataFrame:
    national_area = create_national_area(tables.spark, NATIONAL, NATIONAL, NATIONAL)
    areas = get_primary_care_areas(tables.zip_alignment_pcp).unionByName(national_area)
    return areas.withColumn("file_name", call_plan_file_name(settings))


def _build_manifest(
    areas: DataFrame, targets: DataFrame, receipts: DataFrame, settings: Settings
) -> DataFrame:
    row_counts = receipts.select("file_name", sheet_row_count(1).alias("row_count"))
    targets_by_area = explode_targets(targets, CALL_PLAN_LEVELS).groupBy(*AREA_NAME)
    trx_counts = targets_by_area.agg(F.count("trx").alias("rows_with_trx"))
    area_counts = areas.join(row_counts, "file_name").join(
        trx_counts, list(AREA_NAME), "left"
    )
    return area_counts.fillna({"rows_with_trx": 0}).select(
        *AREA_NAME,
        "area_code",
        F.lit(settings.data_week).alias("data_week"),
        "file_name",
        "row_count",
        "rows_with_trx",
        "recipient",
        "subject",
    )
