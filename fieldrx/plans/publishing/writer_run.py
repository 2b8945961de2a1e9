"""Weekly writer job: publish a workbook and a message per region, district and territory."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.cohorts import NEW_WRITER_COLUMNS, SUNSET_COLUMNS
from fieldrx.operators.geography import (
    AREA_KEY,
    AREA_NAME,
    as_one_region,
    filter_levels,
    has_regions,
    filter_to_run_scope,
)
from fieldrx.operators.layout import (
    FIRST_DATA_ROW,
    NEW_WRITER_TEMPLATE,
    SUNSET_TEMPLATE,
    WRITER_TEMPLATE,
    number_by_name,
    get_workbook_areas,
    build_writer_sheets,
)
from fieldrx.operators.messages import build_delivery_outbox, build_test_outbox
from fieldrx.operators.privacy import is_restricted, is_visible
from fieldrx.operators.recipients import redirect_recipients
from fieldrx.operators.writers import HIERARCHY_RANKS, writer_columns, writer_rows
from fieldrx.plans.publishing.outbox import build_writer_messages
from fieldrx.plans.publishing.run import (
    Run,
    RunOptions,
    RunRecord,
    SheetContent,
    get_job_folder,
    with_recipient,
)
from fieldrx.plans.writers.reports import (
    build_new_writer_rows,
    build_sunset_rows,
    build_writers,
)
from fieldrx.session import run_concurrently
from fieldrx.settings import DEFAULTS, LEVELS, NATION, Settings
from fieldrx.sinks.workbooks import sheet_row_count
from fieldrx.sources.calendar import month_labels, with_calendar
from fieldrx.sources.tables import TableSource, InputError, Tables
from fieldrx.sources.workbooks import read_tabs
from fieldrx.storage import resolve_output_folder

logger = logging.getLogger(__name__)

WORKBOOK_INPUTS = (
    "rx_facts",
    "prescribers",
    "zip_alignment",
    "call_log",
    "call_plan",
    "report_templates",
)

# Maps each sheet template to the run table that stores its rows.
SHEET_TABLES = {
    WRITER_TEMPLATE: "writer_rows",
    NEW_WRITER_TEMPLATE: "new_writer_rows",
    SUNSET_TEMPLATE: "sunset_rows",
}

# Runs with gapless ranks also store the visible writers with their original ranks. After an
# opt-out, those ranks determine who stays listed, and the remaining writers are re-ranked.
VISIBLE_WRITERS = "visible_writers"

# Fallback headers, so the optional sheet does not require a template.
DEFAULT_HEADINGS = {
    SUNSET_TEMPLATE: (
        "Prescriber ID",
        "Last Name",
        "First Name",
        "Restricted",
        "Retired TRx",
    )
}


@dataclass(frozen=True)
class Publication:
    """A run's stored tables, including its numbered sheet rows keyed by template."""

    record: RunRecord
    areas: DataFrame
    sheets: DataFrame
    sheet_rows: dict[str, DataFrame]

    @classmethod
    def stored_by(cls, record: RunRecord) -> Publication:
        stored = {
            template: record.stored_table(name)
            for template, name in SHEET_TABLES.items()
        }
        sheet_rows = {template: df for template, df in stored.items() if df is not None}
        sheets = record.stored_table("sheets")
        if sheets is None or WRITER_TEMPLATE not in sheet_rows:
            raise InputError(
                f"the latest run for {record.data_week} has to be resumed first"
            )
        return cls(record, record.stored_table("areas"), sheets, sheet_rows)

    @property
    def rows(self) -> DataFrame:
        return self.sheet_rows[WRITER_TEMPLATE]

    def contents(self, settings: Settings) -> list[SheetContent]:
        columns_by_template = _sheet_columns(settings)
        return [
            SheetContent(
                name, df, columns_by_template[name], DEFAULT_HEADINGS.get(name, ())
            )
            for name, df in self.sheet_rows.items()
        ]

    def read_back(
        self, template: str, columns: tuple[str, ...], settings: Settings
    ) -> DataFrame:
        """Read ``columns`` and row positions from the written sheets that use ``template``."""
        all_tabs = self.record.finished_workbooks().selectExpr(
            "file_name",
            "array_max(tabs.sheet_no) sheet_count",
            "posexplode(tabs) (tab_no, tab)",
        )
        tabs = all_tabs.select("file_name", "sheet_count", "tab_no", "tab.*").join(
            self.sheets.where(F.col("template_name") == template),
            ["file_name", "sheet_no"],
            "left_semi",
        )
        positions = {
            name: _sheet_columns(settings)[template].index(name) for name in columns
        }
        cells = read_tabs(tabs, self.record.workbooks, positions)
        schema = self.sheet_rows[template].schema
        return cells.where(F.col("line") >= FIRST_DATA_ROW).select(
            "file_name",
            "sheet_no",
            "sheet_count",
            (F.col("rows_before") + F.col("line")).alias("row_no"),
            *(F.col(name).cast(schema[name].dataType) for name in columns),
        )


def weekly_writer_run(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
    stored_dir: str | None = None,
) -> DataFrame:
    """Publish the current week's workbooks and messages, and return a manifest row per area.

    The week and months come from the calendar tables. Setting ``options.test_to`` makes this a test
    run: all files are written, and a sample of the messages goes to those recipients. If the ZIP
    alignment has no regions, the country is published as a single region and a warning is logged.

    For late-arriving facts, ``options.changes_only`` limits rewrites and notifications to workbooks
    with changed cells. With ``stored_dir``, metrics are read from a closed week or a mart.
    """
    tables = Tables.of(spark, data)
    root = resolve_output_folder(spark, output_dir)
    return publish_week(tables, settings, root, options, stored_dir)[1].drop(
        "best_rank"
    )


def publish_week(
    tables: Tables,
    settings: Settings,
    output_dir: str,
    options: RunOptions = RunOptions(),
    stored_dir: str | None = None,
) -> tuple[Publication, DataFrame]:
    """Run the weekly writer job. The stored manifest includes each main sheet's ``best_rank``."""
    tables.require(*WORKBOOK_INPUTS, "area_roster")
    settings, is_regional = run_concurrently(
        tables.spark,
        lambda: with_calendar(settings, tables),
        lambda: has_regions(tables.zip_alignment),
    )
    if stored_dir and (options.one_region or not is_regional):
        raise InputError(
            "stored ranks are by region, so a run without regions must read the facts"
        )
    run = _start_run(
        tables, settings, get_job_folder(output_dir, "writers", options), options
    )
    if not is_regional:
        logger.warning("The map has no regions, so the country is published as one")
    if options.one_region or not is_regional:
        tables = tables.replacing(zip_alignment=as_one_region(tables.zip_alignment))
        settings = replace(settings, unplaced_region=NATION)
    areas = get_workbook_areas(tables.zip_alignment, settings)
    publication, receipts = publish_workbooks(run, tables, areas, settings, stored_dir)

    if options.test_to:
        templates = tables.report_templates
        messages = build_test_outbox(
            publication.areas, templates, settings, options.test_to
        )
    else:
        messages = build_writer_messages(
            tables, publication.areas, settings, options.roster_file
        )
    outbox = run.queue(messages, receipts)
    return publication, run.store_manifest(
        build_manifest(publication, receipts, outbox, settings)
    )


def sunset_workbooks(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Publish the week with retired-product writer tabs, and read them back for verification.

    An area gets the tab only if ``sunset_report`` has rows for it. The tab follows the area's main
    and new-writer sheets, and its rows are sorted by name.
    """
    root = resolve_output_folder(spark, output_dir)
    options = replace(options, sunset_tab=True)
    publication, _ = publish_week(Tables.of(spark, data), settings, root, options)
    id_column, *value_columns = SUNSET_COLUMNS
    sunset_df = publication.read_back(SUNSET_TEMPLATE, SUNSET_COLUMNS, settings)
    return sunset_df.select(
        "file_name", id_column, "sheet_no", "sheet_count", *value_columns
    )


def get_writer_run_status(
    spark: SparkSession, output_dir: str, data_week: date
) -> DataFrame:
    """Return the per-area progress of the week's latest run, using only its stored outputs.

    ``published_in`` is the attempt that wrote the area's workbook: null if it is not yet written,
    and 0 if a changes-only run skipped it as unchanged.
    """
    record = RunRecord(spark, f"{output_dir}/writers", data_week)
    return _get_run_progress(record).withColumnRenamed("attempt", "published_in")


def get_workbook_versions(
    spark: SparkSession, output_dir: str, data_week: date
) -> DataFrame:
    """Return each area's workbook version count for the week and the last run that wrote it.

    ``row_count`` is the main sheet's current row count, and ``message_count`` covers the whole
    outbox. Only stored outputs are read.
    """
    record = RunRecord(spark, f"{output_dir}/writers", data_week)
    progress = _get_run_progress(record)
    by_file = record.week_receipts().groupBy("file_name")
    versions = by_file.agg(
        F.count_distinct("run").alias("version_count"), F.max("run").alias("written_in")
    )
    return progress.join(versions, "file_name", "left").select(
        *AREA_KEY, *versions.columns, "row_count", "message_count"
    )


def scoped_trial_run(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Publish only the trial region and district to test recipients, and return their rows.

    The scope filter is applied after ranking, so the metrics match a full run. Omitting
    ``territory`` from ``options.levels`` also omits the territory sheets.
    """
    tables = Tables.of(spark, data)
    tables.require(*WORKBOOK_INPUTS)
    settings = replace(settings, report_months=month_labels(tables.report_months))
    run = _start_run(
        tables, settings, f"{resolve_output_folder(spark, output_dir)}/trial", options
    )
    areas = filter_levels(
        get_workbook_areas(tables.zip_alignment, settings), run.levels
    )
    trial_areas = filter_to_run_scope(
        areas, settings.trial_region, settings.trial_district
    )
    publication, receipts = publish_workbooks(run, tables, trial_areas, settings)

    redirected = redirect_recipients(
        publication.areas, options.test_to or settings.mail.test_to[:1]
    )
    run.queue(
        build_delivery_outbox(redirected, tables.report_templates, settings), receipts
    )
    metric_columns = (*HIERARCHY_RANKS, "calls", "focus_trx")
    return publication.rows.select(
        "area_level", "rel_id", "area_name", "row_no", *metric_columns
    )


def render_workbooks(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Write all workbooks without messages, and read the writer sheets back for verification.

    Returns one row per data row of every main and child sheet in the .xlsx files. The selected
    columns are those most prone to spreadsheet type coercion and those that require masking.
    """
    tables = Tables.of(spark, data)
    tables.require(*WORKBOOK_INPUTS)
    settings = replace(settings, report_months=month_labels(tables.report_months))
    folder = get_job_folder(
        resolve_output_folder(spark, output_dir), "writers", options
    )
    run = _start_run(tables, settings, folder, options)
    areas = get_workbook_areas(tables.zip_alignment, settings)
    publication, _ = publish_workbooks(run, tables, areas, settings)
    columns_to_verify = (
        "last_name",
        "address1",
        "zip",
        "npi",
        "region_rank",
        "focus_trx",
    )
    return publication.read_back(WRITER_TEMPLATE, columns_to_verify, settings).drop(
        "sheet_count"
    )


def publish_workbooks(
    run: Run,
    tables: Tables,
    areas: DataFrame,
    settings: Settings,
    stored_dir: str | None = None,
) -> tuple[Publication, DataFrame]:
    """Write the run's tables and the workbooks for ``areas``; return publication and receipts."""
    if run.options.headings_only:
        tables = tables.replacing(rx_facts=tables.rx_facts.limit(0))
    stored_areas = run.table("areas", lambda: areas)
    builders = {
        NEW_WRITER_TEMPLATE: partial(build_new_writer_rows, stored_dir=stored_dir)
    }
    if run.options.sunset_tab:
        builders[SUNSET_TEMPLATE] = build_sunset_rows

    def build_writer_rows() -> DataFrame:
        writers, count = build_writers(tables, settings, stored_dir)
        if settings.gapless_ranks:
            run.replace_table(VISIBLE_WRITERS, writers.where(is_visible()))
        return writer_rows(writers, count, stored_areas, settings)

    def build_extra_rows(template: str) -> DataFrame:
        return number_by_name(builders[template](tables, stored_areas, settings))

    def plan_sheets() -> tuple[dict[str, DataFrame], DataFrame]:
        extra_dfs = {
            t: run.table(SHEET_TABLES[t], partial(build_extra_rows, t))
            for t in builders
        }
        return extra_dfs, run.table(
            "sheets", lambda: build_writer_sheets(stored_areas, extra_dfs)
        )

    rows, (extra_rows, sheets) = run_concurrently(
        run.spark,
        lambda: run.table(SHEET_TABLES[WRITER_TEMPLATE], build_writer_rows),
        plan_sheets,
    )
    publication = Publication(
        run, stored_areas, sheets, {WRITER_TEMPLATE: rows, **extra_rows}
    )
    selected = filter_levels(sheets, run.levels)
    return publication, run.publish(
        selected, publication.contents(settings), tables.report_templates
    )


def build_manifest(
    publication: Publication, receipts: DataFrame, outbox: DataFrame, settings: Settings
) -> DataFrame:
    sheet_counts = receipts.select(
        "file_name", F.array_max("tabs.sheet_no").alias("sheet_count")
    )
    writer_stats = publication.rows.groupBy(*AREA_NAME).agg(
        F.count_if(is_visible()).alias("visible_rows"),
        F.count_if(is_restricted()).alias("masked_rows"),
        F.min("region_rank").alias("best_rank"),
    )
    new_writers = publication.sheet_rows[NEW_WRITER_TEMPLATE]
    new_writer_counts = new_writers.groupBy(*AREA_NAME).agg(
        F.count("*").alias("new_writer_rows")
    )
    count_columns = ["visible_rows", "masked_rows", "new_writer_rows"]
    metric_columns = ["sheet_count", *count_columns, "best_rank"]
    return (
        with_recipient(publication.areas, outbox)
        .withColumn("data_week", F.lit(settings.data_week))
        .join(sheet_counts, "file_name")
        .join(writer_stats, list(AREA_NAME), "left")
        .join(new_writer_counts, list(AREA_NAME), "left")
        .fillna(0, count_columns)
        .select(*AREA_KEY, "data_week", "file_name", *metric_columns, "recipient")
    )


def _get_run_progress(record: RunRecord) -> DataFrame:
    sheets = record.stored_table("sheets")
    if sheets is None:
        raise InputError(
            f"no run for {record.data_week} in {record.folder} has planned its sheets"
        )
    main_row_count = sheet_row_count(1).alias("row_count")
    files = record.finished_workbooks().select("file_name", "attempt", main_row_count)
    area_key = F.struct(*AREA_KEY).alias("area")
    queued = (
        record.queued_messages()
        .groupBy(area_key)
        .agg(F.count("*").alias("message_count"))
    )
    return (
        sheets.where("sheet_no = 1")
        .select(area_key, "file_name")
        .join(files, "file_name", "left")
        .join(queued, "area", "left")
        .select("area.*", *files.columns, "message_count")
        .fillna({"message_count": 0})
    )


def _start_run(
    tables: Tables, settings: Settings, folder: str, options: RunOptions
) -> Run:
    levels = LEVELS if options.levels is None else options.levels
    return Run(tables.spark, folder, settings, options, levels)


def _sheet_columns(settings: Settings) -> dict[str, tuple[str, ...]]:
    return {
        WRITER_TEMPLATE: tuple(writer_columns(settings)),
        NEW_WRITER_TEMPLATE: NEW_WRITER_COLUMNS,
        SUNSET_TEMPLATE: SUNSET_COLUMNS,
    }
