"""Reissue a published week's reports after prescriber opt-outs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.geography import AREA_NAME, filter_levels
from fieldrx.operators.joins import KeyFilter
from fieldrx.operators.layout import (
    NEW_WRITER_TEMPLATE,
    SHEET_SOURCE,
    SUNSET_TEMPLATE,
    WRITER_TEMPLATE,
    with_sheet_source,
    number_by_name,
    build_writer_sheets,
)
from fieldrx.operators.privacy import (
    PRIVACY_FLAG,
    is_prominent,
    is_restricted,
    is_visible,
    mask_restricted,
    with_privacy_section,
)
from fieldrx.operators.writers import masked_columns, number_writer_rows, writer_rows
from fieldrx.plans.publishing.run import (
    REISSUED_STATUS,
    Run,
    RunOptions,
    RunRecord,
    get_job_folder,
)
from fieldrx.plans.publishing.writer_run import (
    SHEET_TABLES,
    VISIBLE_WRITERS,
    Publication,
    build_manifest,
)
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import read_week
from fieldrx.sources.calendar import with_calendar
from fieldrx.sources.tables import TableSource, InputError, Tables
from fieldrx.storage import checkpoint, checkpoint_counted, resolve_output_folder

EXPOSURES_TABLE = "shown_before"
EARLIER_EXPOSURES_TABLE = "shown_by_earlier_runs"


def reissue_after_opt_outs(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Mask prescribers flagged as restricted in the master table since the week was published.

    Pass the original run's settings and options. Corrects that run's stored rows without reading
    any facts, rewrites only the affected workbooks, and queues a correction for each. Stores and
    returns a log of the sheet rows that exposed these prescribers, indicating whether each is now
    ``masked`` on another row or ``removed``. If there are no new opt-outs, it only completes any
    interrupted correction.

    If the latest run covered only some levels, the contents of the other levels' workbooks are
    unknown, so they are all reissued. Exposures from the week's earlier runs, in files since
    replaced or withdrawn, are stored alongside the result as ``shown_by_earlier_runs``.

    With ``gapless_ranks``, everyone ranked below a newly restricted prescriber moves up. Workbooks
    containing a changed rank are then also corrected, even if they never listed that prescriber.
    """
    tables = Tables.of(spark, data)
    settings = with_calendar(settings, tables)
    folder = get_job_folder(
        resolve_output_folder(spark, output_dir), "writers", options
    )
    manifest = read_week(spark, f"{folder}/manifest", settings.data_week)
    run_record = RunRecord(spark, folder, settings.data_week)
    previous = Publication.stored_by(run_record)
    restricted = tables.prescribers.where(is_restricted()).select(
        "rel_id", PRIVACY_FLAG
    )

    exposed = checkpoint(_find_exposed_rows(previous, restricted))
    changed_sources = exposed.select(*SHEET_SOURCE)
    reranked = None
    if settings.gapless_ranks:
        reranked = checkpoint(_rerank_rows(previous, restricted, settings))
        changed_rows = with_sheet_source(
            reranked.subtract(previous.rows), WRITER_TEMPLATE
        )
        changed_sources = checkpoint(
            changed_sources.union(changed_rows.select(*SHEET_SOURCE)).distinct()
        )
    stale_files = previous.sheets.join(
        changed_sources, list(SHEET_SOURCE), "left_semi"
    ).select("file_name")
    if not run_record.has_open_revision():
        unverified_files = manifest.join(
            run_record.finished_workbooks(), "file_name", "left_anti"
        )
        stale_files = checkpoint(
            stale_files.union(unverified_files.select("file_name"))
        )
    is_up_to_date = stale_files.isEmpty()
    if is_up_to_date and not run_record.has_open_revision():
        return _build_exposure_log(exposed, previous.sheets, previous.rows)

    levels = [
        row.area_level for row in manifest.select("area_level").distinct().collect()
    ]
    run = Run(spark, folder, settings, options, levels, resume=True)
    if not is_up_to_date:
        rows = (
            _remask_rows(previous, exposed, restricted, settings)
            if reranked is None
            else reranked
        )
        _write_revision(run, previous, rows, exposed, restricted, stale_files)
    revised = Publication.stored_by(run)
    contents = revised.contents(settings)
    receipts = run.publish(
        filter_levels(revised.sheets, levels), contents, tables.report_templates
    )
    run.store_manifest(
        build_manifest(revised, receipts, run.queue_corrections(), settings)
    )
    run.close_revision()
    return run.stored_table(EXPOSURES_TABLE)


def _update_privacy_flags(rows: DataFrame, restricted: DataFrame) -> DataFrame:
    joined = rows.join(restricted.toDF("rel_id", "current"), "rel_id", "left")
    return joined.withColumn(PRIVACY_FLAG, F.coalesce(PRIVACY_FLAG, "current")).select(
        *rows.columns
    )


def _remask_rows(
    previous: Publication, exposed: DataFrame, restricted: DataFrame, settings: Settings
) -> DataFrame:
    """Return corrected writer rows with ranks preserved, re-sorting only the affected sheets."""
    affected_areas = (
        exposed.select("source_level", "source_name").toDF(*AREA_NAME).distinct()
    )
    area_filter = KeyFilter(affected_areas, AREA_NAME)
    # Rows with null metrics were masked previously, so they already qualified for inclusion.
    should_keep = is_visible() | is_prominent(settings) | F.col("focus_trx").isNull()
    retained = with_privacy_section(
        _update_privacy_flags(area_filter.matching(previous.rows), restricted)
    ).where(should_keep)
    renumbered = number_writer_rows(
        mask_restricted(retained.drop("row_no"), masked_columns(settings))
    )
    return area_filter.excluding(previous.rows).unionByName(renumbered.drop("section"))


def _rerank_rows(
    previous: Publication, restricted: DataFrame, settings: Settings
) -> DataFrame:
    """Return corrected writer rows with gapless ranks, preserving previously masked rows."""
    visible = previous.record.stored_table(VISIBLE_WRITERS)
    if visible is None:
        raise InputError(
            "the run has not kept its true ranks; run it again with changes_only"
        )
    writers, writer_count = checkpoint_counted(
        _update_privacy_flags(visible, restricted)
    )
    reranked = writer_rows(writers, writer_count, previous.areas, settings)
    combined = with_privacy_section(
        reranked.unionByName(previous.rows.where(is_restricted()))
    )
    return number_writer_rows(combined.drop("row_no")).select(*previous.rows.columns)


def _write_revision(
    run: Run,
    previous: Publication,
    corrected_rows: DataFrame,
    exposed: DataFrame,
    restricted: DataFrame,
    stale_files: DataFrame,
) -> None:
    settings = run.settings
    new_writers = _update_privacy_flags(
        previous.sheet_rows[NEW_WRITER_TEMPLATE], restricted
    )
    if settings.strict_privacy:
        new_writers = number_by_name(new_writers.where(~is_restricted()).drop("row_no"))
    rows_by_template = {
        WRITER_TEMPLATE: corrected_rows,
        NEW_WRITER_TEMPLATE: new_writers,
    }
    if SUNSET_TEMPLATE in previous.sheet_rows:
        sunset_rows = _update_privacy_flags(
            previous.sheet_rows[SUNSET_TEMPLATE], restricted
        )
        rows_by_template[SUNSET_TEMPLATE] = mask_restricted(
            sunset_rows, ["retired_trx"]
        )

    with run.revision() as store:
        stored = {
            name: store(SHEET_TABLES[name], rows)
            for name, rows in rows_by_template.items()
        }
        store(
            EXPOSURES_TABLE,
            _build_exposure_log(exposed, previous.sheets, stored.pop(WRITER_TEMPLATE)),
        )
        store("sheets", build_writer_sheets(previous.areas, stored))
        store(REISSUED_STATUS, run.reissuing(stale_files))
        if (visible := run.stored_table(VISIBLE_WRITERS)) is not None:
            store(VISIBLE_WRITERS, visible.join(restricted, "rel_id", "left_anti"))
        if earlier_runs := [
            record
            for record in run.earlier_runs()
            if not record.own_receipts().isEmpty()
        ]:
            exposures = (
                _find_run_exposures(record, restricted) for record in earlier_runs
            )
            store(EARLIER_EXPOSURES_TABLE, reduce(DataFrame.union, exposures))


def _find_exposed_rows(publication: Publication, restricted: DataFrame) -> DataFrame:
    unmasked = (
        with_sheet_source(rows.where(is_visible()), name).select(
            *SHEET_SOURCE, "rel_id", "row_no"
        )
        for name, rows in publication.sheet_rows.items()
    )
    return reduce(DataFrame.union, unmasked).join(restricted, "rel_id", "left_semi")


def _find_run_exposures(run_record: RunRecord, restricted: DataFrame) -> DataFrame:
    publication = Publication.stored_by(run_record)
    written_sheets = publication.sheets.join(
        run_record.own_receipts(), "file_name", "left_semi"
    )
    exposures = _find_exposed_rows(publication, restricted).join(
        written_sheets, list(SHEET_SOURCE)
    )
    run_number = F.lit(run_record.number).alias("run")
    return exposures.select(
        run_number, "file_name", "sheet_no", "rel_id", "row_no"
    ).distinct()


def _build_exposure_log(
    exposed: DataFrame, sheets: DataFrame, corrected_rows: DataFrame
) -> DataFrame:
    join_keys = [*SHEET_SOURCE, "rel_id"]
    old_rows = exposed.where(F.col("template_name") == WRITER_TEMPLATE)
    new_rows = with_sheet_source(corrected_rows, WRITER_TEMPLATE).selectExpr(
        *join_keys, "row_no AS new_row_no"
    )
    sheet_locations = sheets.select(*SHEET_SOURCE, "file_name", "sheet_no").distinct()
    changes = old_rows.join(new_rows, join_keys, "left").join(
        sheet_locations, list(SHEET_SOURCE)
    )
    return changes.selectExpr(
        "file_name",
        "sheet_no",
        "rel_id",
        "row_no AS old_row_no",
        "if(new_row_no IS NULL, 'removed', 'masked') AS action",
        "new_row_no",
    )
