"""Run options, output layout and state tracking shared by the weekly jobs.

Each job's output folder contains::

    workbooks/                     .xlsx files for all weeks
    outbox/data_week=.../          messages partitioned by ``area_level``, for a mailer to consume
    recalls/data_week=.../         messages whose workbook has been withdrawn
    manifest/data_week=.../        one row per published area
    runs/<week>/<number>/          a run's tables, their revisions and one receipt per workbook
    runs/<week>/<number>/withdrawn/   the week's workbooks that are no longer in the run's manifest
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldrx.functions.naming import label_month_columns
from fieldrx.operators.geography import AREA_KEY, filter_levels
from fieldrx.operators.layout import SHEET_SOURCE, with_sheet_source
from fieldrx.operators.messages import MESSAGE_SCHEMA
from fieldrx.operators.ranking import first_per_key
from fieldrx.settings import NATION, Settings
from fieldrx.sinks.tables import (
    has_week,
    read_table,
    write_table,
    overwrite_week,
    week_partition_path,
)
from fieldrx.sinks.workbooks import (
    ROWS_PER_TAB,
    block_digests,
    read_receipts,
    sheet_blocks,
    workbook_digests,
    write_workbooks,
)
from fieldrx.sources.files import scan_files
from fieldrx.sources.tables import InputError
from fieldrx.storage import (
    broadcast_if_small,
    checkpoint,
    checkpoint_measured,
    create_text,
    exists,
    list_names,
    make_folder,
    resolve_output_folder,
    read_text,
    remove_own_folder,
    archive_path,
    size_in_bytes,
)

logger = logging.getLogger(__name__)

PUBLISHING_ORDER = ("territory", "district", "region", "national")

# Table name for workbooks invalidated by a revision, and the subject prefix for their messages.
REISSUED_STATUS = "reissued"
CORRECTION_PREFIX = "Correction "

# Table name for receipts that a changes-only run reuses from earlier runs, and the subject prefix
# for messages about the workbooks it rewrites.
UNCHANGED_STATUS = "unchanged"
UPDATE_PREFIX = "Update "


@dataclass(frozen=True)
class RunOptions:
    """Options for a weekly run.

    Attributes:
        levels: Levels to publish workbooks for. Defaults to the job's standard levels.
        message_levels: Levels to queue messages for. Defaults to all levels with workbooks.
        queue_messages: If false, only files are written.
        test_to: Redirect all messages to these test recipients.
        headings_only: Write header-only sheets to quickly test templates and message routing.
        resume: Resume the week's latest run instead of starting a new one.
        changes_only: Publish incrementally, keeping unchanged workbooks and already queued
            messages. Only the owners of rewritten workbooks get another message.
        one_region: For a writer run, treat the whole country as a single region.
        sunset_tab: For a writer run, add a sheet of writers still prescribing a retired product.
        roster_file: For a writer run, override the database roster with the latest roster workbook.
        rows_per_tab: Maximum rows per tab before a sheet overflows to another tab.
    """

    levels: tuple[str, ...] | None = None
    message_levels: tuple[str, ...] = PUBLISHING_ORDER
    queue_messages: bool = True
    test_to: tuple[str, ...] = ()
    headings_only: bool = False
    resume: bool = False
    changes_only: bool = False
    one_region: bool = False
    sunset_tab: bool = False
    roster_file: bool = False
    rows_per_tab: int = ROWS_PER_TAB

    def __post_init__(self) -> None:
        if unknown_levels := {*(self.levels or ()), *self.message_levels} - {
            *PUBLISHING_ORDER
        }:
            raise ValueError(f"unknown level(s): {', '.join(sorted(unknown_levels))}")
        if not 0 < self.rows_per_tab <= ROWS_PER_TAB:
            raise ValueError(f"a tab holds from 1 to {ROWS_PER_TAB} rows")


@dataclass(frozen=True)
class SheetContent:
    """Numbered rows and output columns for all sheets that share a template."""

    template_name: str
    rows: DataFrame
    columns: Sequence[str]
    default_headings: Sequence[str] = ()


def get_job_folder(output_dir: str, job: str, options: RunOptions) -> str:
    """Return the job's output folder. Test runs get a separate folder from production output."""
    headings_only = options.headings_only
    has_test_recipients = bool(options.test_to)
    return (
        f"{output_dir}/{job}"
        + "_headings" * headings_only
        + "_rehearsal" * has_test_recipients
    )


def list_run_numbers(spark: SparkSession, folder: str, data_week: date) -> list[int]:
    return sorted(map(int, list_names(spark, f"{folder}/runs/{data_week}")))


class RunRecord:
    """Persisted state of one run for a data week. Defaults to the latest run."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_week: date,
        number: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.data_week = data_week
        self.workbooks = f"{folder}/workbooks"
        self.outbox = week_partition_path(f"{folder}/outbox", data_week)
        self.number = number or max(
            list_run_numbers(spark, folder, data_week), default=1
        )
        self.state = f"{folder}/runs/{data_week}/{self.number}"
        self.receipts = f"{self.state}/receipts"

    def earlier_runs(self) -> list["RunRecord"]:
        args = self.spark, self.folder, self.data_week
        return [
            RunRecord(*args, number)
            for number in list_run_numbers(*args)
            if number < self.number
        ]

    def stored_table(self, name: str) -> DataFrame | None:
        """Return the latest revision of a run table, or None if it has not been fully written."""
        revision_folders = (
            f"{self.state}/revisions/{attempt}"
            for attempt in reversed(self._revisions())
        )
        for folder in (*revision_folders, self.state):
            if schema_json := read_text(self.spark, f"{folder}/{name}.json"):
                schema = StructType.fromJson(json.loads(schema_json))
                return read_table(self.spark, f"{folder}/{name}", schema)
        return None

    def own_receipts(self) -> DataFrame:
        return read_receipts(self.spark, self.receipts, "attempt INT")

    def week_receipts(self) -> DataFrame:
        """Return the receipts from this and earlier runs, tagged with their ``run`` number."""
        issued_at = (
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("issued_at")
        )
        receipts = (
            run.own_receipts().select("*", issued_at, F.lit(run.number).alias("run"))
            for run in (*self.earlier_runs(), self)
        )
        return reduce(DataFrame.union, receipts)

    def finished_workbooks(self) -> DataFrame:
        """Return the receipts of complete, up-to-date workbooks, with their ``attempt`` number.

        ``attempt`` is 0 for an unchanged file reused from an earlier run.
        """
        receipts = self.own_receipts()
        if (unchanged := self.stored_table(UNCHANGED_STATUS)) is not None:
            receipts = receipts.unionByName(unchanged)
        latest = first_per_key(receipts, ["file_name"], [F.desc("attempt")])
        if (reissued := self.stored_table(REISSUED_STATUS)) is not None:
            joined = latest.join(reissued, "file_name", "left")
            latest = joined.where("since IS NULL OR attempt >= since").select(
                *latest.columns
            )
        return latest.join(self._files(), ["file_name", "length"], "left_semi")

    def queued_messages(self) -> DataFrame:
        make_folder(self.spark, self.outbox)
        return read_table(self.spark, self.outbox, MESSAGE_SCHEMA)

    def has_open_revision(self) -> bool:
        """Return whether the latest revision is pending for the workbooks, outbox or manifest."""
        closed = list_names(self.spark, f"{self.state}/revisions-closed")
        return any(str(attempt) not in closed for attempt in self._revisions()[-1:])

    def _files(self) -> DataFrame:
        return scan_files(self.spark, self.workbooks, f"*{self.data_week}*")

    def _revisions(self) -> list[int]:
        """Return the sorted attempt numbers that committed a revision of the run's tables."""
        return sorted(map(int, list_names(self.spark, f"{self.state}/revisions-made")))


class Run(RunRecord):
    """A single attempt to publish a week at the given ``levels``, leaving other levels untouched.

    Completed work is persisted so that a later attempt can resume from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings,
        options: RunOptions,
        levels: Sequence[str],
        resume: bool = False,
    ) -> None:
        latest_run_number = max(
            list_run_numbers(spark, folder, settings.data_week), default=0
        )
        is_new = not (latest_run_number and (resume or options.resume))
        super().__init__(spark, folder, settings.data_week, latest_run_number + is_new)
        self.settings = settings
        self.options = options
        self.levels = list(levels)
        self.attempt = len(list_names(spark, self.receipts)) + 1

        option_values = (
            options.headings_only,
            options.one_region,
            options.sunset_tab,
            options.test_to,
        )
        config_snapshot = repr((settings, *option_values))
        if read_text(spark, f"{self.receipts}/attempt=1/_started") not in (
            None,
            config_snapshot,
        ):
            raise InputError("the run to resume was started with other settings")
        create_text(
            spark, f"{self.receipts}/attempt={self.attempt}/_started", config_snapshot
        )
        make_folder(spark, self.workbooks)

        # A resumed run keeps its original mode (full or changes-only), regardless of its options.
        if is_new and options.changes_only:
            create_text(spark, f"{self.state}/changes-only", "")
        self.changes_only = (
            exists(spark, f"{self.state}/changes-only") and self.number > 1
        )

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build and store a table, or reuse the one stored by an earlier attempt.

        This keeps all of a run's workbooks consistent, even if facts arrive between attempts.
        """
        stored = self.stored_table(name)
        return (
            self._store(f"{self.state}/{name}", build()) if stored is None else stored
        )

    def replace_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite any earlier attempt's table to keep it consistent with one being built."""
        archive_path(self.spark, f"{self.state}/{name}.json")
        return self._store(f"{self.state}/{name}", rows)

    @contextmanager
    def revision(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Yield a function that stages replacement tables by name, committed atomically on exit."""
        folder = f"{self.state}/revisions/{self.attempt}"
        yield lambda name, rows: self._store(f"{folder}/{name}", rows)
        create_text(self.spark, f"{self.state}/revisions-made/{self.attempt}", "")

    def reissuing(self, files: DataFrame) -> DataFrame:
        """Build the ``REISSUED_STATUS`` table, marking the given ``file_name`` values as stale."""
        revision_count = sum(
            len(run._revisions()) for run in (*self.earlier_runs(), self)
        )
        since_expr = f"{self.attempt} AS since"
        revision_expr = f"{revision_count + 1} AS revision"
        stale_files = files.selectExpr("file_name", since_expr, revision_expr)
        if (existing := self.stored_table(REISSUED_STATUS)) is not None:
            stale_files = stale_files.union(existing)
        return first_per_key(stale_files, ["file_name"], [F.desc("since")])

    def close_revision(self) -> None:
        create_text(
            self.spark, f"{self.state}/revisions-closed/{self._revisions()[-1]}", ""
        )

    def publish(
        self, sheets: DataFrame, contents: Sequence[SheetContent], templates: DataFrame
    ) -> DataFrame:
        """Write the pending workbooks, child levels first, and return all receipts."""
        # Only areas with the same name share a file name, and their sheets are identical.
        sheet_cols = (
            "file_name",
            "area_level",
            "sheet_no",
            "sheet_name",
            *SHEET_SOURCE,
        )
        sheets = self._with_headings(
            sheets.select(*sheet_cols).distinct(), contents, templates
        )
        if self.changes_only and not self.has_open_revision():
            sheets = self._as_updates(checkpoint(sheets), contents)
        if self.attempt > 1 or self.changes_only:
            sheets = sheets.join(self.finished_workbooks(), "file_name", "left_anti")
        level_window = Window.partitionBy("area_level").orderBy("file_name")
        is_national = (F.col("source_level") == "national") | (
            F.col("source_name") == NATION
        )
        sheets, pending_stats = checkpoint_measured(
            sheets.withColumn("file_no", F.dense_rank().over(level_window)),
            levels=F.collect_set("area_level"),
            has_national=F.bool_or(is_national),
            warnings=F.collect_set("warning"),
            size=size_in_bytes(sheets.schema[name] for name in SHEET_SOURCE),
        )
        for warning in sorted(pending_stats["warnings"]):
            logger.warning("The template %s", warning)
        levels = [
            level for level in PUBLISHING_ORDER if level in pending_stats["levels"]
        ]
        if levels:
            sources = broadcast_if_small(
                sheets.select(*SHEET_SOURCE), pending_stats["size"]
            )
            # A single task copies the blocks for the entire country into a national workbook.
            render = partial(sheet_blocks, tight=bool(pending_stats["has_national"]))
            self._write(sheets, self._blocks(render, contents, sources), levels)
        return checkpoint(self.finished_workbooks())

    def queue(self, messages: DataFrame, receipts: DataFrame) -> DataFrame:
        """Queue messages whose attachment has a receipt and return the latest message per area.

        A new run overwrites the week's messages at its levels. Retries and changes-only runs append
        only the missing messages, so a mailer watching the folder never sees duplicates.
        """
        if not self.options.queue_messages:
            return messages.limit(0)
        levels = [
            level for level in self.levels if level in self.options.message_levels
        ]
        attachments = receipts.selectExpr("file_name AS attachment", "update_no")
        update_subject = F.concat(
            F.lit(UPDATE_PREFIX), "update_no", F.lit(": "), "subject"
        )
        outgoing = filter_levels(messages, levels).join(attachments, "attachment")
        outgoing = outgoing.withColumn("subject", F.coalesce(update_subject, "subject"))

        initialized_levels = list_names(self.spark, f"{self.state}/outbox-levels")
        for level in () if self.changes_only else set(levels) - set(initialized_levels):
            archive_path(self.spark, f"{self.outbox}/area_level={level}")
            create_text(self.spark, f"{self.state}/outbox-levels/{level}", "")
        self._add_messages(
            self._not_queued(outgoing)
            if initialized_levels or self.changes_only
            else outgoing
        )
        return self._latest_messages()

    def queue_corrections(self) -> DataFrame:
        """Requeue each reissued workbook's message as a correction and return the originals."""
        reissued = self.stored_table(REISSUED_STATUS).withColumnRenamed(
            "file_name", "attachment"
        )
        subject = F.format_string(f"{CORRECTION_PREFIX}%d: %s", "revision", "subject")
        corrections = self._latest_messages().join(reissued, "attachment")
        if self.options.queue_messages:
            self._add_messages(
                self._not_queued(corrections.withColumn("subject", subject))
            )
        return self._latest_messages()

    def store_manifest(self, manifest: DataFrame) -> DataFrame:
        """Overwrite and return the week's manifest rows for the run's levels.

        Any of the week's workbooks no longer in the manifest (e.g. after an area is renamed) are
        moved from the shared folder to the run's folder. Their messages are recorded in ``recalls``.
        The outbox is not rewritten, because a mailer would then see the other messages twice.
        """
        path = f"{self.folder}/manifest"
        week = self.settings.data_week
        rows = filter_levels(manifest, self.levels)
        if has_week(self.spark, path, week):
            existing = read_table(
                self.spark, week_partition_path(path, week), rows.schema
            )
            rows = rows.union(existing.where(~F.col("area_level").isin(self.levels)))
        stored = overwrite_week(rows, path, week)
        if self.number > 1:
            orphaned_files = (
                self.week_receipts()
                .select("file_name")
                .subtract(stored.select("file_name"))
            )
            self._store_recalls(stored)
            for (name,) in orphaned_files.toLocalIterator():
                archive_path(
                    self.spark,
                    f"{self.workbooks}/{name}",
                    f"{self.state}/withdrawn/{name}",
                )
        return filter_levels(stored, self.levels)

    def _store_recalls(self, manifest: DataFrame) -> None:
        if not exists(self.spark, self.outbox):
            return
        path = f"{self.folder}/recalls"
        manifest_files = manifest.selectExpr("file_name AS attachment")
        recalled = self.queued_messages().join(
            manifest_files, "attachment", "left_anti"
        )
        if has_week(self.spark, path, self.data_week) or not recalled.isEmpty():
            overwrite_week(recalled.select(*MESSAGE_SCHEMA.names), path, self.data_week)

    def _as_updates(
        self, sheets: DataFrame, contents: Sequence[SheetContent]
    ) -> DataFrame:
        """Reuse receipts for unchanged files and add ``update_no`` to previously written files.

        A receipt is valid only if the file size matches and the file has not been modified since.
        """
        earlier_receipts = self.week_receipts().where(F.col("run") < self.number)
        sort_order = [F.desc("run"), F.desc("attempt")]
        latest = checkpoint(first_per_key(earlier_receipts, ["file_name"], sort_order))

        def get_unchanged_receipts() -> DataFrame:
            size_matches = latest.join(self._files(), ["file_name", "length"])
            digests = workbook_digests(
                sheets, self._blocks(block_digests, contents, sheets)
            )
            unchanged = size_matches.where("created_at <= issued_at").join(
                digests, ["file_name", "digest"]
            )
            return unchanged.withColumn("attempt", F.lit(0)).select(
                *self.own_receipts().columns
            )

        self.table(UNCHANGED_STATUS, get_unchanged_receipts)
        updates = latest.select("file_name", F.lit(self.number - 1).alias("update_no"))
        return sheets.join(updates, "file_name", "left")

    def _blocks(
        self,
        render: Callable[..., DataFrame],
        contents: Sequence[SheetContent],
        sheets: DataFrame,
    ) -> DataFrame:
        """Apply ``render`` to the rows referenced by ``sheets`` and union the results."""

        def render_content(content: SheetContent) -> DataFrame:
            rows = with_sheet_source(content.rows, content.template_name)
            sheet_rows = rows.join(sheets, list(SHEET_SOURCE), "left_semi")
            return render(sheet_rows, content.columns, self.options.rows_per_tab)

        return reduce(DataFrame.unionByName, map(render_content, contents))

    def _write(
        self, sheets: DataFrame, blocks: DataFrame, levels: Sequence[str]
    ) -> None:
        staging_path = resolve_output_folder(self.spark)
        receipts_path = f"{self.receipts}/attempt={self.attempt}"
        try:
            blocks.write.parquet(
                staging_path, partitionBy="source_level", compression="none"
            )
            blocks = read_table(self.spark, staging_path, blocks.schema)
            for level in levels:
                source_levels = PUBLISHING_ORDER[: PUBLISHING_ORDER.index(level) + 1][
                    -2:
                ]
                level_blocks = blocks.where(F.col("source_level").isin(*source_levels))
                write_workbooks(
                    filter_levels(sheets, [level]),
                    level_blocks,
                    self.workbooks,
                    receipts_path,
                )
        finally:
            remove_own_folder(self.spark, staging_path)

    def _store(self, path: str, rows: DataFrame) -> DataFrame:
        stored = write_table(rows, path)
        create_text(self.spark, f"{path}.json", stored.schema.json())
        return stored

    def _latest_messages(self) -> DataFrame:
        """Return each area's latest non-correction message, with any update prefix removed."""
        messages = self.queued_messages().where(
            ~F.col("subject").rlike(rf"^{CORRECTION_PREFIX}\d+: ")
        )
        if self.number == 1:
            return messages
        prefix_pattern = rf"^{UPDATE_PREFIX}(\d+): "
        update_no = F.regexp_extract("subject", prefix_pattern, 1).try_cast("int")
        latest = first_per_key(messages, AREA_KEY, [update_no.desc()])
        return latest.withColumn(
            "subject", F.regexp_replace("subject", prefix_pattern, "")
        )

    def _not_queued(self, messages: DataFrame) -> DataFrame:
        dedup_key = F.struct(*AREA_KEY, "subject").alias("key")
        queued_keys = self.queued_messages().select(dedup_key)
        return messages.select("*", dedup_key).join(queued_keys, "key", "left_anti")

    def _add_messages(self, messages: DataFrame) -> None:
        messages.select(*MESSAGE_SCHEMA.names).write.parquet(
            self.outbox, "append", "area_level"
        )

    def _with_headings(
        self, sheets: DataFrame, contents: Sequence[SheetContent], templates: DataFrame
    ) -> DataFrame:
        """Add the template's ``headings``, and a ``warning`` if heading and column counts differ.

        Sheets without a template fall back to their default headings, then to the column names.
        """
        template = F.col("template_name")

        def map_by_template(get_value: Callable[[SheetContent], object]) -> Column:
            cases = (
                F.when(template == content.template_name, F.lit(get_value(content)))
                for content in contents
            )
            return F.coalesce(*cases)

        fallback_headings = map_by_template(
            lambda content: list(content.default_headings or content.columns)
        )
        actual_count = F.coalesce(F.array_size("header_cells"), F.lit(0))
        expected_count = F.size(fallback_headings)
        uses_defaults = (actual_count == 0) & map_by_template(
            lambda content: bool(content.default_headings)
        )
        template_headings = label_month_columns(F.col("header_cells"), self.settings)
        warning = F.format_string(
            "%s has %d headings for %d columns", template, actual_count, expected_count
        )
        header_cells = templates.select("template_name", "header_cells")
        return sheets.join(header_cells, "template_name", "left").withColumns(
            {
                "headings": F.when(actual_count > 0, template_headings).otherwise(
                    fallback_headings
                ),
                "warning": F.when(
                    (actual_count != expected_count) & ~uses_defaults, warning
                ),
            }
        )


def with_recipient(areas: DataFrame, outbox: DataFrame) -> DataFrame:
    """Add the ``recipient`` and ``subject`` of each area's queued message, if it has one."""
    area_key = F.struct(*AREA_KEY).alias("area")
    queued = outbox.select(area_key, F.col("to_address").alias("recipient"), "subject")
    return areas.select("*", area_key).join(queued, "area", "left").drop("area")
