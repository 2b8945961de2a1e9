"""Weekly prescriber reporting and sales-territory analytics on Spark."""

import logging
import tomllib
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from inspect import getdoc, signature
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fieldrx.jobs import JOB_GROUPS, JOBS
from fieldrx.operators.change_points import SplitRules
from fieldrx.operators.privacy import apply_opt_outs
from fieldrx.plans.audits.snapshots import diff_snapshots, verify_snapshot
from fieldrx.plans.models.outcomes import ADOPTION, LAPSE, score_prescribers
from fieldrx.plans.publishing.run import PUBLISHING_ORDER, RunOptions
from fieldrx.plans.publishing.writer_run import (
    get_workbook_versions,
    get_writer_run_status,
)
from fieldrx.plans.upkeep.closing import ClosedWeeks
from fieldrx.plans.upkeep.fact_store import FactStore
from fieldrx.plans.upkeep.ingest import DeliveredFacts
from fieldrx.plans.upkeep.master import PrescriberMaster
from fieldrx.plans.upkeep.snapshot import (
    control_totals,
    snapshot_database,
    store_snapshot,
)
from fieldrx.plans.upkeep.templates import store_templates, get_template_contents
from fieldrx.plans.upkeep.totals import WeeklyTotals
from fieldrx.session import build_session
from fieldrx.settings import MailSettings, Settings
from fieldrx.sinks.batched_table import BatchedTable
from fieldrx.sinks.tables import write_table
from fieldrx.sources.calendar import current_data_week, build_reporting_calendar
from fieldrx.sources.database import Database
from fieldrx.sources.files import scan_files
from fieldrx.sources.schemas import SCHEMAS
from fieldrx.sources.tables import InputError, Tables, conform_to_schema
from fieldrx.sources.templates import load_sheet_templates, load_templates
from fieldrx.streaming.calls import CallFollowUps, RepSessions, RollingCallCounts
from fieldrx.streaming.job import stream_table
from fieldrx.streaming.prescriptions import (
    NewWriterAlerts,
    TerritoryLeaders,
    TerritoryVolume,
)
from fieldrx.streaming.privacy import RestrictedPrescribers

logger = logging.getLogger(__name__)

# Streaming job -> its class and the tables that it reads as streams.
STREAMS = {
    "territory_volume": (TerritoryVolume, ["rx_facts"]),
    "territory_leaders": (TerritoryLeaders, ["rx_facts"]),
    "new_writers": (NewWriterAlerts, ["rx_facts"]),
    "rolling_call_counts": (RollingCallCounts, ["call_log"]),
    "call_followups": (CallFollowUps, ["call_log", "rx_facts"]),
    "rep_sessions": (RepSessions, ["call_log"]),
    "privacy_flags": (RestrictedPrescribers, ["prescriber_updates"]),
}
OUTCOMES = {outcome.name: outcome for outcome in (ADOPTION, LAPSE)}

# A job's parameter -> the class that is made of its switches, and what they are called.
OPTION_GROUPS = {
    "options": (RunOptions, "switches of a weekly run"),
    "rules": (SplitRules, "switches of the search for change points"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        print(getdoc(JOBS[args.job]) if args.job else _format_job_list())
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fieldrx").setLevel(logging.INFO)
    try:
        result = args.command(build_session(), args)
    except InputError as error:
        parser.exit(1, f"{error}\n")
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=30)


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, a weekly run or an analysis."""
    job = JOBS[args.job]
    offered = {"settings": _settings(spark, args)}
    for parameter, (kind, purpose) in OPTION_GROUPS.items():
        names = [field.name for field in fields(kind)]
        switches = {
            name: _list_to_tuple(value)
            for name, value in vars(args).items()
            if name in names
        }
        if switches and parameter not in signature(job).parameters:
            raise InputError(f"{args.job} takes none of the {purpose}")
        offered[parameter] = kind(**switches)
    folders = {
        name: getattr(args, name)
        for name in ("output_dir", "stored_dir", "published_dir")
    }
    return _call_with_accepted_args(
        job, spark=spark, data=_load_tables(spark, args), **folders, **offered
    )


def status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show how far the week's latest writer run has come, unfinished areas first."""
    areas = get_writer_run_status(
        spark, args.output_dir, _settings(spark, args).data_week
    )
    return areas.orderBy("published_in", "file_name")


def versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which of the week's writer runs wrote each workbook, the latest rewrites first."""
    areas = get_workbook_versions(
        spark, args.output_dir, _settings(spark, args).data_week
    )
    return areas.orderBy(areas.written_in.desc(), "file_name")


def close_week(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll the stored totals, ranks and new writers forward to the data week."""
    settings = _settings(spark, args)
    store = ClosedWeeks(spark, args.output_dir, settings)
    arrivals = _read_batch(spark, args.input, "rx_facts") if args.input else None
    store.close(_load_tables(spark, args), settings.data_week, arrivals, args.afresh)
    return store.figures(settings.data_week)


def check_close(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the totals of the last closed week that the facts no longer bear out."""
    return ClosedWeeks(spark, args.output_dir, _settings(spark, args)).drift(
        _load_tables(spark, args)
    )


def snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy input tables into a snapshot with checksums, and show their control totals."""
    tables = _load_tables(spark, args)
    chosen = {name: getattr(tables, name) for name in args.tables}
    return control_totals(store_snapshot(spark, chosen, args.output_dir))


def diff(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the rows by which two snapshots differ, and show their totals by record."""
    return diff_snapshots(spark, args.old, args.new, args.tables, args.output_dir)


def verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the days on which a snapshot's tables no longer match their checksums."""
    return verify_snapshot(spark, args.input, args.tables)


def unused_folders(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders that earlier runs left in the fact store, for a retention job to remove."""
    table = FactStore(spark, args.output_dir).table
    _require_table(table)
    folders = table.unused_folders()
    logger.info("%d folder(s) are unused: %s", len(folders), " ".join(folders))
    return spark.createDataFrame(pa.table({"folder": pa.array(folders, pa.string())}))


def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the coming quarter with the model that adoption_propensity or lapse_risk stored."""
    outcome = OUTCOMES[args.outcome]
    settings = _settings(spark, args)
    return score_prescribers(
        _load_tables(spark, args), outcome, settings, args.model_dir
    )


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bring a streaming job up to date with the files in INBOX/<table>."""
    job_class, names = STREAMS[args.job]
    offered = {
        "tables": Tables(spark, args.data_dir),
        "settings": _settings(spark, args),
    }
    job = _call_with_accepted_args(
        job_class, spark=spark, folder=args.output_dir, **offered
    )
    streams = [stream_table(spark, f"{args.inbox}/{name}", name) for name in names]
    if args.every:
        job.start(*streams, processingTime=args.every).awaitTermination()
    return job.catch_up(*streams)


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and store the vendor's new CSV deliveries."""
    facts = DeliveredFacts(spark, args.output_dir, _settings(spark, args))
    facts.ingest(args.inbox, args.multiline)
    return facts.summary()


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy input tables from the source database, and show their control totals."""
    database = Database(**_read_toml(args.database))
    wanted = {table.partition("=")[0]: table.split("=", 1)[-1] for table in args.tables}
    return control_totals(snapshot_database(spark, database, wanted, args.output_dir))


def store_facts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Land one Parquet batch in the fact store, regroup it by month and archive old facts."""
    store = FactStore(spark, args.output_dir)
    settings = _settings(spark, args)
    store.land(args.batch, _read_batch(spark, args.input, "rx_facts"))
    store.compact(settings.data_week, settings.new_writer_weeks)
    return store.summary()


def merge_totals(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add one Parquet batch of facts to the stored weekly totals."""
    totals = WeeklyTotals(spark, args.output_dir, _settings(spark, args))
    totals.apply(args.batch, _read_batch(spark, args.input, "rx_facts"))
    return totals.read()


def merge_master(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply one Parquet batch of the change feed to the stored master."""
    master = PrescriberMaster(spark, args.output_dir)
    master.open_with(Tables(spark, args.data_dir).prescribers)
    master.apply(args.batch, _read_batch(spark, args.input, "prescriber_updates"))
    return master.read()


def load_rosters(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn a folder of workbooks into the table roster_files."""
    files = scan_files(spark, args.input).drop("length")
    return write_table(files, f"{args.output_dir}/roster_files.parquet").drop("content")


def load_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a folder of HTML messages into the table report_templates."""
    stored = store_templates(load_templates(spark, args.input), args.output_dir)
    return get_template_contents(stored, _settings(spark, args))


def load_headings(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load sheet headings from template workbooks into the table report_templates."""
    sheets = {template: (file, tab) for template, file, tab in args.sheet}
    stored = store_templates(
        load_sheet_templates(spark, args.input, sheets), args.output_dir
    )
    return get_template_contents(stored, _settings(spark, args))


def calendar(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the tables data_weeks and report_months for a data week."""
    if not args.data_week:
        raise InputError("the calendar needs --data-week")
    tables = build_reporting_calendar(spark, _settings(spark, args))
    for name, table in tables.items():
        write_table(table, f"{args.output_dir}/{name}.parquet")
    return tables["data_weeks"]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("fieldrx", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    listing = commands.add_parser(
        "list", help="List the jobs that 'run' knows, or describe one."
    )
    listing.add_argument("job", nargs="?", choices=JOBS, metavar="JOB")
    listing.set_defaults(command=None)

    def add(command, *required: str) -> ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"), help=getdoc(command)
        )
        sub.set_defaults(command=command, data_dir=None)
        for name in required:
            sub.add_argument(f"--{name}", required=True)
        sub.add_argument("--settings", help="a TOML file of report settings")
        sub.add_argument(
            "--data-week", type=date.fromisoformat, help="default: the current week"
        )
        sub.add_argument(
            "--save", help="write the result to this new folder instead of showing it"
        )
        return sub

    job = add(run, "data-dir")
    job.add_argument("job", choices=JOBS, metavar="JOB")
    job.add_argument("--output-dir", help="where the job stores its tables and files")
    job.add_argument(
        "--stored-dir", help="cut a report from the summary tables stored here"
    )
    job.add_argument(
        "--published-dir", help="audit the sheets that a weekly run published here"
    )
    weekly, splits = (
        job.add_argument_group(title, argument_default=SUPPRESS)
        for _, title in OPTION_GROUPS.values()
    )
    weekly.add_argument("--levels", nargs="+", choices=PUBLISHING_ORDER)
    weekly.add_argument("--message-levels", nargs="+", choices=PUBLISHING_ORDER)
    weekly.add_argument("--no-messages", dest="queue_messages", action="store_false")
    weekly.add_argument("--test-to", nargs="+", metavar="ADDRESS")
    for switch in (
        "headings-only",
        "resume",
        "one-region",
        "sunset-tab",
        "roster-file",
    ):
        weekly.add_argument(f"--{switch}", action="store_true")
    weekly.add_argument(
        "--changes-only", action="store_true", help="skip unchanged workbooks"
    )
    splits.add_argument(
        "--min-weeks", type=int, help="the length of the shortest stretch"
    )
    splits.add_argument(
        "--cut-cost", type=float, help="the cost of a cut, in variances"
    )

    add(status, "data-dir", "output-dir")
    add(versions, "data-dir", "output-dir")
    closing = add(close_week, "data-dir", "output-dir")
    closing.add_argument(
        "--input", help="the Parquet facts delivered since the last close"
    )
    closing.add_argument(
        "--afresh", action="store_true", help="recompute instead of rolling"
    )
    checking = add(check_close, "data-dir", "output-dir")
    copy = add(snapshot, "data-dir", "output-dir")
    for sub in (copy, add(diff, "old", "new", "output-dir"), add(verify, "input")):
        sub.add_argument("tables", nargs="+", choices=SCHEMAS, metavar="TABLE")
    scoring = add(score, "data-dir", "model-dir")
    scoring.add_argument("outcome", choices=OUTCOMES)
    for sub in (job, scoring, closing, checking, copy):
        stores = sub.add_argument_group(
            "stored tables to use in place of those of the data folder"
        )
        stores.add_argument(
            "--facts", metavar="DIR", help="the folder that 'ingest' keeps"
        )
        stores.add_argument("--fact-store", metavar="DIR", help="that of 'store-facts'")
        stores.add_argument(
            "--master", metavar="DIR", help="the folder that 'merge-master' keeps"
        )
        stores.add_argument(
            "--opt-outs", metavar="DIR", help="that of 'stream privacy_flags'"
        )
        stores.add_argument(
            "--mart", metavar="DIR", help="that of 'run prescriber_mart'"
        )

    streaming = add(stream, "data-dir", "inbox", "output-dir")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--every", help="keep running, with a batch this often, as in '1 hour'"
    )
    add(ingest, "inbox", "output-dir").add_argument("--multiline", action="store_true")
    copying = add(extract, "database", "output-dir")
    copying.add_argument("tables", nargs="+", metavar="TABLE[=NAME_IN_DATABASE]")
    add(store_facts, "data-dir", "batch", "input", "output-dir")
    add(unused_folders, "output-dir")
    add(merge_totals, "batch", "input", "output-dir")
    add(merge_master, "data-dir", "batch", "input", "output-dir")
    add(load_rosters, "input", "output-dir")
    add(load_messages, "input", "output-dir")
    add(load_headings, "input", "output-dir").add_argument(
        "--sheet",
        nargs=3,
        action="append",
        required=True,
        metavar=("TEMPLATE", "FILE", "TAB"),
    )
    add(calendar, "output-dir")
    return parser


def _format_job_list() -> str:
    lines = []
    for subject, jobs in JOB_GROUPS.items():
        purposes = (f"  {job.__name__:30}{getdoc(job).splitlines()[0]}" for job in jobs)
        lines += [subject, *purposes, ""]
    return "\n".join(lines)


def _load_tables(spark: SparkSession, args: Namespace) -> Tables:
    """The data folder's tables, except for those that the command line takes from a store."""
    tables = Tables(spark, args.data_dir)
    if args.mart:
        tables = tables.with_mart(args.mart)
    if args.facts:
        delivered = DeliveredFacts(spark, args.facts)
        tables = tables.with_facts(delivered.accepted(), delivered.files())
    if args.fact_store:
        store = FactStore(spark, args.fact_store)
        _require_table(store.table)
        tables = tables.with_facts(store.facts(), store.files())
    if args.master:
        master = PrescriberMaster(spark, args.master)
        _require_table(master.table)
        tables = tables.replacing(prescribers=master.read())
    if args.opt_outs:
        opt_outs = RestrictedPrescribers(tables, args.opt_outs).restricted
        _require_table(opt_outs)
        tables = tables.replacing(
            prescribers=apply_opt_outs(tables.prescribers, opt_outs.read())
        )
    return tables


def _require_table(table: BatchedTable) -> None:
    """A mistyped folder would otherwise read as an empty table, and so mask nobody."""
    if not table.exists():
        raise InputError(f"there is no stored table in {table.path}")


def _settings(spark: SparkSession, args: Namespace) -> Settings:
    """The week comes from the command line, else the settings file, else the calendar table."""
    chosen = _list_to_tuple(_read_toml(args.settings)) if args.settings else {}
    chosen["mail"] = MailSettings(**chosen.get("mail", {}))
    if args.data_week:
        chosen["data_week"] = args.data_week
    elif "data_week" not in chosen and args.data_dir:
        chosen["data_week"] = current_data_week(Tables(spark, args.data_dir).data_weeks)
    return Settings(**chosen)


def _call_with_accepted_args(function, **offered: Any) -> Any:
    """Call ``function`` with those of the offered arguments that it takes."""
    taken = signature(function).parameters
    return function(**{name: value for name, value in offered.items() if name in taken})


def _read_toml(path: str) -> dict[str, Any]:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _read_batch(spark: SparkSession, path: str, table: str) -> DataFrame:
    return conform_to_schema(spark.read.parquet(path), SCHEMAS[table], path)


def _list_to_tuple(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _list_to_tuple(item) for key, item in value.items()}
    return tuple(value) if isinstance(value, list) else value
