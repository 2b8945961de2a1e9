"""Incremental weekly close that avoids rescanning the full history.

Storage layout::

    totals/data_week=.../          rolling totals per prescriber, the base for the next close
    ranked_detail/data_week=.../   source table for the writer reports
    new_writers/data_week=.../     IDs of that week's new writers
    fact_files/                    latest load timestamp per fact file
    closed/<week>                  commit marker, written last; records the closing settings
"""

import json
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import from_thousandths, to_thousandths
from fieldrx.functions.periods import Period, is_on_or_before
from fieldrx.functions.products import is_focus
from fieldrx.operators.cohorts import has_whole_script
from fieldrx.operators.geography import assign_areas
from fieldrx.operators.sliding import (
    MOVEMENTS,
    Horizon,
    TotalSpec,
    compute_movements,
    initialize_totals,
    roll_totals_forward,
    find_total_drift,
)
from fieldrx.operators.volumes import filter_focus_facts, filter_market_facts
from fieldrx.operators.writers import (
    HIERARCHY_RANKS,
    INDICATORS,
    align_volumes,
    rank_detail,
)
from fieldrx.session import run_concurrently
from fieldrx.settings import DEFAULTS, LEVELS, Settings
from fieldrx.sinks.tables import read_week, write_table, overwrite_week
from fieldrx.sources.arrivals import index_files, filter_by_files
from fieldrx.sources.tables import TableSource, InputError, Tables
from fieldrx.storage import (
    checkpoint,
    create_text,
    exists,
    list_names,
    resolve_output_folder,
    read_text,
)

# Load cutoff in days after the week ends: a week ending Friday includes loads through Wednesday.
SETTLING_DAYS = 5

# Settings that the stored totals depend on.
CLOSING_SETTINGS = (
    "focus_product",
    "market_products",
    "year_weeks",
    "quarter_weeks",
    "new_writer_weeks",
)


def weekly_roll_forward(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Incrementally close the most recent weeks in order, and return all closed weeks.

    Each week is an unmasked snapshot of volumes, share, trends, ranks and new writers as of the
    following Wednesday. Late facts and reversals count under their event date from the first close
    that sees them, and never alter earlier snapshots. Weeks already closed are skipped.
    """
    store = ClosedWeeks(spark, resolve_output_folder(spark, output_dir), settings)
    store.catch_up(Tables.of(spark, data), _get_recent_weeks(settings, weeks))
    return store.read()


def volume_bridge(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    weeks: int = 4,
) -> DataFrame:
    """Reconcile each territory's 52-week focus volume between consecutive closed weeks.

    Closing volume should equal opening volume plus the week entering the window and any late facts
    and reversals within it, minus the expired week. Opening and closing volumes come from stored
    totals, so an ``unexplained`` amount means that facts were modified after a close.

    The last ``weeks`` are closed first if needed. Prescribers count toward their current territory,
    and unknown ones as unassigned. Rows whose amounts are all zero are omitted.
    """
    tables = Tables.of(spark, data)
    recent_weeks = _get_recent_weeks(settings, weeks)
    store = ClosedWeeks(spark, resolve_output_folder(spark, output_dir), settings)
    store.catch_up(tables, recent_weeks)
    movements = store.bridge(tables, recent_weeks)
    prescribers = tables.prescribers
    aligned = assign_areas(
        movements, prescribers, tables.zip_alignment, keep_unknown=True
    )
    sums = {name: F.sum(name) for name in ("opening", *MOVEMENTS, "closing")}
    sums["unexplained"] = sums["closing"] - sum(
        sums[name] for name in ("opening", *MOVEMENTS)
    )
    amounts = {f"{name}_trx": thousandths / 1000 for name, thousandths in sums.items()}
    totals = aligned.groupBy("data_week", *LEVELS).agg(
        *(v.alias(n) for n, v in amounts.items())
    )
    return totals.where(F.greatest(*map(F.abs, amounts)) > 0)


class ClosedWeeks:
    """Closed-week snapshot store. Pass its folder as ``stored_dir`` to a writer report or run."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self._rules = json.dumps(
            {name: getattr(settings, name) for name in CLOSING_SETTINGS}
        )

    def weeks(self) -> list[date]:
        """Return the closed weeks, oldest first."""
        return list(
            map(date.fromisoformat, list_names(self.spark, f"{self.folder}/closed"))
        )

    def close(
        self,
        tables: Tables,
        data_week: date,
        arrivals: DataFrame | None = None,
        afresh: bool = False,
    ) -> None:
        """Close ``data_week`` unless it is already closed. Weeks can be skipped but not backfilled.

        Only the first close scans the full lookback window. Later ones read the days entering or
        leaving a period, and take newly loaded facts from ``arrivals`` (default: ``newly_loaded``).
        Setting ``afresh`` forces a full recompute, which clears any ``drift``.
        """
        if data_week in self.weeks():
            return
        tables.require("rx_facts", "prescribers", "zip_alignment")
        settings = self._settings(data_week)
        buckets = tables.buckets

        def write_partition(name: str, df: DataFrame) -> DataFrame:
            return overwrite_week(
                df, f"{self.folder}/{name}", data_week, buckets=buckets
            )

        def build_ranked_detail() -> DataFrame:
            volumes = _extract_volumes(totals)
            aligned = align_volumes(
                volumes, tables.prescribers, tables.zip_alignment, settings
            )
            return rank_detail(aligned, settings)

        if arrivals is None and tables.fact_files():
            arrivals = self.newly_loaded(tables)
        totals = write_partition(
            "totals", self.totals_at(tables, data_week, arrivals, afresh)
        )
        run_concurrently(
            self.spark,
            lambda: write_partition("ranked_detail", build_ranked_detail()),
            lambda: write_partition(
                "new_writers", _find_new_writers(totals, data_week)
            ),
        )
        create_text(self.spark, f"{self.folder}/closed/{data_week}", self._rules)

    def catch_up(self, tables: Tables, weeks: Iterable[date]) -> None:
        """Close pending ``weeks`` in order, sharing a single scan for newly loaded facts."""
        arrivals = None
        for week in sorted(set(weeks) - set(self.weeks())):
            if arrivals is None and self.weeks():
                arrivals = checkpoint(
                    filter_market_facts(self.newly_loaded(tables), self.settings)
                )
            self.close(tables, week, arrivals)

    def newly_loaded(self, tables: Tables, since: date | None = None) -> DataFrame:
        """Return facts loaded after the cutoff for week ``since`` (default: the last closed week).

        Refreshes the file index and uses it to skip files with no such facts. Facts passed as a
        DataFrame have no index and require a full scan.
        """
        facts, index = tables.rx_facts, None
        if files := tables.fact_files():
            facts = files.scan
            path = f"{self.folder}/fact_files"
            previous_index = (
                self.spark.read.parquet(path) if exists(self.spark, path) else None
            )
            index = write_table(index_files(*files, previous_index), path)
        if not (closed_weeks := self.weeks()):
            return facts
        load_cutoff = self._horizon(since or closed_weeks[-1]).loaded_through
        if index is not None:
            facts = filter_by_files(
                facts, index.where(~is_on_or_before("last_loaded", load_cutoff))
            )
        return facts.where(~is_on_or_before("loaded_at", load_cutoff))

    def totals_at(
        self,
        tables: Tables,
        data_week: date,
        arrivals: DataFrame | None = None,
        afresh: bool = False,
    ) -> DataFrame:
        """Compute the closing totals for ``data_week``, in thousandths, without storing them."""
        facts = filter_market_facts(tables.rx_facts, self.settings)
        arrivals = (
            None if arrivals is None else filter_market_facts(arrivals, self.settings)
        )
        if not (closed_weeks := self.weeks()):
            return initialize_totals(facts, self._horizon(data_week))
        latest = closed_weeks[-1]
        if data_week <= latest or (data_week - latest).days % 7:
            raise InputError(
                f"{data_week} does not follow the close of {latest} by whole weeks"
            )
        totals = self._totals(latest)
        before = self._horizon(latest)
        after = self._horizon(data_week)
        if afresh:
            return initialize_totals(facts, after)
        return roll_totals_forward(
            totals, facts, arrivals, before, after, tables.buckets
        )

    def drift(self, tables: Tables) -> DataFrame:
        """Return the last close's totals that no longer match the facts (volumes in thousandths).

        Incremental closes assume facts are append-only with accurate load timestamps. Backdating,
        updating or deleting a fact after a close causes an error that propagates to later closes.
        This method scans the full lookback window to detect such errors.
        """
        latest = self._closed()[-1]
        facts = filter_market_facts(tables.rx_facts, self.settings)
        return find_total_drift(self._totals(latest), facts, self._horizon(latest))

    def bridge(self, tables: Tables, weeks: Iterable[date]) -> DataFrame:
        """Return ``opening``, ``MOVEMENTS`` and ``closing`` of yearly focus volume per prescriber.

        Volumes are in thousandths. ``data_week`` covers all the closed ``weeks`` except the first.
        """
        if len(weeks := sorted(set(weeks))) < 2:
            raise InputError("a bridge takes at least two closed weeks")
        facts = filter_focus_facts(tables.rx_facts, self.settings)
        arrivals = checkpoint(
            filter_focus_facts(self.newly_loaded(tables, weeks[0]), self.settings)
        )

        def build_bridge(week_pair: tuple[date, date]) -> DataFrame:
            df = compute_movements(
                facts, arrivals, *map(self._horizon, week_pair), "focus_trx"
            )
            for name, week in zip(("opening", "closing"), week_pair):
                totals = self._totals(week).where("focus_trx <> 0")
                df = df.join(
                    totals.selectExpr("rel_id", f"focus_trx {name}"), "rel_id", "full"
                )
            return df.fillna(0).withColumn("data_week", F.lit(week_pair[1]))

        return reduce(DataFrame.union, map(build_bridge, pairwise(weeks)))

    def read(self) -> DataFrame:
        """Return the key metrics for every market writer in every closed week."""
        return reduce(DataFrame.union, map(self.figures, self._closed()))

    def figures(self, data_week: date) -> DataFrame:
        detail, new_writers = (
            read_week(self.spark, f"{self.folder}/{name}", data_week)
            for name in ("ranked_detail", "new_writers")
        )
        return detail.join(
            new_writers.withColumn("is_new", F.lit(True)), "rel_id", "left"
        ).select(
            F.lit(data_week).alias("data_week"),
            "rel_id",
            *LEVELS,
            *HIERARCHY_RANKS,
            *INDICATORS,
            "focus_trx_this_week",
            F.col(f"focus_{data_week:%Y%m}").alias("focus_trx_this_month"),
            "focus_trx",
            "market_trx",
            F.col("is_new").isNotNull().alias("is_new"),
        )

    def _closed(self) -> list[date]:
        if not (closed_weeks := self.weeks()):
            raise InputError(f"no week has been closed in {self.folder}")
        return closed_weeks

    def _totals(self, data_week: date) -> DataFrame:
        stored_rules = read_text(self.spark, f"{self.folder}/closed/{data_week}")
        if stored_rules is None:
            raise InputError(f"{data_week} has not been closed in {self.folder}")
        if stored_rules != self._rules:
            raise InputError(f"{self.folder} was closed with other products or periods")
        return read_week(self.spark, f"{self.folder}/totals", data_week)

    def _settings(self, data_week: date) -> Settings:
        return replace(self.settings, data_week=data_week, report_months=None)

    def _horizon(self, data_week: date) -> Horizon:
        settings = self._settings(data_week)
        market_trx = to_thousandths("trx")
        focus_trx = F.when(is_focus(settings), market_trx).otherwise(0)
        months = zip(settings.month_columns, settings.months.values())
        specs = {
            "market_facts": TotalSpec(F.lit(1), settings.year),
            "market_trx": TotalSpec(market_trx, settings.year),
            "market_quarter": TotalSpec(market_trx, settings.quarter),
            "focus_trx": TotalSpec(focus_trx, settings.year),
            "focus_quarter": TotalSpec(focus_trx, settings.quarter),
            "focus_trx_this_week": TotalSpec(focus_trx, settings.week),
            **{name: TotalSpec(focus_trx, month) for name, month in months},
        }
        # Keep per-week sums, because a late reversal can drop any week below one full prescription.
        lookback = TotalSpec(
            focus_trx, Period.weeks_ending(data_week, settings.new_writer_weeks)
        )
        return Horizon(
            data_week + timedelta(SETTLING_DAYS), specs, {"focus_weeks": lookback}
        )


def _get_recent_weeks(settings: Settings, weeks: int) -> list[date]:
    return [settings.weeks_earlier(offset).data_week for offset in range(weeks)]


def _extract_volumes(totals: DataFrame) -> DataFrame:
    """Return decimal volumes for prescribers with market facts in the year, even if net zero."""
    amount_columns = totals.drop("rel_id", "market_facts", "focus_weeks").columns
    decimal_exprs = (from_thousandths(name, as_decimal=True) for name in amount_columns)
    return totals.where("market_facts > 0").selectExpr("rel_id", *decimal_exprs)


def _find_new_writers(totals: DataFrame, data_week: date) -> DataFrame:
    active_weeks = F.map_filter(
        "focus_weeks", lambda _, volume: has_whole_script(volume / 1000)
    )
    return totals.where(F.array_min(F.map_keys(active_weeks)) == data_week).select(
        "rel_id"
    )
