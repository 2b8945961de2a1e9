"""Streaming jobs that consume ``rx_facts``."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.functions.amounts import (
    cast_decimals_to_double,
    sum_fact_counts,
    market_share,
    total,
)
from fieldrx.functions.periods import week_ending, weeks_between
from fieldrx.functions.products import is_focus
from fieldrx.operators.cohorts import has_whole_script
from fieldrx.operators.geography import align_prescribers, assign_areas
from fieldrx.operators.joins import KeyFilter
from fieldrx.operators.privacy import (
    PRIVACY_FLAG,
    is_visible,
    mask_restricted,
    with_privacy_section,
)
from fieldrx.operators.ranking import top_per_group
from fieldrx.operators.volumes import filter_focus_facts, filter_market_facts
from fieldrx.operators.writers import is_active_writer
from fieldrx.settings import DEFAULTS, LEVELS, Settings
from fieldrx.sources.tables import Tables
from fieldrx.storage import checkpoint
from fieldrx.streaming.job import StreamJob


class TerritoryVolume(StreamJob):
    """Maintain weekly focus and market volume per territory, upserting only the changed weeks."""

    def __init__(
        self, tables: Tables, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(tables.spark, folder)
        self.tables, self.settings = tables, settings
        self.weeks = self.table(
            "weeks",
            """terr_number STRING, week_ending DATE, fact_rows BIGINT,
            focus_trx DECIMAL(28, 3), market_trx DECIMAL(28, 3)""",
            keys=["week_ending", "terr_number"],
        )

    def prepare(self, facts: DataFrame) -> DataFrame:
        return filter_market_facts(facts, self.settings).where("rx_date IS NOT NULL")

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        # Join the prescriber master here, not on the stream, so the facts are aggregated first.
        week = week_ending("rx_date", self.settings.data_week).alias("week_ending")
        by_writer = batch_df.groupBy("rel_id", week).agg(
            F.count("*").alias("fact_rows"),
            sum_fact_counts("trx", is_focus(self.settings)).alias("focus_trx"),
            sum_fact_counts().alias("market_trx"),
        )
        master = self.tables.prescribers
        zips = self.tables.zip_alignment
        aligned = assign_areas(
            by_writer, master, zips, ["terr_number"], keep_unknown=True
        )
        sums = (
            total(name).alias(name) for name in ("fact_rows", "focus_trx", "market_trx")
        )
        self.weeks.accumulate(
            batch_id, aligned.groupBy("terr_number", "week_ending").agg(*sums)
        )

    def result(self) -> DataFrame:
        return cast_decimals_to_double(
            self.weeks.read().withColumn("share", market_share())
        )


class TerritoryLeaders(StreamJob):
    """Maintain each territory's top ten prescribers for the year, masked for field users.

    A reversal can move anyone into the top ten, so totals are stored for all prescribers.
    With ``gapless_ranks``, the top ten visible prescribers are listed alongside the masked leaders.
    """

    def __init__(
        self, tables: Tables, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(tables.spark, folder)
        self.tables, self.settings = tables, settings
        self.totals = self.table(
            "totals", "rel_id STRING, focus_trx DECIMAL(18, 3)", ["rel_id"]
        )
        self.leaders = self.table(
            "leaders",
            """rel_id STRING, region STRING, district STRING, territory STRING,
            pdrp_indicator STRING, territory_rank BIGINT, focus_trx DOUBLE""",
            keys=["rel_id"],
        )

    def prepare(self, facts: DataFrame) -> DataFrame:
        year_facts = filter_focus_facts(facts, self.settings, self.settings.year)
        return year_facts.where("rel_id IS NOT NULL").select("rel_id", "trx")

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self.totals.accumulate(
            batch_id,
            batch_df.groupBy("rel_id").agg(sum_fact_counts().alias("focus_trx")),
        )
        writers = (
            self.totals.read().where(is_active_writer()).join(self._placed, "rel_id")
        )
        top = self._top(writers)
        if self.settings.gapless_ranks:
            top = top.where(~is_visible()).union(self._top(writers.where(is_visible())))
        masked = mask_restricted(
            with_privacy_section(top), ["territory_rank", "focus_trx"]
        )
        self.leaders.replace(batch_id, masked)

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _top(self, writers: DataFrame) -> DataFrame:
        order = [F.desc("focus_trx")]
        limit = self.settings.top_rank
        return top_per_group(writers, LEVELS, order, limit, "territory_rank", ties=True)

    @cached_property
    def _placed(self) -> DataFrame:
        """Snapshot of the prescriber master, aligned to sales areas, as of job start."""
        aligned = align_prescribers(self.tables.prescribers, self.tables.zip_alignment)
        return checkpoint(aligned.select("rel_id", *LEVELS, PRIVACY_FLAG))


class NewWriterAlerts(StreamJob):
    """Track every week in which a prescriber became a new writer.

    A late-arriving prescription can invalidate an alert, and a reversal can retract one or move it
    to a later week. Spark's state store holds weekly totals in buckets (``era``) no longer than the
    lookback period and emits the buckets that a batch updates. Only a bucket's first active week
    can trigger an alert, so only its first and last active weeks are stored and read back.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self.era_weeks = min(settings.year_weeks, settings.new_writer_weeks)
        alert_schema = "rel_id STRING, era BIGINT, week_ending DATE, trx DECIMAL(18, 3)"
        self.eras = self.table(
            "eras", f"{alert_schema}, last_week DATE", ["rel_id", "era"]
        )
        self.alerts = self.table("alerts", alert_schema, ["rel_id", "era"])

    def prepare(self, facts: DataFrame) -> DataFrame:
        week_no = F.ceil(F.datediff("rx_date", F.lit(self.settings.data_week)) / 7)
        valid_facts = filter_focus_facts(facts, self.settings).dropna(
            subset=["rel_id", "rx_date"]
        )
        bucketed = valid_facts.withColumns(
            {
                "era": F.floor(week_no / self.era_weeks),
                "place": F.pmod(week_no, self.era_weeks),
            }
        )
        totals = (
            sum_fact_counts("trx", F.col("place") == offset)
            for offset in range(self.era_weeks)
        )
        return bucketed.groupBy(*self.eras.keys).agg(F.array(*totals).alias("totals"))

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        def add_week_ending(trx: Column, offset: Column) -> Column:
            days = ((F.col("era") * self.era_weeks + offset) * 7).cast("int")
            week = F.date_add(F.lit(self.settings.data_week), days)
            return F.struct(week.alias("week_ending"), trx.alias("trx"))

        active_weeks = F.filter(
            F.transform("totals", add_week_ending),
            lambda week: has_whole_script(week.trx),
        )
        bounds = (
            F.array_min(active_weeks).alias("first"),
            F.array_max(active_weeks).alias("last"),
        )
        active_ranges = batch_df.select(*self.eras.keys, *bounds).selectExpr(
            *self.eras.keys, "first.*", "last.week_ending AS last_week"
        )
        changed = KeyFilter(active_ranges, ["rel_id"])
        self.eras.upsert(batch_id, changed.rows)

        prescriber_window = Window.partitionBy("rel_id").orderBy("era")
        gap_weeks = weeks_between(
            F.lag("last_week").over(prescriber_window), "week_ending"
        )
        is_new = F.coalesce(gap_weeks >= self.settings.new_writer_weeks, F.lit(True))
        buckets = checkpoint(self.eras.read(changed.matching))
        alerts = buckets.dropna().withColumn("is_new", is_new).where("is_new")
        self.alerts.upsert(batch_id, alerts, replacing=buckets)

    def result(self) -> DataFrame:
        return cast_decimals_to_double(self.alerts.read().drop("era"))
