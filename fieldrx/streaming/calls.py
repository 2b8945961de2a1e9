"""Streaming jobs that consume ``call_log``."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, sum_fact_counts
from fieldrx.functions.periods import month_label, week_ending
from fieldrx.operators.calls import get_account_calls
from fieldrx.operators.joins import KeyFilter, skew_safe_join
from fieldrx.operators.sessions import number_sessions, time_bucket
from fieldrx.operators.volumes import filter_focus_facts
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.batched_table import BatchedTable, merge_aggregates
from fieldrx.storage import checkpoint
from fieldrx.streaming.job import StreamJob

SUBMITTED = "Submitted"


class RollingCallCounts(StreamJob):
    """Maintain each account's trailing-quarter call count for every data week, past and future.

    A much smaller auxiliary table holds weekly call totals per account. Each batch reads the
    nearby weeks for its accounts from that table and upserts only the counts that changed, so no
    state is held in memory between batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        schema = (
            "account_id STRING, data_week DATE, calls BIGINT, last_call TIMESTAMP_NTZ"
        )
        self.counts = self.table("counts", schema, keys=["data_week", "account_id"])
        combine = merge_aggregates(self.counts.keys, last_call=F.max)
        month = month_label("data_week")
        self.weeks = BatchedTable(spark, f"{folder}/weeks", schema, combine, month)

    def prepare(self, call_log: DataFrame) -> DataFrame:
        return get_account_calls(call_log).select(
            "account_id",
            week_ending("call_date", self.settings.data_week).alias("data_week"),
            F.lit(1).alias("calls"),
            F.col("call_date_time").alias("last_call"),
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        # The weekly table is committed last, so a replayed batch never double-counts its calls.
        if self.weeks.has_applied(batch_id):
            return
        incoming = KeyFilter(self.weeks.combine(batch_df), self.counts.keys)
        (start, end), days = incoming.bounds, 7 * self.settings.quarter_weeks
        in_range = F.col("data_week").between(
            F.date_sub(start, days), F.date_add(end, days)
        )
        stored = incoming.sharing(
            self.weeks.scan(self.weeks.folders()).where(in_range), "account_id"
        )
        added = incoming.rows.withColumn("added", F.col("calls"))
        weekly_calls = added.unionByName(stored.withColumn("added", F.lit(0)))
        self.counts.upsert(batch_id, self._changed_counts(weekly_calls, days))
        self.weeks.append(batch_id, incoming.rows)

    def result(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _changed_counts(weekly_calls: DataFrame, days: int) -> DataFrame:
        """Return counts for the rolling windows of ``days`` days that contain ``added`` calls.

        A count changes only when a week enters or leaves the window, so it is computed as a running
        sum at those points and forward-filled. The calendar bounds the points per account.
        """
        sign = F.explode(F.lit([1, -1])).alias("sign")
        deltas = weekly_calls.select("*", sign).selectExpr(
            "account_id",
            f"unix_date(data_week) + if(sign > 0, 0, {days}) AS day",
            "sign * calls AS calls",
            "sign * added AS added",
            "last_call",
        )
        account_window = Window.partitionBy("account_id").orderBy("day")
        running_totals = deltas.select(
            "account_id",
            "day",
            F.lead("day").over(account_window).alias("next_day"),
            *(
                F.sum(name).over(account_window).alias(name)
                for name in ("calls", "added")
            ),
            F.max("last_call").over(account_window).alias("last_call"),
        )
        changed = running_totals.where("added > 0 AND next_day > day")
        filled = changed.withColumn(
            "day", F.expr("explode(sequence(day, next_day - 7, 7))")
        )
        return filled.withColumn("data_week", F.date_from_unix_date("day"))


class CallFollowUps(StreamJob):
    """Match streamed calls to the focus prescriptions that follow within ``days`` days.

    A stream-stream join would pair every call to a large clinic with every nearby prescription.
    Instead, Spark's state store holds follow-up metrics for each day, keyed by account and bucket
    of ``days`` days. Each batch writes its calls and the changed metrics for days with calls,
    without reading the stored tables. An account's calls on the same day share the same metrics.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        days: int = 14,
    ) -> None:
        super().__init__(spark, folder)
        self.settings, self.days = settings, days
        key_schema = "day DATE, account_id STRING"
        month = month_label("day")
        self.calls = BatchedTable(
            spark, f"{folder}/calls", f"{key_schema}, call_id STRING", part=month
        )
        self.matches = self.table(
            "matches",
            f"{key_schema}, first_rx_date DATE, fact_rows BIGINT, trx DECIMAL(18, 3)",
            keys=["day", "account_id"],
            part=month,
        )

    def prepare(self, call_log: DataFrame, facts: DataFrame) -> DataFrame:
        """Aggregate each prescription into its own bucket and the previous one. Each call flags its
        day within its bucket and is also passed through, keyed by ``call_id``."""
        bucket = f"floor(unix_date(day) / {self.days})"
        call_id_fanout = "explode(array(call_id, NULL)) AS call_id"
        calls = get_account_calls(call_log).selectExpr(
            "account_id", "call_date AS day", call_id_fanout
        )
        calls = calls.selectExpr("*", f"{bucket} AS span")
        rx_facts = filter_focus_facts(facts, self.settings).where("trx > 0")
        rx_facts = rx_facts.selectExpr(
            "rel_id AS account_id", "rx_date AS day", "trx"
        ).dropna()
        rx_facts = rx_facts.selectExpr(
            "*", f"explode(array({bucket} - 1, {bucket})) AS span"
        )
        events = calls.unionByName(rx_facts, allowMissingColumns=True)
        events = events.withColumn(
            "place", F.expr(f"unix_date(day) - span * {self.days}")
        )

        def aggregate_day(offset: int) -> Column:
            is_rx = F.col("trx").isNotNull()
            is_follow_up = is_rx & F.col("place").between(
                offset + 1, offset + self.days
            )
            return F.struct(
                F.count_if(~is_rx & (F.col("place") == offset)).alias("calls"),
                F.min(F.when(is_follow_up, F.col("day"))).alias("first_rx_date"),
                F.count_if(is_follow_up).alias("fact_rows"),
                sum_fact_counts("trx", is_follow_up).alias("trx"),
            )

        by_bucket = events.groupBy("account_id", "span", "call_id")
        return by_bucket.agg(
            F.array(*map(aggregate_day, range(self.days))).alias("days")
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        day = F.expr(f"date_from_unix_date(int(span * {self.days} + pos)) AS day")
        daily = batch_df.select("*", F.posexplode("days")).select(
            day, "account_id", "call_id", "col.*"
        )
        call_days = checkpoint(
            daily.where("calls > 0 AND (call_id IS NOT NULL OR fact_rows > 0)")
        )
        self.matches.upsert(batch_id, call_days.where("call_id IS NULL"))
        self.calls.append(batch_id, call_days.where("call_id IS NOT NULL"))

    def result(self) -> DataFrame:
        matched = skew_safe_join(
            self.calls.read(), self.matches.read(), self.matches.keys, "inner"
        )
        metric_cols = ("first_rx_date", "fact_rows", "trx")
        return cast_decimals_to_double(
            matched.select("call_id", "account_id", *metric_cols)
        )


class RepSessions(StreamJob):
    """Sessionize each rep's calls, grouping consecutive calls that are within ``gap``.

    A late-arriving call can extend a stored session or merge two into one. Each batch reads only
    the sessions of its own reps, and skips those that ended well before its earliest call.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=90)
    ) -> None:
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = self.table(
            "sessions",
            """rep_id STRING, first_call TIMESTAMP_NTZ, last_call TIMESTAMP_NTZ,
            calls BIGINT, submitted BIGINT""",
            keys=["last_call", "rep_id"],
        )

    def prepare(self, call_log: DataFrame) -> DataFrame:
        return call_log.where(
            "rep_id IS NOT NULL AND call_date_time IS NOT NULL"
        ).select(
            "rep_id",
            F.col("call_date_time").alias("first_call"),
            F.col("call_date_time").alias("last_call"),
            F.lit(1).alias("calls"),
            F.col("call_status").eqNullSafe(SUBMITTED).cast("int").alias("submitted"),
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        session_aggs = [
            F.min("first_call").alias("first_call"),
            F.max("last_call").alias("last_call"),
            F.sum("calls").alias("calls"),
            F.sum("submitted").alias("submitted"),
        ]
        slot = time_bucket("first_call", self.gap).alias("slot")
        slots = batch_df.groupBy("rep_id", slot).agg(*session_aggs)
        incoming = KeyFilter(
            slots.selectExpr("*", "date(first_call) AS day"), ["day", "rep_id"]
        )
        in_range = F.col("last_call") >= F.date_sub(
            incoming.bounds[0], self.gap.days + 1
        )
        stored = self.sessions.read(
            lambda df: incoming.sharing(df.where(in_range), "rep_id")
        )

        combined = incoming.rows.unionByName(stored, allowMissingColumns=True)
        sessionized = number_sessions(combined, ["rep_id"], self.gap)
        new_slots = F.count("slot").over(Window.partitionBy("rep_id", "session_no"))
        changed = checkpoint(
            sessionized.withColumn("new_slots", new_slots).where("new_slots > 0")
        )
        merged = changed.groupBy("rep_id", "session_no").agg(*session_aggs)
        self.sessions.upsert(batch_id, merged, replacing=changed.where("slot IS NULL"))

    def result(self) -> DataFrame:
        return self.sessions.read()
