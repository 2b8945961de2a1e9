"""Control totals for volume reconciliation, completeness checks and anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.functions.amounts import (
    cast_decimals_to_double,
    sum_fact_counts,
    ratio,
    total,
)
from fieldrx.functions.periods import (
    Period,
    parse_compact_date,
    week_ending,
    weeks_between,
)
from fieldrx.functions.products import is_focus
from fieldrx.operators.geography import align_prescribers, assign_areas
from fieldrx.operators.privacy import (
    PRIVACY_FLAG,
    is_prominent,
    is_restricted,
    is_visible,
)
from fieldrx.operators.volumes import (
    compute_focus_totals,
    filter_market_facts,
    compute_weekly_totals,
)
from fieldrx.operators.writers import is_active_writer, territory_rank
from fieldrx.settings import DEFAULTS, LEVELS, UNASSIGNED, Settings
from fieldrx.sources.calendar import with_calendar
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint_measured


def reporting_period_totals(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute fact counts, volumes and writer counts for each reporting calendar week and month.

    These are the control totals to compare with the vendor's. They include all market facts, even
    those with an unknown prescriber, and periods without facts show 0. Months are truncated at the
    end of the current week.
    """
    tables = Tables.of(spark, data)
    settings = with_calendar(settings, tables)
    periods, date_bounds = checkpoint_measured(
        _build_periods(tables, settings),
        first=F.min("first_day"),
        last=F.max("last_day"),
    )
    period_keys = ["period_kind", "period_no"]
    period_days = periods.where("first_day <= last_day").select(
        *period_keys, F.explode(F.sequence("first_day", "last_day")).alias("rx_date")
    )
    period_facts = filter_market_facts(
        tables.rx_facts, settings, Period(**date_bounds)
    ).join(period_days, "rx_date")

    writer_totals = period_facts.groupBy(*period_keys, "rel_id").agg(
        F.count("*").alias("fact_rows"),
        sum_fact_counts("trx", is_focus(settings)).alias("focus_trx"),
        sum_fact_counts().alias("market_trx"),
    )
    totals = writer_totals.groupBy(*period_keys).agg(
        *(total(name).alias(name) for name in ("fact_rows", "focus_trx", "market_trx")),
        F.count_if(F.col("rel_id").isNotNull() & is_active_writer()).alias("writers"),
    )
    return cast_decimals_to_double(periods.join(totals, period_keys, "left").fillna(0))


def report_reconciliation(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the year's focus volume by whether the region reports show, mask or exclude it.

    Each id's volume is assigned the first matching outcome: ``no_id``, ``not_in_master``,
    ``unassigned``, ``no_volume``, ``visible``, ``other_flag``, ``masked`` or
    ``restricted_unlisted``. The rows sum to the vendor's total, so any discrepancy with the reports
    is accounted for.
    """
    tables = Tables.of(spark, data)
    master = align_prescribers(tables.prescribers, tables.zip_alignment)
    master = master.select(
        "rel_id", *LEVELS, PRIVACY_FLAG, F.lit(True).alias("is_known")
    )
    totals = compute_focus_totals(tables.rx_facts, settings, settings.year).join(
        master, "rel_id", "left"
    )
    ranked = territory_rank(totals.fillna(UNASSIGNED, list(LEVELS)))
    outcome = (
        F.when(F.col("rel_id").isNull(), "no_id")
        .when(F.col("is_known").isNull(), "not_in_master")
        .when(F.col("region") == UNASSIGNED, "unassigned")
        .when(~is_active_writer(), "no_volume")
        .when(is_visible(), "visible")
        .when(~is_restricted(), "other_flag")
        .when(is_prominent(settings), "masked")
        .otherwise("restricted_unlisted")
    )
    outcome_totals = ranked.groupBy("region", outcome.alias("outcome")).agg(
        F.count("*").alias("prescriber_count"), total("focus_trx").alias("focus_trx")
    )
    return cast_decimals_to_double(outcome_totals)


def late_data_restatement(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the running total of each product's weekly volume by arrival lag in weeks.

    ``completeness`` at lag 0 is the fraction of the final volume shown in the initial report.
    """
    facts = filter_market_facts(Tables.of(spark, data).rx_facts, settings).dropna(
        subset="rx_date"
    )
    week = week_ending("rx_date", settings.data_week)
    lag = F.greatest(weeks_between(week, F.col("loaded_at").cast("date")), F.lit(0))
    lag_totals = facts.groupBy(
        "product", week.alias("week_ending"), lag.alias("lag_weeks")
    ).agg(F.count("*").alias("fact_rows"), sum_fact_counts().alias("trx"))
    week_window = Window.partitionBy("product", "week_ending")
    running_total = F.sum("trx").over(week_window.orderBy("lag_weeks"))
    completeness = ratio(running_total, F.sum("trx").over(week_window))
    return cast_decimals_to_double(
        lag_totals.withColumns(
            {"known_trx": running_total, "completeness": completeness}
        )
    )


def weekly_volume_alerts(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    spreads: int = 5,
) -> DataFrame:
    """Flag outliers in each territory's weekly market volume relative to the preceding quarter.

    The baseline is the median and the spread is the median absolute deviation, so one bad delivery
    does not hide the next. Weeks without facts count as 0, which exposes missing deliveries.
    """
    tables = Tables.of(spark, data)
    lookback_weeks = settings.quarter_weeks
    period = Period.weeks_ending(
        settings.data_week, settings.year_weeks + lookback_weeks
    )
    weekly_totals = compute_weekly_totals(
        filter_market_facts(tables.rx_facts, settings, period), settings
    )
    aligned = assign_areas(
        weekly_totals, tables.prescribers, tables.zip_alignment, ["terr_number"]
    )
    totals = aligned.groupBy("terr_number", "week_ending").agg(total().alias("trx"))

    by_week = F.map_from_entries(F.collect_list(F.struct("week_ending", "trx")))
    territories = totals.groupBy("terr_number").agg(
        by_week.alias("by_week"), F.max("week_ending").alias("last_week")
    )
    series = F.transform(
        period.week_endings(), lambda week: F.coalesce(F.col("by_week")[week], F.lit(0))
    )
    rolling_stats = (
        territories.where(settings.year.covers("last_week"))
        .select("terr_number", series.alias("series"))
        .select(
            "*", F.posexplode(settings.year.week_endings()).alias("at", "week_ending")
        )
        .withColumn("trx", F.get("series", F.col("at") + lookback_weeks))
        .withColumn("before", F.slice("series", F.col("at") + 1, lookback_weeks))
        .withColumn("baseline", _median(F.col("before"), lookback_weeks))
        .withColumn(
            "distances",
            F.transform("before", lambda trx: F.abs(trx - F.col("baseline"))),
        )
        .withColumn("spread", _median(F.col("distances"), lookback_weeks))
    )
    deviation = F.col("trx") - F.col("baseline")
    threshold = F.col("spread") * spreads
    alert = (
        F.when((threshold == 0) | (F.abs(deviation) <= threshold), "none")
        .when(deviation > 0, "high")
        .otherwise("low")
    )
    output_columns = (
        "terr_number",
        "week_ending",
        "trx",
        "baseline",
        "spread",
        alert.alias("alert"),
    )
    return cast_decimals_to_double(rolling_stats.select(*output_columns))


def _median(values: Column, size: int) -> Column:
    sorted_values = F.sort_array(values)
    upper = sorted_values[size // 2]
    return upper if size % 2 else (sorted_values[size // 2 - 1] + upper) / 2


def _build_periods(tables: Tables, settings: Settings) -> DataFrame:
    week_end = parse_compact_date("week_ending")
    weeks = tables.data_weeks.select(
        F.lit("week").alias("period_kind"),
        F.col("week_number").cast("int").alias("period_no"),
        week_end.cast("string").alias("label"),
        F.date_sub(week_end, 6).alias("first_day"),
        week_end.alias("last_day"),
    )
    month_start = F.to_date("report_month", "yyyyMM")
    as_of_date = F.lit(settings.data_week)
    labels = F.lit(list(settings.months)).cast("array<string>")
    months = tables.report_months.select(
        F.lit("month"),
        F.array_position(labels, F.col("report_month")).cast("int"),
        "report_month",
        month_start,
        F.least(F.last_day(month_start), as_of_date),
    )
    is_current = as_of_date.between(F.col("first_day"), F.col("last_day"))
    return weeks.union(months).withColumn("is_current", is_current)
