"""The reporting calendar, which defines the current data week and the report months."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.periods import parse_compact_date
from fieldrx.settings import Settings
from fieldrx.sources.tables import InputError, Tables

CURRENT_WEEK_NUMBER = 52


def current_data_week(data_weeks: DataFrame) -> date:
    """Return the end date of the calendar's current week."""
    current_week_df = data_weeks.where(F.col("week_number") == CURRENT_WEEK_NUMBER)
    row = current_week_df.select(parse_compact_date("week_ending").alias("day")).first()
    if row is None or row.day is None:
        raise InputError(f"data_weeks has no valid week {CURRENT_WEEK_NUMBER}")
    return row.day


def month_labels(report_months: DataFrame) -> tuple[str, ...]:
    """Return the ``yyyyMM`` labels for a sheet's month columns, oldest first."""
    return tuple(sorted(row.report_month for row in report_months.collect()))


def with_calendar(settings: Settings, tables: Tables) -> Settings:
    """Return a copy of ``settings`` with the data week and months from the calendar tables."""
    return replace(
        settings,
        data_week=current_data_week(tables.data_weeks),
        report_months=month_labels(tables.report_months),
    )


def build_reporting_calendar(
    spark: SparkSession, settings: Settings
) -> dict[str, DataFrame]:
    """Build both calendar tables for a data week, for sites that don't maintain their own."""
    weeks_back = (CURRENT_WEEK_NUMBER - F.col("id")).cast("int")
    week_ending = F.date_sub(F.lit(settings.data_week), weeks_back * 7)
    weeks_df = spark.range(1, CURRENT_WEEK_NUMBER + 1, numPartitions=1).select(
        F.col("id").cast("double").alias("week_number"),
        F.date_format(week_ending, "yyyyMMdd").alias("week_ending"),
    )
    months_df = spark.range(1).select(
        F.explode(F.lit(list(settings.months))).alias("report_month")
    )
    return {"data_weeks": weeks_df, "report_months": months_df}
