"""Forecast weekly focus volume per territory over a one-quarter horizon."""

import logging
from itertools import accumulate
from statistics import correlation, fmean, linear_regression

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import cast_decimals_to_double, total
from fieldrx.functions.periods import is_on_or_before
from fieldrx.operators.geography import assign_areas
from fieldrx.operators.volumes import filter_focus_facts, compute_weekly_totals
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint_measured, resolve_output_folder

logger = logging.getLogger(__name__)

# Trend damping factor: the fraction of one week's growth that carries over to the next.
DAMPING = 0.7


def territory_volume_forecast(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the last quarter from the previous one and save its error against a mean baseline's.

    Territory-level weekly volume is too noisy to estimate a trend. The forecast therefore uses the
    territory's weekly mean as the level and applies the national trend, damped over the horizon.
    """
    tables = Tables.of(spark, data)
    num_weeks = settings.quarter_weeks
    train_settings = settings.weeks_earlier(num_weeks)
    facts = filter_focus_facts(tables.rx_facts, settings).where(
        is_on_or_before("rx_date", settings.data_week)
    )
    aligned = assign_areas(
        compute_weekly_totals(facts, settings),
        tables.prescribers,
        tables.zip_alignment,
        ["terr_number"],
    )
    train_weeks = [
        train_settings.weeks_earlier(lag).data_week
        for lag in reversed(range(num_weeks))
    ]
    weekly_totals, national_totals = checkpoint_measured(
        aligned.groupBy("terr_number", "week_ending").agg(total().alias("trx")),
        **{
            str(week): total("trx", F.col("week_ending") == week)
            for week in train_weeks
        },
    )
    factors = forecast_growth_factors(
        [float(national_totals[str(week)]) for week in train_weeks], num_weeks
    )

    weekly_mean = (
        total("trx", train_settings.quarter.covers("week_ending")).cast("double")
        / num_weeks
    )
    history = weekly_totals.where(
        is_on_or_before("week_ending", train_settings.data_week)
    )
    levels = history.groupBy("terr_number").agg(weekly_mean.alias("mean"))
    forecast_weeks = F.posexplode(settings.quarter.week_endings()).alias(
        "at", "week_ending"
    )
    horizon = levels.select("*", forecast_weeks)
    forecasts = cast_decimals_to_double(
        horizon.join(weekly_totals, ["terr_number", "week_ending"], "left").fillna(0)
    )
    forecasts = forecasts.withColumnRenamed("trx", "actual_trx").withColumn(
        "forecast_trx", F.greatest("mean", F.lit(0.0)) * F.get(F.lit(factors), "at")
    )
    errors = forecasts.selectExpr(
        "sum(actual_trx) AS actual_trx",
        "sum(abs(forecast_trx - actual_trx)) AS forecast_error",
        "sum(abs(mean - actual_trx)) AS flat_mean_error",
    )
    metrics = write_table(
        errors, f"{resolve_output_folder(spark, output_dir)}/forecast_quality"
    )
    logger.info("The forecast on the held-back quarter: %s", metrics.first())
    return forecasts.select("terr_number", "week_ending", "actual_trx", "forecast_trx")


def forecast_growth_factors(history: list[float], horizon: int) -> list[float]:
    """Return a damped-trend forecast for each week, as a multiple of the mean of ``history``.

    The slope is shrunk towards zero according to its uncertainty, so a flat but noisy series is
    forecast at its mean.
    """
    if len(history) < 3 or fmean(history) <= 0 or len(set(history)) == 1:
        return [1.0] * horizon
    weeks = range(len(history))
    scaled_r_squared = correlation(weeks, history) ** 2 * (len(history) - 2)
    shrinkage_factor = scaled_r_squared / (
        scaled_r_squared + 1 - correlation(weeks, history) ** 2
    )
    slope = shrinkage_factor * linear_regression(weeks, history).slope / fmean(history)
    damped_steps = accumulate(DAMPING**step for step in range(1, horizon + 1))
    return [max(0.0, 1 + slope * (fmean(weeks) + steps)) for steps in damped_steps]
