"""Regression of quarterly focus volume on the previous quarter's calls and volume."""

from decimal import Decimal
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.periods import Period
from fieldrx.operators.calls import count_calls, join_call_counts
from fieldrx.operators.volumes import compute_conditional_totals, filter_focus_facts
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sources.tables import TableSource, Tables

MIN_OBSERVATIONS = 30


def call_response_model(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress last quarter's focus volume on the prior quarter's calls and volume, per specialty.

    The coefficients measure association, not causation. Spark aggregates each specialty to ten
    exact sums. The normal equations are solved with rational arithmetic because, given an outlier
    such as a very large clinic, doubles cannot distinguish a near-singular system from a singular
    one.
    """
    tables = Tables.of(spark, data)
    prior_quarter = settings.weeks_earlier(settings.quarter_weeks).quarter
    facts = filter_focus_facts(
        tables.rx_facts, settings, Period.spanning(prior_quarter, settings.quarter)
    )
    quarter_filters = {
        "prior": prior_quarter.covers("rx_date"),
        "later": settings.quarter.covers("rx_date"),
    }
    volumes = compute_conditional_totals(
        facts, quarter_filters, decimals=quarter_filters
    )
    prescriber_calls = join_call_counts(
        tables.prescribers, count_calls(tables.call_log, prior_quarter)
    )
    observations = (
        prescriber_calls.join(volumes, "rel_id", "left")
        .fillna(0)
        .fillna({"specialty": "unknown"})
    )

    terms = [
        f"CAST({term} AS DECIMAL(18, 3))" for term in ("1", "calls", "prior", "later")
    ]
    sums = (f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2))
    specialty_stats = observations.groupBy("specialty").agg(
        F.count("*").alias("observations"), F.expr(f"array({', '.join(sums)}) AS sums")
    )
    fit_schema = (
        "intercept DOUBLE, per_call DOUBLE, per_prior_trx DOUBLE, r_squared DOUBLE"
    )
    fitted = specialty_stats.withColumn(
        "fit", F.udf(_solve_least_squares, fit_schema, useArrow=True)("sums")
    )
    return fitted.select("specialty", "observations", "fit.*")


def _solve_least_squares(
    sums: list[Decimal],
) -> tuple[float, float, float, float] | None:
    """Fit ``y = intercept + per_call * c + per_prior * v`` by OLS from sums of cross-products."""
    n, c, v, y, cc, cv, cy, vv, vy, yy = map(Fraction, sums)
    cc = cc - c * c / n
    cv = cv - c * v / n
    cy = cy - c * y / n
    vv = vv - v * v / n
    vy = vy - v * y / n
    yy = yy - y * y / n
    determinant = cc * vv - cv * cv
    if n < MIN_OBSERVATIONS or not yy or not determinant:
        return None
    per_call = (cy * vv - vy * cv) / determinant
    per_prior = (vy * cc - cy * cv) / determinant
    intercept = (y - per_call * c - per_prior * v) / n
    r_squared = (per_call * cy + per_prior * vy) / yy
    return float(intercept), float(per_call), float(per_prior), float(r_squared)
