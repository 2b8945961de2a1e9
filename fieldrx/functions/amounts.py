"""Arithmetic on prescription counts.

Counts are fractional, and ties and thresholds determine which prescribers are listed. They are
therefore summed with exact arithmetic and cast to double only after the final aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from fieldrx.settings import Settings


def total(column: str = "trx", where: Column | None = None) -> Column:
    """Sum ``column`` over the rows matching ``where``, returning 0 instead of null."""
    value = column if where is None else F.when(where, F.col(column))
    return F.coalesce(F.sum(value), F.lit(0))


def sum_fact_counts(column: str = "trx", where: Column | None = None) -> Column:
    """Sum counts like ``total``, using faster integer arithmetic for high-volume raw facts."""
    scaled_count = (
        to_thousandths(column)
        if where is None
        else F.when(where, to_thousandths(column))
    )
    return F.coalesce(F.sum(scaled_count), F.lit(0)) * F.expr("0.001")


def to_thousandths(column: str) -> Column:
    """Scale a count to integer thousandths, treating null as 0.

    Integer sums are as exact as decimal sums, and faster.
    """
    return F.expr(f"coalesce(bigint(`{column}` * 1000), 0)")


def from_thousandths(column: str, as_decimal: bool) -> str:
    """Return SQL that converts a ``to_thousandths`` sum back to a decimal or the nearest double."""
    return f"`{column}` {'* 0.001' if as_decimal else '/ 1000'} AS `{column}`"


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    # Zero divided by a negative total gives -0.0; adding 0.0 normalizes it to 0.0.
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) + 0.0


def market_share() -> Column:
    """Return the focus product's share of market volume."""
    return ratio(F.col("focus_trx"), F.col("market_trx"))


def classify_trend(quarter_column: str, year_column: str, settings: Settings) -> Column:
    """Classify the trend by comparing weekly averages for the last quarter and rest of the year.

    The comparison cross-multiplies instead of dividing, so the band thresholds are exact.
    """
    quarter = F.col(quarter_column)
    year = F.col(year_column)
    current = quarter * (100 * (settings.year_weeks - settings.quarter_weeks))
    upper = (year - quarter) * (
        (100 + settings.trend_band_percent) * settings.quarter_weeks
    )
    lower = (year - quarter) * (
        (100 - settings.trend_band_percent) * settings.quarter_weeks
    )
    return (
        F.when(quarter == 0, "Gone")
        .when(current >= upper, "Growing")
        .when(current <= lower, "Declining")
        .otherwise("Flat")
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column of a final result to double."""
    return df.selectExpr(
        *(
            (
                f"double(`{field.name}`) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )
