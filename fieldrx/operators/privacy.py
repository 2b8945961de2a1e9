"""Filtering and masking rules for prescribers who have opted out of data sharing."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.settings import Settings

PRIVACY_FLAG = "pdrp_indicator"
RESTRICTED = "Y"


def is_visible() -> Column:
    return F.col(PRIVACY_FLAG).isNull()


def is_restricted(flag_col: str = PRIVACY_FLAG) -> Column:
    return F.col(flag_col).eqNullSafe(RESTRICTED)


def is_prominent(settings: Settings) -> Column:
    """Return whether a prescriber qualifies to be listed by name despite a restriction."""
    if settings.list_all_restricted:
        return F.lit(True)
    yearly_threshold = settings.restricted_weekly_scripts * settings.year_weeks
    return (F.col("territory_rank") <= settings.top_rank) | (
        F.col("focus_trx") > yearly_threshold
    )


def apply_opt_outs(prescribers: DataFrame, opt_outs: DataFrame) -> DataFrame:
    """Flag the prescribers in ``opt_outs`` as restricted, preserving existing restrictions."""
    opt_out_flags = opt_outs.select("rel_id", F.lit(RESTRICTED).alias("_opt_out"))
    flagged = prescribers.join(opt_out_flags, "rel_id", "left")
    return flagged.withColumn(PRIVACY_FLAG, F.coalesce("_opt_out", PRIVACY_FLAG)).drop(
        "_opt_out"
    )


def with_privacy_section(df: DataFrame) -> DataFrame:
    """Add ``section``: 0 for visible rows and 1 for restricted rows, which sort after them.

    Rows with any other flag value are dropped.
    """
    valid_rows = df.where(is_visible() | is_restricted())
    return valid_rows.withColumn("section", is_restricted().cast("int"))


def drop_ineligible_restricted(detail: DataFrame, settings: Settings) -> DataFrame:
    """Drop restricted prescribers who do not satisfy ``is_prominent``."""
    return detail.where(~is_restricted() | is_prominent(settings))


def mask_restricted(
    df: DataFrame, columns: Iterable[str], restricted: Column | None = None
) -> DataFrame:
    """Set ``columns`` to null on restricted rows.

    Sort after masking, or the row order will leak the masked values.
    """
    is_unrestricted = ~(is_restricted() if restricted is None else restricted)
    return df.withColumns(
        {name: F.when(is_unrestricted, F.col(name)) for name in columns}
    )
