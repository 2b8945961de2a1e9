"""Resolve the email recipients of each area's report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.text import null_if_empty, normalize_numeric_code
from fieldrx.operators.ranking import first_per_key
from fieldrx.settings import MailSettings

# Area level -> (level label, area code column) in the database roster.
ROSTER_LEVELS = {
    "territory": ("Terr", "level1_code"),
    "district": ("Dist", "level2_code"),
    "region": ("REGN", "level3_code"),
}
MIN_ADDRESS_LENGTH = 4


def join_database_recipients(areas: DataFrame, area_roster: DataFrame) -> DataFrame:
    """Add ``email`` from the database roster, using the minimum address since it is unordered."""
    area_key = F.coalesce(
        *(
            F.when(
                F.col("sales_area_level") == label,
                F.struct(
                    F.lit(level).alias("area_level"), F.col(code_col).alias("area_code")
                ),
            )
            for level, (label, code_col) in ROSTER_LEVELS.items()
        )
    )
    owners = area_roster.groupBy(area_key.alias("area")).agg(
        F.min(null_if_empty("email_address")).alias("email")
    )
    return areas.join(
        owners.select("area.*", "email"), ["area_level", "area_code"], "left"
    )


def is_valid_recipient() -> Column:
    """Check that a workbook ``email`` is text and longer than a placeholder such as ``n/a``."""
    return F.col("email_is_text") & (F.length("email") >= MIN_ADDRESS_LENGTH)


def join_workbook_recipients(areas: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``source_row`` and ``email`` from the first workbook row matching the area code.

    If that row has no valid address, ``email`` is null. Later rows are not used as a fallback.
    """
    owners = roster.select(
        null_if_empty("geo_id").alias("area_code"),
        "source_row",
        F.when(is_valid_recipient(), F.col("email")).alias("email"),
    )
    return areas.join(
        first_per_key(owners, ["area_code"], ["source_row"]), "area_code", "left"
    )


def resolve_recipients(
    areas: DataFrame,
    file_roster: DataFrame,
    area_roster: DataFrame,
    mail_settings: MailSettings,
) -> DataFrame:
    """Add each area's ``email`` and ``source``, trying the workbook, the database, then a default.

    The workbook lists territories only, and only regions have a default.
    """
    level = F.col("area_level")
    file_recipients = file_roster.select(
        normalize_numeric_code("geo_id").alias("number"),
        "source_row",
        F.when(F.col("email_is_text"), null_if_empty("email")).alias("file_email"),
    )
    joined = (
        join_database_recipients(areas, area_roster)
        .withColumn(
            "number", F.when(level == "territory", normalize_numeric_code("area_code"))
        )
        .join(
            first_per_key(file_recipients, ["number"], ["source_row"]), "number", "left"
        )
    )
    candidates = {
        "file": F.col("file_email"),
        "database": F.col("email"),
        "default": F.when(level == "region", address_list(mail_settings.region_to)),
    }
    sources = (
        F.when(email.isNotNull(), source) for source, email in candidates.items()
    )
    return joined.select(
        *areas.columns,
        F.coalesce(*candidates.values()).alias("email"),
        F.coalesce(*sources, F.lit("none")).alias("source"),
    )


def apply_fixed_recipients(
    areas: DataFrame, level: str, to: Sequence[str], cc: Sequence[str] = ()
) -> DataFrame:
    """Add ``to_address`` and ``cc``, using fixed lists at ``level`` and ``email`` elsewhere."""
    is_fixed_level = F.col("area_level") == level
    return areas.withColumns(
        {
            "to_address": F.coalesce(F.when(is_fixed_level, address_list(to)), "email"),
            "cc": F.when(is_fixed_level, ",".join(cc)).otherwise(""),
        }
    )


def redirect_recipients(areas: DataFrame, test_to: Sequence[str]) -> DataFrame:
    """Replace all recipients with ``test_to``, including for areas without an owner."""
    return areas.withColumns({"to_address": address_list(test_to), "cc": F.lit("")})


def address_list(addresses: Sequence[str]) -> Column:
    return F.lit(",".join(addresses) or None).cast("string")
