"""Detect opt-outs that are missing from the prescriber master and therefore from the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.text import normalize_registry_number
from fieldrx.operators.changes import deciding_records, get_valid_updates
from fieldrx.operators.geography import assign_areas
from fieldrx.operators.joins import skew_safe_join
from fieldrx.operators.privacy import is_restricted, is_visible
from fieldrx.operators.volumes import filter_market_facts
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sources.tables import TableSource, Tables


def missed_opt_outs(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find market writers who appear to have opted out but are unmasked in the reports.

    Reports use only the master's privacy flag. Returns one row for each other ``source`` that marks
    an unflagged prescriber as restricted: the ``change_feed`` as of the data week, the ``call_plan``,
    or a master record with the ``same_npi``. The area columns identify the affected sheets.
    """
    tables = Tables.of(spark, data)
    tables.require(
        "rx_facts", "prescribers", "prescriber_updates", "call_plan", "zip_alignment"
    )
    unflagged = tables.prescribers.where(is_visible())
    updates = get_valid_updates(tables.prescriber_updates)
    effective_updates = deciding_records(
        updates.where(F.col("effective_date") <= settings.data_week)
    )
    restricted_npis = tables.prescribers.where(is_restricted()).select(
        normalize_registry_number("npi").alias("npi")
    )

    def tag_source(source: str, df: DataFrame) -> DataFrame:
        return df.select("rel_id", F.lit(source).alias("source"))

    opt_outs = (
        tag_source(
            "change_feed",
            effective_updates.where(is_restricted() & ~F.col("is_deleted")),
        )
        .union(tag_source("call_plan", tables.call_plan.where(is_restricted())))
        .union(
            tag_source(
                "same_npi",
                skew_safe_join(
                    unflagged, restricted_npis.distinct(), ["npi"], "left_semi"
                ),
            )
        )
    )
    writers = (
        filter_market_facts(tables.rx_facts, settings, settings.year)
        .select("rel_id")
        .distinct()
    )
    return assign_areas(
        opt_outs.join(writers, "rel_id"), unflagged, tables.zip_alignment
    )
