"""Prescriber cohorts: new writers of the focus product and remaining writers of retired ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.functions.amounts import sum_fact_counts
from fieldrx.functions.periods import Period, weeks_between
from fieldrx.operators.geography import align_prescribers, explode_workbook_areas
from fieldrx.operators.joins import KeyFilter
from fieldrx.operators.privacy import is_restricted
from fieldrx.operators.volumes import (
    filter_facts,
    filter_focus_facts,
    compute_weekly_totals,
)
from fieldrx.settings import Settings

ADDRESS = ("address", "city", "state", "zip")
NEW_WRITER_COLUMNS = (
    "region",
    "district",
    "territory",
    "pdrp_indicator",
    "last_name",
    "first_name",
    *ADDRESS,
    "specialty",
    "in_call_plan",
    "npi",
    "data_week",
)
SUNSET_COLUMNS = ("rel_id", "last_name", "first_name", "pdrp_indicator", "retired_trx")


def has_whole_script(trx: Column | None = None) -> Column:
    """Check that a weekly total is at least one prescription, not just a projected fraction."""
    return (F.col("trx") if trx is None else trx) >= 1


def new_writers(rx: DataFrame, settings: Settings) -> DataFrame:
    """Return the ids with a focus prescription in the data week and no other look-back week.

    The data week's writers are found first and used to prefilter earlier facts during the scan,
    so the shuffle scales with the number of those writers rather than the size of the history.
    """

    def get_writer_ids(facts: DataFrame) -> DataFrame:
        return (
            compute_weekly_totals(facts, settings)
            .where(has_whole_script())
            .select("rel_id")
        )

    current_writers = KeyFilter(
        get_writer_ids(filter_focus_facts(rx, settings, settings.week)), ["rel_id"]
    )
    lookback = Period.weeks_ending(
        settings.weeks_earlier(1).data_week, settings.new_writer_weeks - 1
    )
    prior_writers = get_writer_ids(
        current_writers.thinning(filter_focus_facts(rx, settings, lookback))
    )
    return current_writers.rows.join(prior_writers, "rel_id", "left_anti")


def flag_new_weeks(weekly_totals: DataFrame, settings: Settings) -> DataFrame:
    """Add ``is_new``, true if a week has a prescription and the rest of its look-back has none.

    A prescriber has one row per week, so window partitions are bounded by the number of weeks.
    """
    prior_weeks = Window.partitionBy("rel_id").orderBy("week_ending")
    prior_weeks = prior_weeks.rowsBetween(Window.unboundedPreceding, -1)
    last_script_week = F.max(F.when(has_whole_script(), F.col("week_ending"))).over(
        prior_weeks
    )
    is_lapsed = (
        weeks_between(last_script_week, "week_ending") >= settings.new_writer_weeks
    )
    return weekly_totals.withColumn(
        "is_new", has_whole_script() & F.coalesce(is_lapsed, F.lit(True))
    )


def resolve_address(prescribers: DataFrame, call_plan: DataFrame) -> DataFrame:
    """Use the call-plan address for prescribers in the plan, and the vendor address otherwise.

    All address fields come from one source, nulls included, so two addresses are never mixed.
    """
    plan_addresses = call_plan.select("rel_id", F.struct(*ADDRESS).alias("_planned"))
    joined = prescribers.withColumnRenamed("address1", "address").join(
        plan_addresses, "rel_id", "left"
    )
    in_plan = F.col("_planned").isNotNull()
    address = {
        name: F.when(in_plan, F.col(f"_planned.{name}")).otherwise(F.col(name))
        for name in ADDRESS
    }
    return joined.withColumns({**address, "in_call_plan": in_plan}).drop("_planned")


def new_writers_by_area(
    new_ids: DataFrame,
    prescribers: DataFrame,
    call_plan: DataFrame,
    alignment: DataFrame,
    areas: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the new-writer sheet rows, assigning writers to areas by their resolved address."""
    if settings.strict_privacy:
        prescribers = prescribers.where(~is_restricted())
    id_filter = KeyFilter(new_ids, ["rel_id"])
    with_address = resolve_address(
        id_filter.matching(prescribers), id_filter.matching(call_plan)
    )
    aligned = align_prescribers(
        with_address, alignment, region=settings.unplaced_region
    )
    sheet_rows = explode_workbook_areas(
        aligned.withColumn("data_week", F.lit(settings.data_week)), areas
    )
    return sheet_rows.select("area_level", "rel_id", "area_name", *NEW_WRITER_COLUMNS)


def find_sunset_writers(rx: DataFrame, settings: Settings) -> DataFrame:
    """Return ``retired_trx`` for each id that prescribed a retired product in the data week."""
    facts = filter_facts(rx, settings.retired_products, settings.week)
    totals = facts.groupBy("rel_id").agg(sum_fact_counts().alias("retired_trx"))
    return totals.where(F.col("retired_trx") > 0)
