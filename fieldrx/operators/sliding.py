"""Sliding-window totals, maintained incrementally by adding and retracting facts.

A fact counts towards a total once it has been loaded and while its date is in the total's period.
The delta between two horizons therefore depends only on facts loaded in between, and on older
facts dated in the few days that entered or left the period.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.periods import Period, is_on_or_before, week_ending
from fieldrx.operators.volumes import filter_by_periods
from fieldrx.sources.buckets import repartition_by_bucket

# Categories of change in a total between two horizons.
MOVEMENTS = ("entered", "late", "reversed", "expired")


class TotalSpec(NamedTuple):
    """Defines the sum of an integer ``value`` over the facts dated in ``period``."""

    value: Column
    period: Period


@dataclass(frozen=True)
class Horizon:
    """A load cutoff date, with the scalar ``totals`` and ``by_week`` totals to compute as of it.

    Weekly totals are maps from week-ending date to sum, omitting weeks that sum to 0. Their
    periods must advance by whole weeks.
    """

    loaded_through: date
    totals: Mapping[str, TotalSpec]
    by_week: Mapping[str, TotalSpec] = field(default_factory=dict)

    @property
    def sums(self) -> dict[str, TotalSpec]:
        return {**self.totals, **self.by_week}


def initialize_totals(facts: DataFrame, horizon: Horizon) -> DataFrame:
    """Compute each prescriber's totals at ``horizon`` from the full fact history."""
    loaded = facts.where(is_on_or_before("loaded_at", horizon.loaded_through))
    return _compute_deltas(
        filter_by_periods(loaded, _spanning_period(horizon)),
        horizon,
        {},
        horizon.loaded_through,
    )


def roll_totals_forward(
    totals: DataFrame,
    facts: DataFrame,
    new_facts: DataFrame | None,
    before: Horizon,
    after: Horizon,
    num_buckets: int = 0,
) -> DataFrame:
    """Incrementally update ``totals`` to a later horizon, dropping rows whose totals are all 0.

    If given, ``new_facts`` must contain all facts loaded between the horizons and may contain
    others. Only the days that enter or leave a period are then read from ``facts``. Totals already
    stored in ``num_buckets`` buckets are not shuffled.
    """
    reusable = _get_reusable_periods(before, after)
    delta_facts = get_delta_facts(facts, new_facts, before, after)
    deltas = repartition_by_bucket(
        _compute_deltas(delta_facts, after, reusable, before.loaded_through),
        num_buckets,
    )
    previous_totals = totals.select(
        "rel_id", *(F.col(name).alias(f"_{name}") for name in reusable)
    )

    def add_null_safe(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    def update_total(name: str) -> Column:
        return add_null_safe(
            F.col(name), F.col(f"_{name}") if name in reusable else F.lit(0)
        )

    def update_weekly_totals(name: str) -> Column:
        empty_map = F.create_map().cast("map<date, bigint>")
        start = after.by_week[name].period.first
        previous = F.coalesce(f"_{name}", empty_map) if name in reusable else empty_map
        merged = F.map_zip_with(
            previous, F.coalesce(name, empty_map), lambda _, a, b: add_null_safe(a, b)
        )
        return F.map_filter(merged, lambda week, value: (week >= start) & (value != 0))

    updated = previous_totals.join(deltas, "rel_id", "full").select(
        "rel_id",
        *(update_total(name).alias(name) for name in after.totals),
        *(update_weekly_totals(name).alias(name) for name in after.by_week),
    )
    amounts = [*map(F.col, after.totals), *map(F.size, after.by_week)]
    return updated.where(reduce(Column.__or__, (amount != 0 for amount in amounts)))


def get_delta_facts(
    facts: DataFrame, new_facts: DataFrame | None, before: Horizon, after: Horizon
) -> DataFrame:
    """Return the facts that can change the totals between two horizons."""
    reusable, delta_periods = _get_reusable_periods(before, after), set()
    for name, (_, period) in after.sums.items():
        delta_periods |= (
            {*period.without(reusable[name])} if name in reusable else {period}
        )
        # Expired weeks are dropped from maps by key, so only scalar totals reread expired facts.
        if name in reusable and name in after.totals:
            delta_periods |= {*reusable[name].without(period)}

    was_loaded = is_on_or_before("loaded_at", before.loaded_through)
    is_new = ~was_loaded & is_on_or_before("loaded_at", after.loaded_through)
    delta_periods = sorted(delta_periods, key=lambda p: p.first)
    if new_facts is None:
        in_delta = reduce(
            Column.__or__, (p.covers("rx_date") for p in delta_periods), F.lit(False)
        )
        return filter_by_periods(facts, _spanning_period(after), *delta_periods).where(
            is_new | (was_loaded & in_delta)
        )
    newly_loaded = filter_by_periods(new_facts.where(is_new), _spanning_period(after))
    return filter_by_periods(facts.where(was_loaded), *delta_periods).unionByName(
        newly_loaded, allowMissingColumns=True
    )


def compute_movements(
    facts: DataFrame,
    new_facts: DataFrame | None,
    before: Horizon,
    after: Horizon,
    name: str,
) -> DataFrame:
    """Break down each prescriber's change in the total ``name`` into ``MOVEMENTS``.

    A fact is ``entered`` if its date moved into the period, and ``expired`` if it was previously
    counted and its date moved out. A newly loaded fact dated in both periods is ``late``, or
    ``reversed`` if it is negative. See ``roll_totals_forward`` for ``new_facts``.
    """
    (value, period), (_, previous_period) = after.totals[name], before.totals[name]
    in_current = period.covers("rx_date")
    in_previous = previous_period.covers("rx_date")
    was_loaded = is_on_or_before("loaded_at", before.loaded_through)
    is_restatement = in_current & in_previous & ~was_loaded
    amounts = (
        F.when(in_current & ~in_previous, value),
        F.when(is_restatement & (value > 0), value),
        F.when(is_restatement & (value < 0), value),
        F.when(in_previous & was_loaded & ~in_current, -value),
    )
    horizons = (
        Horizon(h.loaded_through, {name: h.totals[name]}) for h in (before, after)
    )
    delta_facts = get_delta_facts(facts, new_facts, *horizons).dropna(subset="rel_id")
    return delta_facts.groupBy("rel_id").agg(
        *map(Column.alias, map(F.sum, amounts), MOVEMENTS)
    )


def find_total_drift(
    totals: DataFrame, facts: DataFrame, horizon: Horizon
) -> DataFrame:
    """Return each prescriber ``total`` whose ``stored`` and ``recomputed`` values differ.

    Weekly totals produce one row per mismatched ``week_ending``.
    """

    def build_comparison(name: str, week: Column, *amounts: Column | str) -> Column:
        stored, recomputed = (F.coalesce(amount, F.lit(0)) for amount in amounts)
        labels = F.lit(name).alias("total"), week.alias("week_ending")
        return F.struct(*labels, stored.alias("stored"), recomputed.alias("recomputed"))

    def compare_weeks(name: str) -> Column:
        empty_map = F.create_map().cast("map<date, bigint>")
        maps = (F.coalesce(f"{side}.{name}", empty_map) for side in ("old", "new"))
        return F.map_values(
            F.map_zip_with(*maps, lambda week, a, b: build_comparison(name, week, a, b))
        )

    null_date = F.lit(None).cast("date")
    scalars = (
        build_comparison(name, null_date, f"old.{name}", f"new.{name}")
        for name in horizon.totals
    )
    comparisons = F.concat(F.array(*scalars), *map(compare_weeks, horizon.by_week))
    joined = totals.alias("old").join(
        initialize_totals(facts, horizon).alias("new"), "rel_id", "full"
    )
    return joined.select("rel_id", F.inline(comparisons)).where("stored <> recomputed")


def _get_reusable_periods(before: Horizon, after: Horizon) -> dict[str, Period]:
    """Return each total's previous period if it overlaps the new one. Other totals restart at 0."""
    return {
        name: period
        for name, (_, period) in before.sums.items()
        if name in after.sums and period.overlaps(after.sums[name].period)
    }


def _spanning_period(horizon: Horizon) -> Period:
    return Period.spanning(*(spec.period for spec in horizon.sums.values()))


def _compute_deltas(
    facts: DataFrame,
    horizon: Horizon,
    previous_periods: Mapping[str, Period],
    previous_cutoff: date,
) -> DataFrame:
    """Sum the facts' contribution to each total, minus what they contributed previously."""

    def sum_delta(name: str, spec: TotalSpec) -> Column:
        weight = spec.period.covers("rx_date").cast("int")
        if name in previous_periods:
            was_counted = is_on_or_before(
                "loaded_at", previous_cutoff
            ) & previous_periods[name].covers("rx_date")
            weight -= was_counted.cast("int")
        return F.sum(spec.value * weight).alias(name)

    def collect_weekly_map(name: str) -> Column:
        entry = F.when(F.col(name) != 0, F.struct(f"_{name}", name))
        return F.map_from_entries(F.collect_list(entry)).alias(name)

    week_keys = (
        F.when(value != 0, week_ending("rx_date", period.last)).alias(f"_{name}")
        for name, (value, period) in horizon.by_week.items()
    )
    by_week = facts.dropna(subset="rel_id").groupBy("rel_id", *week_keys)
    weekly = by_week.agg(
        *(sum_delta(name, spec) for name, spec in horizon.sums.items())
    )
    scalar_sums = (F.sum(name).alias(name) for name in horizon.totals)
    return weekly.groupBy("rel_id").agg(
        *scalar_sums, *map(collect_weekly_map, horizon.by_week)
    )
