"""Disclosure risk analysis: what can be inferred about masked volumes from the published sheets.

Ranks include masked prescribers, so a gap in the visible ranks means that a masked volume lies
between the two adjacent visible volumes. A masked prescriber must fall in such a gap in their
region, their district and their territory simultaneously.

Each area has a sorted set of visible volumes. A territory's is a subset of its district's, which is
a subset of its region's. Each volume tracks the nearest feasible value ``above`` and ``below`` it,
and each hierarchy level tightens both. This avoids joining the intervals of different levels.

A masked row also shows its share, the ratio of two integer counts of thousandths. It is precise
enough to recover the reduced fraction, so the masked volume is a multiple of the numerator.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldrx.functions.fractions import is_unique_fraction, lowest_terms
from fieldrx.operators.joins import skew_safe_join
from fieldrx.operators.privacy import PRIVACY_FLAG, is_restricted, is_visible
from fieldrx.operators.ranking import with_running_extremes
from fieldrx.operators.writers import HIERARCHY_RANKS
from fieldrx.settings import LEVELS, Settings
from fieldrx.storage import checkpoint, checkpoint_counted


def get_listed_prescribers(sheet_rows: DataFrame, *indicators: str) -> DataFrame:
    """Return each prescriber's published metrics.

    ``is_active`` is true if the prescriber appears on a sheet that requires a positive volume.
    """
    metrics = (*HIERARCHY_RANKS, "focus_trx", *indicators)
    by_prescriber = sheet_rows.groupBy("rel_id", *LEVELS, PRIVACY_FLAG, *metrics)
    return by_prescriber.agg(
        F.bool_or(F.col("area_level") != "territory").alias("is_active")
    )


def infer_masked_volume_bounds(
    listed: DataFrame, settings: Settings, top_level: str = LEVELS[0]
) -> DataFrame:
    """Infer volume bounds for each masked prescriber in the materialized ``listed`` DataFrame.

    ``lower_trx`` is exclusive and ``upper_trx`` is inclusive; null means unbounded. Ranks at
    levels above ``top_level`` are treated as unknown. Gapless ranks disclose nothing, so in that
    case the bounds come from the listing criteria alone.
    """
    masked = listed.where(is_restricted())
    visible = listed.where(is_visible())
    lower_bounds = checkpoint(_infer_listing_lower_bounds(masked, visible, settings))
    if settings.gapless_ranks:
        lower = F.nullif(F.col("floor"), F.lit(-inf)).alias("lower_trx")
        upper = F.lit(None).cast("double").alias("upper_trx")
        return _with_bounds(
            masked, lower_bounds.select(*LEVELS, "is_active", lower, upper)
        )

    sentinels = lower_bounds.select(
        *LEVELS, F.explode(F.array("floor", F.lit(inf))).alias("focus_trx")
    )
    entries = visible.withColumn("members", F.lit(1)).unionByName(
        sentinels, allowMissingColumns=True
    )
    volumes, row_count = checkpoint_counted(_build_volume_levels(entries, LEVELS))

    intervals = None
    for rank_column, area_columns in list(HIERARCHY_RANKS.items())[
        LEVELS.index(top_level) :
    ]:
        area_volumes = _build_volume_levels(volumes, area_columns)
        if intervals is None:
            area_volumes = area_volumes.withColumns(
                dict.fromkeys(["above", "below"], F.col("focus_trx"))
            )
        else:
            area_volumes = area_volumes.join(
                intervals, [*area_columns[:-1], "focus_trx"]
            )
        intervals = _narrow_intervals_by_rank(
            area_volumes, area_columns, rank_column, row_count
        )

    def get_bound(side: str, volume: Column | float) -> Column:
        return F.max(
            F.when((F.col("focus_trx") == volume) & (F.abs(side) < inf), F.col(side))
        )

    grouped = skew_safe_join(intervals, lower_bounds, LEVELS, "inner").groupBy(
        *LEVELS, "is_active"
    )
    bounds = grouped.agg(
        get_bound("above", F.col("floor")).alias("lower_trx"),
        get_bound("below", inf).alias("upper_trx"),
    )
    return _with_bounds(masked, bounds)


def narrow_bounds_by_share(bounds: DataFrame) -> DataFrame:
    """Narrow ``infer_masked_volume_bounds`` output to volumes consistent with an added ``share``.

    The ``candidates`` range from ``least_trx`` to ``greatest_trx`` in steps of ``step_trx``. A
    share of 0 implies a volume of 0. If the share is null, or the bounds are too wide to identify a
    unique fraction, every thousandth is a candidate. Counting candidates requires both bounds.
    """
    lower, upper = (F.rint(F.col(side) * 1000) for side in ("lower_trx", "upper_trx"))
    fraction = F.col("terms")
    step = F.col("step")
    is_zero_share = F.col("share") == 0
    is_unique = is_unique_fraction(fraction, F.abs(lower)) & is_unique_fraction(
        fraction, F.abs(upper)
    )
    with_step = bounds.withColumn("terms", lowest_terms(F.col("share"))).withColumn(
        "step", F.when(is_unique & ~is_zero_share, fraction.numerator).otherwise(1.0)
    )
    min_multiple = F.when(is_zero_share, 0).otherwise(F.floor(lower / step) + 1)
    max_multiple = F.when(is_zero_share, 0).otherwise(F.floor(upper / step))
    return with_step.select(
        "rel_id",
        *LEVELS,
        "share",
        (step / 1000).alias("step_trx"),
        (max_multiple - min_multiple + 1).alias("candidates"),
        (min_multiple * step / 1000).alias("least_trx"),
        (max_multiple * step / 1000).alias("greatest_trx"),
    )


def _with_bounds(masked: DataFrame, bounds: DataFrame) -> DataFrame:
    joined = skew_safe_join(masked, bounds, [*LEVELS, "is_active"])
    return joined.select("rel_id", *LEVELS, "lower_trx", "upper_trx")


def _infer_listing_lower_bounds(
    masked: DataFrame, visible: DataFrame, settings: Settings
) -> DataFrame:
    """Return the volume that each territory's masked prescribers must exceed to be listed."""
    outside_top = visible.where(F.col("territory_rank") > settings.top_rank)
    runners_up = outside_top.groupBy(*LEVELS).agg(F.max("focus_trx").alias("runner_up"))
    yearly_scripts = settings.restricted_weekly_scripts * settings.year_weeks
    volume_threshold = F.lit(
        -inf if settings.list_all_restricted else float(yearly_scripts)
    )
    listing_threshold = F.least(F.coalesce("runner_up", F.lit(-inf)), volume_threshold)
    lower_bound = F.greatest(listing_threshold, F.when(F.col("is_active"), 0.0)).alias(
        "floor"
    )
    groups = masked.select(*LEVELS, "is_active").distinct()
    return groups.join(runners_up, list(LEVELS), "left").select(
        *groups.columns, lower_bound
    )


def _build_volume_levels(entries: DataFrame, area_columns: Sequence[str]) -> DataFrame:
    """Return one row per area and volume, with null members and ranks if none is visible."""
    ranks = (F.min(rank).alias(rank) for rank in HIERARCHY_RANKS)
    return entries.groupBy(*area_columns, "focus_trx").agg(
        F.sum("members").alias("members"), *ranks
    )


def _narrow_intervals_by_rank(
    df: DataFrame, keys: Sequence[str], rank_column: str, row_count: int
) -> DataFrame:
    """Exclude the intervals between adjacent volumes where this level's ranks have no gap."""
    with_neighbours = with_running_extremes(
        df,
        keys,
        "focus_trx",
        lesser={"rank_under": (F.min, F.col(rank_column))},
        greater={
            "next_place": (F.max, F.col(rank_column) + F.col("members")),
            "ceiling": (F.min, F.col("below")),
        },
        rows=row_count,
    )
    skips_rank = F.coalesce(rank_column, "rank_under") > F.coalesce(
        "next_place", F.lit(1)
    )
    is_gap = F.coalesce(skips_rank, F.lit(True)) & (F.col("above") < F.col("ceiling"))
    low = F.when(is_gap, F.col("above"))
    high = F.when(is_gap, F.col("ceiling"))
    gaps = with_running_extremes(
        with_neighbours.select(
            *keys, "focus_trx", low.alias("low"), high.alias("high")
        ),
        keys,
        "focus_trx",
        lesser={"below": (F.max, F.col("high"))},
        greater={"above": (F.min, F.col("low"))},
        rows=row_count,
    )
    return gaps.select(
        *keys,
        "focus_trx",
        F.least("low", "above", F.lit(inf)).alias("above"),
        F.greatest("below", F.lit(-inf)).alias("below"),
    )
