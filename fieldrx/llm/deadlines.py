"""Earliest-deadline-first scheduling of unit-time jobs, using window functions instead of a loop.

Each job starts in its release slot. A range of n slots keeps its n most urgent jobs and moves the
overflow to the first slot after the range. Applying this to the right children of a binary tree
over the slots bottom-up, and then to the left children top-down, produces exactly the same
schedule as filling the slots sequentially (Dekel and Sahni, 1984).

Tree levels are processed in tiers, with one shuffle per tier and direction. Only jobs due after
their slot range advance to the next tier. The rest are aggregated into one ``load`` row per range.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldrx.storage import checkpoint

TIER_LEVELS = 10

_LEFT, _RIGHT = 0, 1


def earliest_deadline_first(
    jobs: DataFrame, horizon: int, levels_per_tier: int = TIER_LEVELS
) -> DataFrame:
    """Assign each job a ``slot`` at or after its ``release`` and before its ``deadline``.

    Ties are broken by ``job``, which must be unique. Deadlines must be feasible and must not exceed
    ``horizon``. If at most k jobs are open at any time, each window partition has at most about
    k * 2 ** ``levels_per_tier`` rows, regardless of the schedule length.
    """
    initial_schedule = jobs.withColumns(
        {"slot": F.col("release"), "load": F.lit(1).cast("long")}
    )
    return _settle(
        initial_schedule, range((horizon - 1).bit_length()), levels_per_tier
    ).drop("load")


def _settle(jobs: DataFrame, levels: range, levels_per_tier: int) -> DataFrame:
    tier = levels[:levels_per_tier]
    upper_levels = levels[levels_per_tier:]
    jobs = _move_overflow_jobs(jobs, tier, tier.stop, _RIGHT)
    if upper_levels:
        jobs = checkpoint(jobs)
        range_start = F.shiftleft(F.shiftright("slot", tier.stop), tier.stop)
        due_in_range = F.col("deadline") - range_start <= 2**tier.stop
        loads = (
            jobs.where(due_in_range)
            .groupBy(range_start.alias("slot"))
            .agg(F.sum("load").alias("load"))
        )
        next_tier_jobs = jobs.where(~due_in_range).unionByName(
            loads.withColumn("deadline", F.col("slot")), allowMissingColumns=True
        )
        rescheduled = _settle(next_tier_jobs, upper_levels, levels_per_tier).where(
            F.col("job").isNotNull()
        )
        jobs = jobs.where(due_in_range).unionByName(rescheduled)
    return _move_overflow_jobs(jobs, reversed(tier), tier.stop, _LEFT)


def _move_overflow_jobs(
    jobs: DataFrame, levels: Iterable[int], top_level: int, side: int
) -> DataFrame:
    """At each level, move overflow jobs from nodes on the given ``side`` to the next node."""
    jobs = jobs.withColumn("stretch", F.shiftright("slot", top_level)).repartition(
        "stretch"
    )
    for level in levels:
        node = F.shiftright("slot", level)
        window = Window.partitionBy("stretch", node).orderBy("deadline", "job")
        running_load = F.sum("load").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        overflow_slot = F.when(
            (node % 2 == side) & (running_load > 2**level), F.shiftleft(node + 1, level)
        )
        jobs = jobs.withColumn("slot", F.coalesce(overflow_slot, "slot"))
    return jobs.drop("stretch")
