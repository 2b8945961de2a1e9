import random
import re
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fieldrx.llm import queries
from fieldrx.llm.deadlines import TIER_LEVELS, earliest_deadline_first
from fieldrx.llm.mixing import (
    SCHEDULE_COLUMNS,
    fixed_weights,
    mix_sources,
    mixture_shares,
    schedule_sources,
    tempered_weights,
)
from tests.llm.corpora import make_documents_df, edge_case_rows
from tests.support import collect_by_key, final_plan, values


def sources(spark, sizes):
    names = [name for name, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(names)), "source": names})
    )


def reference_schedule(windows):
    """Assign each job a slot by earliest deadline first, given its release time and deadline."""
    pending, slots, slot = dict(windows), {}, 0
    while pending:
        slot = max(slot, min(release for release, _ in pending.values()))
        _, job = min(
            (deadline, job)
            for job, (release, deadline) in pending.items()
            if release <= slot
        )
        slots[job], slot = slot, slot + 1
        del pending[job]
    return slots


@pytest.mark.parametrize("tier_levels, busy_slots", [(3, 512), (4, 400), (10, 500)])
def test_earliest_deadline_first_matches_sequential_reference(
    spark, tier_levels, busy_slots
):
    rng = random.Random(tier_levels)

    def sample_slack():
        return rng.randrange(rng.choice([1, 3, 20, 300]))

    # Building each window around a distinct slot guarantees a feasible schedule.
    assignments = enumerate(rng.sample(range(512), busy_slots))
    windows = {
        job: (max(slot - sample_slack(), 0), min(slot + 1 + sample_slack(), 512))
        for job, slot in assignments
    }
    table = pa.table(
        [list(windows), *zip(*windows.values())], ["job", "release", "deadline"]
    )
    schedule = earliest_deadline_first(spark.createDataFrame(table), 512, tier_levels)
    assert values(schedule, "job", "slot") == sorted(
        reference_schedule(windows).items()
    )


def test_each_source_stays_within_one_block_of_target_share(spark):
    # Sorting by deadline alone would put the "heavy" source four blocks ahead of its target share.
    weights = {"heavy": 50, "a": 13, "b": 11, "c": 10, "d": 9, None: 7}
    docs = sources(spark, dict.fromkeys(weights, 100) | {"heavy": 700, "unwanted": 5})
    schedule = schedule_sources(
        docs, fixed_weights(spark, weights), size=600, block_docs=3
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", final_plan(schedule)
    )
    rows = schedule.collect()
    assert sorted(row.doc_id for row in rows) == list(range(1_205))
    assert {(row.slot, row.selected) for row in rows if row.source == "unwanted"} == {
        (None, False)
    }

    rows = [row for row in rows if row.selected]
    assert len({row.position for row in rows}) == len(rows)
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert all(row.weight == row.share == weights[row.source] / 100 for row in rows)

    slots = sorted({(row.slot, row.source) for row in rows})
    block_counts = Counter()
    for elapsed, (slot, source) in enumerate(slots, 1):
        block_counts[source] += 1
        assert slot == elapsed - 1
        assert all(
            abs(block_counts[name] - Fraction(w * elapsed, 100)) < 1
            for name, w in weights.items()
        )
    assert block_counts["a"] == 26 and len(slots) == 200


def test_share_error_stays_bounded_with_small_sources_and_skewed_weights(spark):
    sizes = {"big": 3_000, "other": 700} | {f"tiny{n}": 1 + n % 3 for n in range(40)}
    weights = {name: size**1.01 for name, size in sizes.items()}
    shares = {name: weight / sum(weights.values()) for name, weight in weights.items()}
    docs = sources(spark, sizes)
    rows = schedule_sources(docs, fixed_weights(spark, weights), block_docs=1).collect()
    assert {row.source: row.weight for row in rows} == pytest.approx(shares, abs=1e-13)
    quotas = Counter(row.source for row in rows if row.selected)
    scale_factor = 3_000 / shares["big"]
    assert all(
        abs(quotas[name] - share * scale_factor) < 1 for name, share in shares.items()
    )

    windows = {}
    for name, quota in quotas.items():
        tied_sources = sorted(other for other in quotas if quotas[other] == quota)
        period = Fraction(quotas.total(), quota * len(tied_sources))
        for block in range(quota):
            job_index = block * len(tied_sources) + tied_sources.index(name)
            windows[name, block] = floor(job_index * period), ceil(
                (job_index + 1) * period
            )
    actual = {
        (r.source, r.block): (r.release, r.deadline, r.slot) for r in rows if r.selected
    }
    assert actual == {
        job: (*windows[job], slot) for job, slot in reference_schedule(windows).items()
    }

    mixture = sorted((row.slot, row.source) for row in rows if row.selected)
    block_counts = Counter()
    for elapsed, (_, source) in enumerate(mixture, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[n] - quota * elapsed / len(mixture)) < 1
            for n, quota in quotas.items()
        )
    assert len(rows) == sum(sizes.values()) and block_counts["big"] == sizes["big"]


def test_exhausting_small_source_does_not_truncate_mixture(spark):
    docs = sources(spark, {"a": 10_000, "b": 10_000, "small": 40})
    assert mix_sources(docs, tempered_weights(docs)).count() == 20_040


@pytest.mark.parametrize(
    "size, taken",
    [(0, [0, 0, 0]), (20, [12, 4, 4]), (250, [180, 60, 10]), (999, [300, 200, 10])],
)
def test_redistributes_weight_of_exhausted_source(spark, either_size, size, taken):
    docs = sources(spark, {"a": 300, "b": 200, "c": 10, "unwanted": 7})
    weights = fixed_weights(spark, {"a": 3, "b": 1, "c": 1, "absent": 9})
    expected = zip(
        ["a", "b", "c", "unwanted"], [0.6, 0.2, 0.2, 0], [300, 200, 10, 7], [*taken, 0]
    )
    assert values(mixture_shares(docs, weights, size)) == [
        (
            name,
            target_share,
            num_selected / (sum(taken) or 1),
            num_selected,
            num_available - num_selected,
        )
        for name, target_share, num_available, num_selected in expected
    ]


def test_many_single_document_sources_get_target_share_without_slot_skew(spark):
    docs = sources(spark, {"big": 30_000} | {f"site{i}": 1 for i in range(22_800)})
    weight = F.when(F.col("source") == "big", 17_200).otherwise(1).alias("weight")
    schedule = schedule_sources(docs, docs.select("source", weight).distinct()).where(
        "selected"
    )
    rows = values(schedule, "source", "release", "slot", "deadline")
    assert len(rows) == 40_000 and sum(row[0] == "big" for row in rows) == 0.43 * len(
        rows
    )
    assert all(release <= slot < deadline for _, release, slot, deadline in rows)
    bucket_counts = Counter(release >> TIER_LEVELS for _, release, _, _ in set(rows))
    assert max(bucket_counts.values()) <= 2**TIER_LEVELS + 2


def test_tempered_weights_flatten_size_distribution(spark):
    weights = tempered_weights(sources(spark, {"a": 81, "b": 16, None: 1}))
    assert collect_by_key(weights, "source", "weight") == {
        "a": 9 / 14,
        "b": 4 / 14,
        None: 1 / 14,
    }


def test_schedule_replaces_conflicting_columns_and_matches_source_shares(
    spark, corpus_dir
):
    docs = make_documents_df(spark, edge_case_rows(), clashing=True)
    schedule = schedule_sources(docs, tempered_weights(docs))
    assert schedule.columns == [
        *(c for c in docs.columns if c not in SCHEDULE_COLUMNS),
        *SCHEDULE_COLUMNS,
    ]
    assert values(schedule, "draw", "origin") == [("draw", "origin")] * len(
        edge_case_rows()
    )

    mixture = (
        queries.source_mixture(spark, corpus_dir)
        .where("selected")
        .groupBy("source", "share")
    )
    shares = queries.source_shares(spark, corpus_dir)
    assert values(mixture.count()) == values(
        shares, "source", "realised_share", "taken"
    )


def test_mixture_preserves_row_values_and_is_independent_of_partitioning(spark):
    docs = make_documents_df(spark, edge_case_rows(), clashing=True)
    weights = tempered_weights(docs)
    mixed = mix_sources(docs, weights, block_docs=1)
    rows = mixed.collect()
    assert mixed.dtypes == docs.dtypes
    assert len(rows) > 15 and Counter(rows) <= Counter(docs.collect())
    assert mix_sources(docs.repartition(5), weights, block_docs=1).collect() == rows
