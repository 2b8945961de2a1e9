"""Tests for treatment effect estimates and Qini curves, using trials with known effects."""

import random

import pytest
from pyspark.sql import functions as F

from fieldrx.plans.models.trial import (
    call_trial_effects,
    compute_qini_curves,
    uplift_qini,
)
from tests.support import collect_by_key, make_fact, values, write_tables


def make_enrolment(
    enrolment_id: int, rel_id, treated, trx, held_back: bool = False
) -> dict:
    row = {
        "enrolment_id": enrolment_id,
        "rel_id": rel_id,
        "extra_call": treated,
        "focus_trx": trx,
    }
    return row | {"held_back": held_back}


def test_effects_use_first_complete_enrolment_and_history_reduces_variance(
    spark, tmp_path
):
    enrolments = [
        *(
            make_enrolment(n, *row)
            for n, row in enumerate([("a", None, 9), ("b", True, None)])
        ),
        *(
            make_enrolment(n, *row)
            for n, row in enumerate([("a", True, 2), ("b", True, 12)], 2)
        ),
        *(
            make_enrolment(n, *row)
            for n, row in enumerate([("c", False, 0), ("d", False, 10)], 4)
        ),
        *(
            make_enrolment(n, rel_id, False, 99)
            for n, rel_id in enumerate(["a", None, "stranger"], 6)
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        call_trial=enrolments,
        prescribers=[
            {"rel_id": i, "specialty": "FM" if i == "a" else None} for i in "abcd"
        ],
        rx_facts=[make_fact(i, "2024-01-10", 40) for i in "bd"]
        + [make_fact("a", "2023-06-16", 7)],
    )
    effects = call_trial_effects(spark, data_dir).drop("breakdown")
    expected_stats = (2, 2, 2, 50**0.5, 2, 0)
    assert values(effects) == [
        pytest.approx(("*Unassigned", *expected_stats)),
        ("FM", 1, 0, None, None, None, None),
        pytest.approx(("all", *expected_stats)),
        ("unknown", 1, 2, None, None, None, None),
    ]


def test_ranking_responders_first_beats_random_baseline(spark, either_size):
    # Only the first 20 of 40 prescribers respond to treatment, each with 3 prescriptions.
    trial_df = spark.range(40).selectExpr(
        "id AS rel_id",
        "id % 2 = 0 AS extra_call",
        "if(id < 20 AND id % 2 = 0, 3, 0) AS outcome",
    )
    curves = compute_qini_curves(
        trial_df, right=-F.col("rel_id"), wrong=F.col("rel_id")
    )
    assert values(curves.where("tenths IN (5, 10)")) == [
        ("right", 5, 20, 60, 30, 0.375),
        ("right", 10, 40, 60, 0, 0.375),
        ("wrong", 5, 20, 0, -30, -0.375),
        ("wrong", 10, 40, 60, 0, -0.375),
    ]


def test_trial_model_learns_uplift_independent_of_volume(spark, tmp_path):
    rng = random.Random(0)
    prescribers = []
    facts = []
    enrolments = []
    for i in range(2_000):
        tier = rng.choice([1.0, 4.0])
        volume = rng.randrange(80)
        treated = rng.random() < 0.5
        outcome = volume // 4 + rng.randrange(3) + 2 * (treated and tier == 1)
        prescribers.append({"rel_id": str(i), "tier": tier})
        facts.append(make_fact(str(i), "2024-05-01", volume))
        enrolments.append(make_enrolment(i, str(i), treated, outcome, i % 5 < 2))
    data_dir = write_tables(
        tmp_path, prescribers=prescribers, rx_facts=facts, call_trial=enrolments
    )
    qini_scores = collect_by_key(
        uplift_qini(spark, data_dir).where("tenths = 10"), "ranking", "qini_coefficient"
    )
    assert qini_scores["trial_model"] == pytest.approx(0.25, abs=0.05)
    assert qini_scores["volume"] == pytest.approx(0, abs=0.05)


def test_uplift_qini_handles_dirty_and_missing_enrolments(spark, awkward_dir, tmp_path):
    assert uplift_qini(spark, awkward_dir).count() == 30
    assert uplift_qini(spark, write_tables(tmp_path)).isEmpty()
