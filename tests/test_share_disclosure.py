"""Check volumes inferred from a masked row's share against exact fractions and brute force."""

import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldrx import Settings
from fieldrx.functions.fractions import lowest_terms
from fieldrx.operators.disclosure import narrow_bounds_by_share
from fieldrx.plans.audits.masking import share_disclosure
from fieldrx.plans.publishing.run import RunOptions
from fieldrx.plans.publishing.writer_run import weekly_writer_run
from fieldrx.plans.writers.detail import ranked_detail
from fieldrx.settings import LEVELS
from tests.awkward_data import calendar_tables
from tests.support import collect_by_key, make_fact, values, write_tables
from tests.workbook_files import read_workbook

RESULT_COLUMNS = ("candidates", "least_trx", "greatest_trx")


def feasible_volumes(spark, cases: list[tuple]) -> list[tuple]:
    """Return the candidate count and min/max volume for each (share, lower bound, upper bound)."""
    schema = "rel_id long, share double, lower_trx double, upper_trx double"
    bounds = spark.createDataFrame(
        [(idx, *case) for idx, case in enumerate(cases)], schema
    )
    result = narrow_bounds_by_share(
        bounds.withColumns(dict.fromkeys(LEVELS, F.lit("A")))
    )
    return [row[1:] for row in values(result, "rel_id", *RESULT_COLUMNS)]


def test_lowest_terms_recovers_exact_ratio_of_thousandths(spark):
    rng = random.Random(1)
    pairs = [(0, 7), (5, 5), (-3, 9), (1, 10**9), (10**9, 1), (9_227_465, 14_930_352)]
    for _ in range(3_000):
        pairs.append(tuple(rng.randint(1, 10 ** rng.randint(1, 7)) for _ in range(2)))
    shares = [(idx, (a / 1000) / (b / 1000)) for idx, (a, b) in enumerate(pairs)] + [
        (-1, None)
    ]
    df = spark.createDataFrame(shares, "at long, share double")
    actual = collect_by_key(
        df.withColumn("terms", lowest_terms(F.col("share"))), "at", "terms"
    )
    expected = {
        idx: abs(Fraction(*pair)).as_integer_ratio() for idx, pair in enumerate(pairs)
    }
    assert actual == {**expected, -1: (None, None)}


def test_candidates_match_brute_force_search(spark):
    rng, cases, expected = random.Random(2), [], []
    for _ in range(300):
        unit = rng.choice([1, 10, 1000])
        focus, market = (unit * rng.randint(1, 90_000 // unit) for _ in range(2))
        focus *= rng.choice([1, 1, -1])
        low = focus - rng.randint(1, 30_000)
        high = focus + rng.choice([0, 700, 90_000])
        share = (focus / 1000) / (market / 1000)
        volumes = np.arange(low + 1, high + 1)
        candidates = volumes[volumes * market % focus == 0]
        cases.append((share, low / 1000, high / 1000))
        expected.append((len(candidates), candidates[0] / 1000, candidates[-1] / 1000))
    assert feasible_volumes(spark, cases) == expected


def test_share_does_not_narrow_large_or_unbounded_volumes(spark):
    cases = {
        (0.0, None, None): (1, 0, 0),
        (None, 1.0, 2.0): (1_000, 1.001, 2),
        (0.3, 1.0, None): (None, 1.001, None),
        (0.3, None, 2.0): (None, None, 2),
        (700_000.001 / 1_900_000.007, 700_000.0, 700_001.0): (
            1_000,
            700_000.001,
            700_001,
        ),
    }
    assert feasible_volumes(spark, list(cases)) == list(cases.values())


def test_published_workbook_discloses_volume_unless_privacy_is_strict(spark, tmp_path):
    volumes = {"above": 100, "masked": "61.237", "below": 20}
    data_dir = write_tables(
        tmp_path / "data",
        zip_alignment=[dict.fromkeys(("zip", *LEVELS), "A")],
        prescribers=[
            {
                "rel_id": name,
                "zip": "A",
                "pdrp_indicator": "Y" if name == "masked" else None,
            }
            for name in volumes
        ],
        rx_facts=[
            *(make_fact(name, "2024-01-10", trx) for name, trx in volumes.items()),
            make_fact("masked", "2024-01-10", 90, "RA2"),
        ],
        **calendar_tables(),
    )
    weekly_writer_run(
        spark, data_dir, Settings(), str(tmp_path), RunOptions(("region",))
    )
    result = share_disclosure(spark, f"{tmp_path}/nothing", published_dir=str(tmp_path))
    assert values(result, "rel_id", *RESULT_COLUMNS) == [("masked", 1, 61.237, 61.237)]
    (workbook,) = tmp_path.glob("writers/workbooks/*.xlsx")
    assert result.first().share in read_workbook(workbook)["A"][4]

    strict_result = share_disclosure(spark, data_dir, Settings(strict_privacy=True))
    assert values(strict_result, "share", *RESULT_COLUMNS) == [
        (None, 100_000, 0.001, 100)
    ]


def test_candidates_always_include_true_volume(spark, sample_dir):
    true_volumes = collect_by_key(
        ranked_detail(spark, sample_dir), "rel_id", "focus_trx"
    )
    bounded_rows = (
        share_disclosure(spark, sample_dir).dropna(subset="candidates").collect()
    )
    for row in bounded_rows:
        steps = (true_volumes[row.rel_id] - row.least_trx) / row.step_trx
        assert (
            steps == pytest.approx(round(steps), abs=1e-6)
            and 0 <= round(steps) < row.candidates
        )
    assert any(row.candidates == 1 and row.least_trx > 0 for row in bounded_rows)
