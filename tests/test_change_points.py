"""Tests for change point detection against brute-force search and injected level shifts."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldrx import Settings
from fieldrx.definitions import expand_includes
from fieldrx.operators.change_points import SplitRules, find_optimal_segmentation
from fieldrx.plans.market.shifts import (
    change_point_quality,
    trend_evidence,
    volume_change_points,
)
from fieldrx.sources.tables import Tables
from tests.support import make_fact, sql_rows, values, write_tables

FRIDAYS = [date(2022, 6, 24) + timedelta(weeks=week) for week in range(104)]


def segmentation_cost(series: np.ndarray, cuts, params: SplitRules) -> float:
    squared_error = sum(
        len(segment) * segment.var() for segment in np.split(series, cuts)
    )
    return squared_error + len(cuts) * params.cut_cost * series.var()


def min_segmentation_cost(series: np.ndarray, params: SplitRules) -> float:
    """Compute the minimum cost by dynamic programming over the start of the last segment."""
    penalty = params.cut_cost * series.var()
    best = {0: -penalty}
    for end in range(params.min_weeks, len(series) + 1):
        starts = [start for start in best if end - start >= params.min_weeks]
        best[end] = penalty + min(
            best[s] + (end - s) * series[s:end].var() for s in starts
        )
    return best[len(series)]


def weekly_facts(**series: list) -> list[dict]:
    return [
        make_fact(i, day, trx)
        for i, weeks in series.items()
        for day, trx in zip(FRIDAYS, weeks)
    ]


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 9, -4, 10**11]), min_size=1, max_size=10),
    st.builds(SplitRules, st.integers(1, 4), st.sampled_from([0.1, 1.0, 3.0])),
)
@settings(max_examples=150, deadline=None)
def test_segmentation_cost_matches_brute_force_minimum(weeks, params):
    def is_valid(cuts) -> bool:
        lengths = (end - start for start, end in pairwise([0, *cuts, len(weeks)]))
        return not len(cuts) or min(lengths) >= params.min_weeks

    series = np.array(weeks, float)
    candidates = (
        cuts
        for n in range(len(weeks))
        for cuts in combinations(range(1, len(weeks)), n)
    )
    min_cost = min(
        segmentation_cost(series, cuts, params) for cuts in candidates if is_valid(cuts)
    )
    (cost,), (cut_mask,), _ = find_optimal_segmentation(series[None], params)
    assert is_valid(cuts := np.flatnonzero(cut_mask))
    assert [cost, segmentation_cost(series, cuts, params)] == pytest.approx(
        [min_cost] * 2, rel=1e-9
    )


def test_segmentation_is_optimal_on_edge_case_data(spark, awkward_dir):
    facts_sql = "SELECT rel_id, product, week_ending, trx::DOUBLE FROM ${market_facts}"
    series_by_key = defaultdict(lambda: np.zeros(104))
    for rel_id, product, week, trx in sql_rows(expand_includes(facts_sql), awkward_dir):
        if rel_id is not None and week in FRIDAYS:
            for basket in ["market"] + ["focus"] * (product == "RA1"):
                series_by_key[rel_id, basket][FRIDAYS.index(week)] += trx

    params = SplitRules(cut_cost=6)
    actual = values(volume_change_points(spark, awkward_dir, rules=params))
    assert [row[:2] for row in actual] == sorted(series_by_key) and any(
        row[3] for row in actual
    )
    for i, (rel_id, basket, cost, count, weeks, current, previous) in enumerate(actual):
        series = series_by_key[rel_id, basket]
        cuts = [
            FRIDAYS.index(date.fromisoformat(week)) for week in weeks.split(",") if week
        ]
        means = [None, *(segment.mean() for segment in np.split(series, cuts))]
        assert len(cuts) == count and cost == pytest.approx(
            segmentation_cost(series, cuts, params)
        )
        assert [previous, current] == pytest.approx(means[-2:])
        assert i % 5 or cost == pytest.approx(min_segmentation_cost(series, params))


def test_detects_shift_dates_and_compares_them_with_trend(spark, tmp_path):
    facts = weekly_facts(
        steady=["0.1"] * 104,
        noisy=[0, 10] * 52,
        grown=[1] * 91 + [5] * 13,
        bump=[0] * 30 + [6] * 40 + [2] * 34,
        long_ago=[9] * 52 + [2] * 52,
    )
    data_dir = write_tables(tmp_path, rx_facts=facts)
    actual_df = (
        volume_change_points(spark, data_dir)
        .where("basket = 'focus'")
        .drop("basket", "cost")
    )
    assert values(actual_df) == [
        ("bump", 2, "2023-01-20,2023-10-27", 2, 6),
        ("grown", 1, "2024-03-22", 5, 1),
        ("long_ago", 1, "2023-06-23", 2, 9),
        ("noisy", 0, "", 5, None),
        ("steady", 0, "", 0.1, None),
    ]
    evidence_df = trend_evidence(spark, data_dir).where("basket = 'market'")
    assert values(evidence_df, "rel_id", "trend", "evidence", "is_confirmed") == [
        ("bump", "Declining", "fall", True),
        ("grown", "Growing", "rise", True),
        ("long_ago", "Flat", "none", True),
        ("noisy", "Growing", "none", False),
        ("steady", "Flat", "none", True),
    ]
    earlier_df = volume_change_points(spark, data_dir, Settings().weeks_earlier(13))
    assert (
        values(earlier_df.where("rel_id = 'grown'"), "change_weeks")
        == [("2022-06-24",)] * 2
    )


def test_false_positive_rate_is_low_and_large_shifts_are_detected(spark, tmp_path):
    noise = np.random.default_rng(0).poisson(4, (300, 104)).tolist()
    facts = weekly_facts(**{f"id{i}": weeks for i, weeks in enumerate(noise)})
    tables = Tables(spark, write_tables(tmp_path, rx_facts=facts))
    change_points_df = volume_change_points(spark, tables, output_dir=str(tmp_path))
    assert change_points_df.where("change_count > 0").count() <= 0.01 * 600

    repartitioned_tables = tables.replacing(rx_facts=tables.rx_facts.repartition(5))
    quality_df = change_point_quality(spark, repartitioned_tables)
    stored_df = spark.read.parquet(f"{tmp_path}/change_point_quality").drop("data_week")
    assert values(stored_df) == values(quality_df)
    baseline, small, medium, large = (
        quality_df.where("basket = 'focus'").orderBy("shift").collect()
    )
    assert (
        baseline.series == 300
        and baseline.alarm_rate <= 0.01
        and baseline.found_rate is None
    )
    assert (
        small.found_rate < medium.found_rate < large.found_rate
        and large.found_rate > 0.95
    )


def test_empty_facts_return_no_series(spark, tmp_path):
    assert volume_change_points(spark, write_tables(tmp_path)).isEmpty()
