"""Tests for the models against holdout weeks, simulated effects and brute-force results."""

import shutil
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegression

from fieldrx import Settings
from fieldrx.definitions import expand_includes
from fieldrx.operators import neighbours
from fieldrx.operators.neighbours import nearest_neighbours
from fieldrx.plans.models import outcomes
from fieldrx.plans.models.call_effects import call_response_model
from fieldrx.plans.models.forecast import (
    forecast_growth_factors,
    territory_volume_forecast,
)
from fieldrx.plans.models.linear import LinearModel
from fieldrx.plans.models.profiles import lookalike_targets, prescriber_segments
from fieldrx.plans.models.uplift import allocate_calls, call_allocation, call_uplift
from fieldrx.sources.tables import Tables
from tests.support import (
    collect_by_key,
    make_call,
    make_fact,
    run_sql,
    spark_conf,
    sql_rows,
    values,
    write_tables,
)

YEAR_FILTER = "rx_date BETWEEN '2023-06-17' AND '2024-06-14'"
QUARTER_FILTER = "rx_date BETWEEN '2024-03-16' AND '2024-06-14'"
PREVIOUS_QUARTER_FILTER = "rx_date BETWEEN '2023-12-16' AND '2024-03-15'"


@pytest.fixture(scope="module")
def past_only_dir(sample_dir, tmp_path_factory) -> str:
    """Copy the sample tables, reordering facts and calls and dropping those after the cutoff."""
    data_dir = tmp_path_factory.mktemp("past")
    for name in ("prescribers", "call_plan", "zip_alignment"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    for name, date_col in {"rx_facts": "rx_date", "call_log": "call_date_time"}.items():
        rows = run_sql(
            f"FROM {name} WHERE {date_col} < '2024-03-16' ORDER BY ALL", sample_dir
        )
        pq.write_table(rows, data_dir / f"{name}.parquet")
    return str(data_dir)


def roc_auc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


CANDIDATE_QUERIES = {
    "adoption": f"""
        SELECT rel_id, count(*) FILTER (focus > 0 AND {QUARTER_FILTER}) > 0
        FROM prescribers LEFT JOIN ${{market_facts}} USING (rel_id) GROUP BY rel_id
        HAVING count(*) FILTER (focus > 0 AND rx_date < '2024-03-16') = 0""",
    "lapse": f"""
        SELECT rel_id, (sum(focus) FILTER ({PREVIOUS_QUARTER_FILTER}))::DOUBLE AS recent,
               coalesce(sum(focus) FILTER ({QUARTER_FILTER}), 0) <= 0
        FROM prescribers JOIN ${{market_facts}} USING (rel_id) GROUP BY rel_id HAVING recent > 0""",
}


@pytest.mark.parametrize(
    "job, outcome, least_auc",
    [
        (outcomes.adoption_propensity, outcomes.ADOPTION, 0.65),
        (outcomes.lapse_risk, outcomes.LAPSE, 0.70),
    ],
)
def test_outcome_models(
    spark, sample_dir, past_only_dir, tmp_path, job, outcome, least_auc
):
    rows = values(job(spark, sample_dir, output_dir=str(tmp_path)))
    assert [row[:-1] for row in rows] == sql_rows(
        expand_includes(CANDIDATE_QUERIES[outcome.name]), sample_dir
    )
    scores = {row[0]: row[-1] for row in rows}
    assert all(0 <= score <= 1 for score in scores.values())

    auc = roc_auc([row[-2] for row in rows], list(scores.values()))
    assert auc >= least_auc
    metrics = spark.read.parquet(f"{tmp_path}/{outcome.name}_quality").first()
    assert metrics.auc == pytest.approx(auc)
    assert collect_by_key(job(spark, past_only_dir), "rel_id", "score") == scores

    cutoff_settings = Settings(data_week=date(2024, 3, 15))
    rescored_df = outcomes.score_prescribers(
        Tables(spark, sample_dir), outcome, cutoff_settings, str(tmp_path)
    )
    assert collect_by_key(rescored_df, "rel_id", "score") == scores


def test_scores_prescriber_without_any_history(spark, tmp_path):
    data_dir = write_tables(tmp_path, prescribers=[{"rel_id": "a"}])
    assert values(outcomes.adoption_propensity(spark, data_dir)) == [
        ("a", False, pytest.approx(0.25))
    ]


def test_forecast_is_competitive_with_baseline_without_data_leakage(
    spark, sample_dir, past_only_dir, tmp_path
):
    rows = values(
        territory_volume_forecast(spark, sample_dir, output_dir=str(tmp_path))
    )
    reference_sql = expand_includes(f"""
        SELECT terr_number, friday, sum(if(week_ending = friday, trx, 0))::DOUBLE,
               sum(if({PREVIOUS_QUARTER_FILTER}, trx, 0)) / 13
        FROM ${{market_facts}} JOIN ${{placed_prescribers}} USING (rel_id),
             (SELECT DATE '2024-03-22' + 7 * range::INTEGER AS friday FROM range(13))
        WHERE product = 'RA1' GROUP BY 1, 2 HAVING min(rx_date) < '2024-03-16'""")
    expected = sql_rows(reference_sql, sample_dir)
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    error, baseline_error = (
        sum(abs(row[3] - row[2]) for row in forecast) for forecast in (rows, expected)
    )
    assert error <= 1.1 * baseline_error
    metrics = spark.read.parquet(f"{tmp_path}/forecast_quality").first()
    assert metrics[1:] == pytest.approx((error, baseline_error))

    past_only_rows = values(territory_volume_forecast(spark, past_only_dir))
    assert [row[3] for row in past_only_rows] == [row[3] for row in rows]


def test_growth_factors_are_damped_and_non_negative():
    assert (
        forecast_growth_factors([5] * 13, 2)
        == forecast_growth_factors([-1, 0, -3], 2)
        == [1, 1]
    )
    first, second, third = forecast_growth_factors([10, 11, 12], 3)
    assert 12 / 11 < first < 13 / 11 and 0 < third - second < second - first
    assert forecast_growth_factors([30, 15, 0], 3) == [0, 0, 0]


def test_segments_are_compact_and_deterministic(spark, sample_dir, tmp_path):
    rows = values(prescriber_segments(spark, sample_dir, output_dir=str(tmp_path)))
    class_filters = [
        f"product IN {codes}" for codes in Settings().product_classes.values()
    ]
    share_exprs = ", ".join(
        f"sum(if({class_filter}, trx, 0)) / sum(trx)" for class_filter in class_filters
    )
    reference_sql = f"""SELECT rel_id, {share_exprs} FROM rx_facts WHERE trx > 0 AND rel_id IS NOT NULL
        AND product IN {Settings().classified_products} AND {YEAR_FILTER} GROUP BY rel_id"""
    shares = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    assert shares == pytest.approx(
        np.array([row[1:] for row in sql_rows(reference_sql, sample_dir)])
    )

    saved_segments = values(spark.read.parquet(f"{tmp_path}/segments"))
    assert [row[:2] for row in saved_segments] == [
        (n, (segments == n).sum()) for n in range(1, 6)
    ]
    centroids = np.array([shares[segments == n].mean(axis=0) for n in range(1, 6)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == segments).mean() >= 0.99
    assert ((shares - centroids[segments - 1]) ** 2).mean() <= shares.var(
        axis=0
    ).mean() / 3
    with spark_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert values(prescriber_segments(spark, sample_dir)) == rows


@pytest.mark.parametrize("mixes", [2, 5])
def test_nearly_equal_product_mixes_get_distinct_segments(spark, tmp_path, mixes):
    facts = [
        make_fact(f"{mix} x{scale}", "2024-01-01", scale * trx, product)
        for mix in range(mixes)
        for scale in (1, 3)
        for product, trx in (("RA2", 10_000), ("OR1", mix))
    ]
    data_dir = write_tables(tmp_path, rx_facts=facts)
    rows = values(prescriber_segments(spark, data_dir), "rel_id", "segment")
    assert (
        len({segment for _, segment in rows})
        == len({(rel_id[0], segment) for rel_id, segment in rows})
        == mixes
    )


def test_neighbour_search_matches_brute_force_by_default(spark):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(size=(400, 3)).round(1), np.zeros((200, 3))])
    queries = np.vstack([rng.normal(size=(150, 3)), np.zeros((4500, 3))])
    input_dfs = [
        spark.createDataFrame(
            pd.DataFrame(
                {"id": map(str, range(len(vectors))), "vector": vectors.tolist()}
            )
        )
        for vectors in (queries, points)
    ]
    result_pdf = (
        nearest_neighbours(*input_dfs, 3, points_per_cell=20)
        .toPandas()
        .astype({"id": int})
    )
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    neighbour_distances = (
        result_pdf.sort_values(["id", "neighbour_no"])
        .distance.to_numpy()
        .reshape(-1, 3)
    )
    assert np.allclose(neighbour_distances, np.sort(distances)[:, :3])
    assert np.allclose(
        result_pdf.distance, distances[result_pdf.id, result_pdf.neighbour.astype(int)]
    )
    assert not result_pdf.duplicated(["id", "neighbour"]).any()


def test_lookalike_search_has_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    products = Settings().classified_products
    sum_exprs = ", ".join(
        f"sum(if(product = '{code}', trx, 0))::DOUBLE" for code in products
    )
    reference_sql = f"""SELECT rel_id, {sum_exprs} FROM rx_facts JOIN prescribers USING (rel_id)
        WHERE trx > 0 AND pdrp_indicator IS NULL AND {YEAR_FILTER} GROUP BY rel_id"""
    profiles = {row[0]: np.log1p(row[1:]) for row in sql_rows(reference_sql, data_dir)}
    writer_vectors = np.array([vector[1:] for vector in profiles.values() if vector[0]])
    third_nearest = {
        rel_id: np.partition(np.linalg.norm(writer_vectors - vector[1:], axis=1), 2)[2]
        for rel_id, vector in profiles.items()
        if not vector[0] and vector[1:6].any()
    }

    rows = values(lookalike_targets(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (rel_id, n) for rel_id in third_nearest for n in (1, 2, 3)
    ]
    assert all(profiles[writer_id][0] for _, _, writer_id, _ in rows)
    true_distances = [
        np.linalg.norm((profiles[row[0]] - profiles[row[2]])[1:]) for row in rows
    ]
    assert np.allclose([row[3] for row in rows], true_distances)
    assert np.mean([row[3] <= third_nearest[row[0]] + 1e-9 for row in rows]) >= 0.97


def test_lookalike_search_returns_all_writers_when_fewer_than_three(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        prescribers=[{"rel_id": rel_id} for rel_id in ("target", "writer")],
        rx_facts=[
            make_fact("target", "2024-01-01", 1, "RA2"),
            make_fact("writer", "2024-01-01", 1),
        ],
    )
    distance = pytest.approx(np.log(2))
    assert values(lookalike_targets(spark, data_dir)) == [
        ("target", 1, "writer", distance)
    ]


def test_response_model_fits_exactly_or_returns_nulls(spark, tmp_path):
    groups = {
        "exact": [
            (n % 3, n * n, 1 + 2 * (n % 3) + n * n / 2) for n in [*range(29), 10**6]
        ],
        "few": [(n % 3, n, n % 5) for n in range(29)],
        "flat": [(n % 3, n, 4) for n in range(30)],
        "collinear": [(n % 3, n % 3 / 10 + 7, n) for n in range(30)],
    }
    prescribers = [
        (f"{name} {n}", name, *row)
        for name in groups
        for n, row in enumerate(groups[name])
    ]
    data_dir = write_tables(
        tmp_path,
        prescribers=[
            {"rel_id": rel_id, "specialty": name} for rel_id, name, *_ in prescribers
        ],
        call_log=[
            make_call(f"{rel_id} {n}", rel_id, "2024-03-15")
            for rel_id, _, calls, _, _ in prescribers
            for n in range(calls)
        ],
        rx_facts=[
            make_fact(rel_id, "2024-03-15", prior_trx)
            for rel_id, _, _, prior_trx, _ in prescribers
        ]
        + [make_fact(rel_id, "2024-03-16", trx) for rel_id, *_, trx in prescribers],
    )
    fits = {row[0]: row[2:] for row in values(call_response_model(spark, data_dir))}
    assert fits == dict.fromkeys(groups, (None,) * 4) | {"exact": (1, 2, 0.5, 1)}


@pytest.mark.parametrize("effect", [0, 0.4])
def test_uplift_recovers_simulated_effect_despite_confounding_by_volume(
    spark, tmp_path, effect
):
    rng = np.random.default_rng(0)
    facts = []
    calls = []
    true_uplift = {}
    for i in range(1500):
        rel_id, base_trx = str(i), rng.lognormal(2, 0.7)
        for quarter in reversed(range(8)):
            day = date(2024, 6, 1) - timedelta(weeks=13 * quarter)
            num_calls = rng.poisson(base_trx**0.5)
            volume = (1 + base_trx) * (1 + num_calls) ** effect * rng.lognormal(
                0, 0.1
            ) - 1
            facts += [
                make_fact(rel_id, day, f"{volume:.3f}"),
                make_fact(rel_id, day, f"{base_trx:.3f}", "RA2"),
            ]
            calls += [
                make_call(f"{rel_id} {day} {n}", rel_id, day) for n in range(num_calls)
            ]
        true_uplift[rel_id] = (1 + base_trx) * (
            (2 + num_calls) ** effect - (1 + num_calls) ** effect
        )
    prescribers = [{"rel_id": rel_id} for rel_id in true_uplift]
    data_dir = write_tables(
        tmp_path, prescribers=prescribers, rx_facts=facts, call_log=calls
    )

    estimated_uplift = collect_by_key(call_uplift(spark, data_dir), "rel_id", "uplift")
    error = np.mean(
        [
            abs(estimated_uplift[rel_id] - uplift)
            for rel_id, uplift in true_uplift.items()
        ]
    )
    assert error <= 0.1 + 0.2 * np.mean(list(true_uplift.values()))


def test_allocation_maximises_gain_per_territory(spark, either_size):
    prescribers = {
        "a": (5, 1.0, 0.2),
        "b": (0, 9.0, 0.5),
        "c": (1, 4.0, 0.3),
        "d": (2, 50.0, -0.1),
    }
    rows = [
        *((rel_id, "T", *metrics) for rel_id, metrics in prescribers.items()),
        ("e", "idle", 0, 9.0, 0.5),
    ]
    columns = ["rel_id", "terr_number", "recent_calls", "expected_trx", "elasticity"]
    allocation = values(
        allocate_calls(spark.createDataFrame(rows, columns), most_calls=4)
    )

    def compute_gain(calls) -> float:
        return sum(
            (1 + trx) * (((n + 1) / (recent_calls + 1)) ** elasticity - 1)
            for n, (recent_calls, trx, elasticity) in zip(calls, prescribers.values())
        )

    candidates = product(
        *(
            range(max(4, recent_calls) + 1)
            for recent_calls, _, _ in prescribers.values()
        )
    )
    optimal_calls = max(
        (calls for calls in candidates if sum(calls) <= 8), key=compute_gain
    )
    assert [row[3] for row in allocation] == [*optimal_calls, 0]
    assert sum(row[4] for row in allocation) == pytest.approx(
        compute_gain(optimal_calls)
    )


def test_allocation_covers_all_prescribers_within_territory_budgets(spark, awkward_dir):
    allocation_pdf = call_allocation(spark, awkward_dir).toPandas()
    prescriber_ids = sql_rows("SELECT rel_id FROM prescribers", awkward_dir)
    assert (
        sorted(zip(allocation_pdf.rel_id)) == prescriber_ids
        and np.isfinite(allocation_pdf.expected_gain).all()
    )
    territory_totals = allocation_pdf.groupby("terr_number").sum(numeric_only=True)
    assert (territory_totals.planned_calls <= territory_totals.recent_calls).all()
    assert (
        territory_totals.planned_calls.sum() > 0
        and (territory_totals.expected_gain >= -1e-9).all()
    )
    assert allocation_pdf.planned_calls.between(
        0, allocation_pdf.recent_calls.clip(lower=13)
    ).all()


def test_allocation_uses_full_budget_with_large_call_counts_and_ties(spark):
    rows = [
        ("clinic", "T", 10**6, 1e9, 0.5),
        *((f"p{n}", "T", 0, 1e5, 1.0) for n in range(3)),
    ]
    rows += [(f"t{n}", "tied", calls, 1.0, 0.5) for n, calls in enumerate([0, 0, 3])]
    columns = ["rel_id", "terr_number", "recent_calls", "expected_trx", "elasticity"]
    allocation_df = allocate_calls(spark.createDataFrame(rows, columns), most_calls=13)
    planned_calls = collect_by_key(allocation_df, "rel_id", "planned_calls")
    assert list(planned_calls.values()) == [10**6 - 39, 13, 13, 13, 2, 1, 0]


def test_linear_model_fits_separate_effect_for_rarest_specialty(spark):
    rows = [
        (f"s{n:02}", float(x), 2.0 * x + 5 * (n == 0))
        for n in range(40)
        for x in range(n + 3)
    ]
    train_df = spark.createDataFrame(
        [*rows, (None, 1.0, 2.0)], ["specialty", "x", "y"]
    ).coalesce(2)
    model = LinearModel.fit(
        LinearRegression(regParam=1e-3), train_df, train_df.y, ["x"], True
    )
    assert len(model.specialties) == 40
    assert all(
        abs(y_pred - y) < 0.1 for y, y_pred in values(train_df, "y", model.predict())
    )


def test_tree_cells_stay_small_when_points_exceed_sample_limit(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_SAMPLE", 300)
    points = np.random.default_rng(0).normal(size=(20_000, 3))
    points_pdf = pd.DataFrame(
        {"id": map(str, range(len(points))), "vector": points.tolist()}
    )
    tree = neighbours._fit_tree(spark.createDataFrame(points_pdf), len(points), 100, 3)
    assert (
        np.bincount(np.ravel(tree.cells_within(points, np.zeros(len(points))))).max()
        < 200
    )
