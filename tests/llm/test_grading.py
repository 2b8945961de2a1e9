import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldrx.llm import ordinal_regression, queries
from fieldrx.llm.corpus import read_table
from fieldrx.llm.grading import GOOD, grade_documents, ratings_from_labels, train_grader
from fieldrx.llm.ordinal_regression import fit_ordinal
from tests.llm.corpora import make_documents_df, edge_case_rows, generate_text
from tests.support import values


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 1.0, 0, 0, 0])
    thresholds = np.array([-1.0, 0.5, 1.0, 3.0])
    features = rng.random((20_000, len(weights))) < 0.4
    grades = 10 * thresholds.searchsorted(
        features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal([np.flatnonzero(row) for row in features], grades)
    fitted_weights = [model.score(np.array([feature])) for feature in range(7)]
    assert fitted_weights == pytest.approx([*weights, 0], abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    assert model.grades.tolist() == [0, 10, 20, 30, 40]


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.9), ("sf0.1", 0.97)])
def test_grader_meets_accuracy_target_on_held_out_documents(
    spark, data_root, scale, accuracy
):
    docs, labels = (
        read_table(spark, data_root / scale, name) for name in ("documents", "labels")
    )
    ratings = ratings_from_labels(labels)
    model = train_grader(docs, ratings.where("doc_id % 4 > 0"))
    held_out = grade_documents(docs.where("doc_id % 4 = 0"), model).join(
        ratings, "doc_id"
    )
    correctness_checks = [
        F.round("expected_grade") == F.col("grade"),
        F.col("kept") == (F.col("grade") == GOOD),
    ]
    assert (
        min(
            held_out.agg(
                *(F.avg(check.cast("int")) for check in correctness_checks)
            ).first()
        )
        > accuracy
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([(1, None), (None, 2), (777, 2)], (None, None, True)),
        ([(0, 2), (90, 2)], (2.0, 1.0, True)),
        ([(0, 1), (0, 2)], (1.0, 0.0, False)),
    ],
    ids=["no grade", "top grade", "lower of two"],
)
def test_grader_handles_fewer_than_two_distinct_grades(spark, ratings, expected):
    docs = make_documents_df(spark, edge_case_rows(), clashing=True)
    model = train_grader(docs, spark.createDataFrame(ratings, "doc_id long, grade int"))
    assert values(grade_documents(docs, model).drop("doc_id")) == [expected] * len(
        edge_case_rows()
    )


def test_fit_matches_dense_proximal_gradient_descent(monkeypatch):
    monkeypatch.setattr(ordinal_regression, "TOLERANCE", 1e-10)
    rng = np.random.default_rng(1)
    features = rng.random((600, 8)) < 0.3
    latent = features @ [2, -1.5, 1, 0.2, 0, 0, 0, 0] + rng.logistic(size=600)
    grades = np.searchsorted([-0.5, 1.0], latent)

    def loss(params: np.ndarray) -> float:
        thresholds = np.r_[-np.inf, params[8:], np.inf]
        scores = features @ params[:8]
        upper, lower = (
            1 / (1 + np.exp(scores - thresholds[grades + offset])) for offset in (1, 0)
        )
        return -np.log(upper - lower).sum()

    params, penalties = (
        np.r_[np.zeros(9), 1.0],
        np.r_[np.sqrt(features.sum(axis=0)), 0, 0],
    )
    for _ in range(ordinal_regression.NUM_FITS):
        shrinkage = (
            np.where(params == 0, 1, ordinal_regression.RELAXATION_FACTOR)
            * penalties
            / 600
        )
        for _ in range(600):
            gradient = [
                (loss(params + delta) - loss(params - delta)) / 2e-6
                for delta in 1e-6 * np.eye(10)
            ]
            updated = params - np.array(gradient) / 600
            params = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)

    model = fit_ordinal([np.flatnonzero(row) for row in features], grades)
    fitted_params = [
        *(model.score(np.array([feature])) for feature in range(8)),
        *model.thresholds,
    ]
    assert fitted_params == pytest.approx(params, abs=1e-3)


def test_unmatched_ratings_and_oversized_text_do_not_shrink_training_sample(
    spark, caplog
):
    oversized_text = " ".join(f"w{i}" for i in range(150_000))
    docs = make_documents_df(
        spark, [(n, generate_text(n, 40)) for n in range(200)] + [(200, oversized_text)]
    )
    ratings = spark.range(300_000).selectExpr("id AS doc_id", "int(id % 3) AS grade")
    with caplog.at_level("INFO", "fieldrx"):
        model = train_grader(docs, ratings, max_ratings=500, max_features=100_000)
        train_grader(docs, ratings.where("doc_id > 200"))
    assert [(record.levelname, *record.args) for record in caplog.records] == [
        ("INFO", 200, 3),
        ("WARNING", 0, 0),
    ]
    assert grade_documents(docs, model).dropna().count() == 201


def test_report_grades_all_documents_and_rejects_toxic_ones(spark, sample_dir):
    report = queries.quality_grades(spark, sample_dir)
    toxic_docs = report.join(
        read_table(spark, sample_dir, "labels").where("toxic = 1"), "doc_id"
    )
    assert report.count() == read_table(spark, sample_dir, "documents").count()
    assert toxic_docs.where("kept").count() < 0.1 * toxic_docs.count()
