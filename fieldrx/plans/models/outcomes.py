"""Propensity models for adopting or lapsing from the focus product within a quarter.

Each model is trained on two earlier quarters whose labels were available a quarter ago. It then
scores prescribers as of that date and is evaluated on the last quarter as a holdout.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.functions.amounts import ratio, total
from fieldrx.operators.ranking import with_preceding_sum
from fieldrx.plans.models.features import FEATURES, build_prescriber_snapshots
from fieldrx.plans.models.linear import LinearModel
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint_measured, resolve_output_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """A binary next-quarter target, defined by SQL predicates for eligibility and the label."""

    name: str
    candidates: str
    happened: str


ADOPTION = Outcome(
    "adoption", candidates="past_scripts = 0", happened="next_scripts > 0"
)
LAPSE = Outcome("lapse", candidates="focus_quarter > 0", happened="next_trx <= 0")


def adoption_propensity(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each non-writer's adoption probability as of a quarter ago, with the actual outcome.

    Candidates had never prescribed the focus product by that date. The fitted model is saved as
    ``adoption_model`` for use by ``score_prescribers``, and its holdout metrics as
    ``adoption_quality``.
    """
    predictions = backtest(
        Tables.of(spark, data),
        ADOPTION,
        settings,
        resolve_output_folder(spark, output_dir),
    )
    return predictions.selectExpr("rel_id", "happened AS adopted", "score")


def lapse_risk(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each writer's lapse probability as of a quarter ago, with the actual outcome.

    Candidates had focus volume (``recent_trx``) in the quarter before last, and lapsed if they had
    none in the last quarter. The model and its holdout metrics are saved as ``lapse_model`` and
    ``lapse_quality``.
    """
    predictions = backtest(
        Tables.of(spark, data),
        LAPSE,
        settings,
        resolve_output_folder(spark, output_dir),
    )
    return predictions.selectExpr(
        "rel_id", "focus_quarter AS recent_trx", "happened AS lapsed", "score"
    )


def score_prescribers(
    tables: Tables, outcome: Outcome, settings: Settings, model_dir: str
) -> DataFrame:
    """Score eligible prescribers as of the data week using the model saved by ``backtest``."""
    model = LinearModel.load(tables.spark, f"{model_dir}/{outcome.name}_model")
    snapshots = build_prescriber_snapshots(tables, settings, [0])
    return snapshots.where(outcome.candidates).select(
        "rel_id", _predict_probability(model).alias("score")
    )


def backtest(
    tables: Tables, outcome: Outcome, settings: Settings, output_dir: str
) -> DataFrame:
    """Fit a model, save it with its holdout metrics and return the holdout predictions."""
    candidates = build_prescriber_snapshots(tables, settings, [1, 2, 3]).where(
        outcome.candidates
    )
    is_train = F.col("cutoff") > 1
    columns = ("rel_id", "cutoff", "focus_quarter", "specialty", *FEATURES)
    labelled, class_counts = checkpoint_measured(
        candidates.selectExpr(*columns, f"{outcome.happened} AS happened"),
        yes=F.count_if(is_train & F.col("happened")),
        no=F.count_if(is_train & ~F.col("happened")),
    )
    if class_counts["yes"] and class_counts["no"]:
        estimator = LogisticRegression(regParam=0.03, tol=1e-5)
        train_df = labelled.where(is_train)
        model = LinearModel.fit(
            estimator, train_df, F.col("happened"), FEATURES, by_specialty=True
        )
    else:
        model = LinearModel(
            intercept=math.log((class_counts["yes"] + 1) / (class_counts["no"] + 1))
        )
    model.save(tables.spark, f"{output_dir}/{outcome.name}_model")

    predictions = labelled.where(~is_train).withColumn(
        "score", _predict_probability(model)
    )
    metrics = write_table(
        evaluate_scores(predictions), f"{output_dir}/{outcome.name}_quality"
    )
    logger.info(
        "The %s model on the held-back quarter: %s", outcome.name, metrics.first()
    )
    return predictions


def evaluate_scores(predictions: DataFrame) -> DataFrame:
    """Compute class counts, exact ROC AUC and Brier score per ``cutoff``."""
    label, positives, negatives, score = map(F.col, ("happened", "yes", "no", "score"))
    score_counts = predictions.groupBy("cutoff", "score").agg(
        F.count_if(label).alias("yes"), F.count_if(~label).alias("no")
    )
    cumulative_counts = with_preceding_sum(
        score_counts, ["cutoff"], ["score"], "no", "no_below"
    )
    concordant_pairs = F.sum(positives * (F.col("no_below") + negatives / 2))
    squared_errors = F.sum(positives * (1 - score) ** 2 + negatives * score**2)
    return cumulative_counts.groupBy("cutoff").agg(
        total("yes").alias("positives"),
        total("no").alias("negatives"),
        ratio(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        ratio(squared_errors, F.sum(positives + negatives)).alias("brier"),
    )


def _predict_probability(model: LinearModel) -> Column:
    return 1 / (1 + F.exp(-model.predict()))
