"""Analysis of the randomised field trial, where the treatment is one extra call."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldrx.operators.geography import align_prescribers
from fieldrx.operators.ranking import first_per_key, number_rows
from fieldrx.operators.volumes import compute_focus_totals
from fieldrx.plans.models.features import build_prescriber_snapshots
from fieldrx.plans.models.linear import LinearModel
from fieldrx.plans.models.uplift import call_uplift
from fieldrx.session import run_concurrently
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import (
    checkpoint,
    checkpoint_counted,
    checkpoint_measured,
    resolve_output_folder,
)

# Features for the baseline volume model and the treatment effect model.
BASELINE_FEATURES = (
    "focus_month",
    "focus_quarter",
    "focus_half_year",
    "focus_year",
    "rival_year",
)
EFFECT_FEATURES = (
    "focus_year",
    "log_focus_year",
    "log_rival_year",
    "log_calls_quarter",
    "tier",
)

QINI_STEPS = 10


def call_trial_effects(
    spark: SparkSession, data: TableSource, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the effect of one extra call on focus volume: overall, by specialty and by region.

    ``effect`` is the difference in mean volume between the treatment (``called``) and control
    (``controls``) arms. ``adjusted_effect`` uses the pre-trial year's volume as a covariate (CUPED),
    which reduces variance while preserving the effect. Both include a standard error and are null
    unless each arm has at least two prescribers. Only each prescriber's first complete enrolment is
    used.
    """
    tables = Tables.of(spark, data)
    tables.require("call_trial", "prescribers", "zip_alignment", "rx_facts")
    aligned = align_prescribers(tables.prescribers, tables.zip_alignment, ["region"])
    pre_trial_totals = compute_focus_totals(tables.rx_facts, settings, settings.year)
    enrolled = get_first_valid_enrolments(tables.call_trial).join(aligned, "rel_id")
    observations, stats = checkpoint_measured(
        enrolled.join(pre_trial_totals, "rel_id", "left").selectExpr(
            "'all' AS all",
            "coalesce(specialty, 'unknown') AS specialty",
            "region",
            "extra_call",
            "outcome",
            "double(coalesce(focus_trx, 0)) AS earlier",
        ),
        slope=F.when(
            F.min("earlier") < F.max("earlier"), F.regr_slope("outcome", "earlier")
        ),
    )

    adjusted_outcome = F.col("outcome") - (stats["slope"] or 0.0) * F.col("earlier")
    unpivoted = observations.unpivot(
        ["extra_call", "outcome", "earlier"], None, "breakdown", "group_name"
    )
    return unpivoted.groupBy("breakdown", "group_name").agg(
        F.count_if(F.col("extra_call")).alias("called"),
        F.count_if(~F.col("extra_call")).alias("controls"),
        *_treatment_effect_columns(F.col("outcome"), ""),
        *_treatment_effect_columns(adjusted_outcome, "adjusted_"),
    )


def uplift_qini(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare three targeting strategies using Qini curves on the trial's holdout set.

    ``ranking`` is one of ``call_uplift`` (trained without trial data), ``trial_model`` (trained on
    the non-holdout prescribers) or ``volume``. For the top ``tenths`` deciles, ``qini`` is the
    incremental volume from calling every prescriber, estimated from the difference between arms.
    ``qini_gain`` is the gain over random targeting, and ``qini_coefficient`` is the ranking's mean
    gain per holdout prescriber. Outcomes are residuals from a baseline using the pre-trial year.
    """
    tables = Tables.of(spark, data)
    model_dir = resolve_output_folder(spark, output_dir)
    snapshots = build_prescriber_snapshots(tables, settings, [0])
    enrolled = checkpoint(
        get_first_valid_enrolments(tables.call_trial).join(snapshots, "rel_id")
    )
    (baseline_model, effect_model), observational_uplift = run_concurrently(
        spark,
        lambda: _fit_trial(enrolled.where("NOT held_back")),
        lambda: call_uplift(spark, tables, settings, model_dir),
    )
    effect_model.save(spark, f"{model_dir}/trial_effect_model")
    holdout_df = enrolled.where("held_back").join(observational_uplift, "rel_id")
    return compute_qini_curves(
        holdout_df.withColumn("outcome", F.col("outcome") - baseline_model.predict()),
        call_uplift=F.col("uplift"),
        trial_model=effect_model.predict(),
        volume=F.col("focus_year"),
    )


def get_first_valid_enrolments(call_trial: DataFrame) -> DataFrame:
    """Return each prescriber's first enrolment with a non-null trial arm and ``outcome``."""
    valid = call_trial.dropna(subset=["rel_id", "extra_call", "focus_trx"])
    deduplicated = first_per_key(valid, ["rel_id"], ["enrolment_id"])
    return deduplicated.selectExpr(
        "rel_id", "extra_call", "held_back", "double(focus_trx) AS outcome"
    )


def compute_qini_curves(enrolled: DataFrame, **scores: Column) -> DataFrame:
    """Compute a Qini curve per score, ranked descending. Points with an empty arm are null."""
    id_cols = ["rel_id", "extra_call", "outcome"]
    score_cols = (score.cast("double").alias(name) for name, score in scores.items())
    scored, row_count = checkpoint_counted(enrolled.select(*id_cols, *score_cols))
    unpivoted = scored.unpivot(id_cols, None, "ranking", "score")
    order_by = [F.desc("score"), "rel_id"]
    ranked = number_rows(unpivoted, ["ranking"], order_by, "place", 0, row_count)

    decile = F.expr(f"int({QINI_STEPS} * place div {max(row_count, 1)}) + 1")
    cumulative_deciles = ranked.withColumn(
        "tenths", F.explode(F.sequence(decile, F.lit(QINI_STEPS)))
    )
    treatment_mean, control_mean = (
        F.avg(arm) for arm in _split_by_arm(F.col("outcome"))
    )
    curves = cumulative_deciles.groupBy("ranking", "tenths").agg(
        F.count("*").alias("prescribers"),
        ((treatment_mean - control_mean) * F.count("*")).alias("qini"),
    )
    window = Window.partitionBy("ranking")
    random_baseline = (
        F.max_by("qini", "tenths").over(window)
        * F.col("prescribers")
        / max(row_count, 1)
    )
    gains = curves.withColumn("qini_gain", F.col("qini") - random_baseline)
    return gains.withColumn(
        "qini_coefficient", F.avg("qini_gain").over(window) / max(row_count, 1)
    )


def _split_by_arm(value: Column) -> tuple[Column, Column]:
    return F.when(F.col("extra_call"), value), F.when(~F.col("extra_call"), value)


def _treatment_effect_columns(value: Column, prefix: str) -> list[Column]:
    treatment, control = arms = _split_by_arm(value)
    mean_variances = (F.try_divide(F.var_samp(arm), F.count(arm)) for arm in arms)
    metrics = {
        "effect": F.avg(treatment) - F.avg(control),
        "std_error": F.sqrt(sum(mean_variances)),
    }
    has_min_samples = F.least(*map(F.count, arms)) >= 2
    return [
        F.when(has_min_samples, metric).alias(prefix + name)
        for name, metric in metrics.items()
    ]


def _fit_trial(train_df: DataFrame) -> tuple[LinearModel, LinearModel]:
    """Fit the baseline volume model and the treatment effect model.

    Uses the transformed outcome method: under 50/50 randomisation, twice the baseline residual,
    negated for controls, equals the treatment effect in expectation.
    """
    if train_df.isEmpty():
        return LinearModel(), LinearModel()
    outcome = F.col("outcome")
    baseline_model = LinearModel.fit(
        LinearRegression(regParam=1e-3), train_df, outcome, BASELINE_FEATURES
    )
    transformed_outcome = (outcome - baseline_model.predict()) * F.when(
        F.col("extra_call"), 2
    ).otherwise(-2)
    return baseline_model, LinearModel.fit(
        LinearRegression(regParam=0.1), train_df, transformed_outcome, EFFECT_FEATURES
    )
