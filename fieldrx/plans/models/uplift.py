"""Estimate the uplift from an extra call and optimise next quarter's call allocation.

Reps target prescribers who would prescribe anyway, so a naive comparison overstates the effect.
Following the R-learner (Nie and Wager, 2021), a quarter's volume and calls are first predicted from
features known before it; the effect is then fitted by regressing volume residuals on call
residuals. Both are log-transformed, so large clinics do not dominate and calls have diminishing
returns.

The estimate is causal only if there is no unobserved confounding, i.e. the features capture
everything reps use to choose whom to call.
"""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldrx.operators.geography import assign_areas
from fieldrx.operators.joins import skew_safe_join
from fieldrx.operators.ranking import first_per_key, number_rows
from fieldrx.plans.models.features import FEATURES, build_prescriber_snapshots
from fieldrx.plans.models.linear import LinearModel
from fieldrx.session import run_concurrently
from fieldrx.settings import DEFAULTS, Settings
from fieldrx.sinks.tables import write_table
from fieldrx.sources.tables import TableSource, Tables
from fieldrx.storage import checkpoint, checkpoint_measured, resolve_output_folder

logger = logging.getLogger(__name__)

# Features for the treatment effect model.
EFFECT_FEATURES = ("log_focus_year", "log_rival_year", "tier")

# Grid search for each territory's marginal gain threshold: number of passes and steps per pass.
SEARCH_PASSES = 2
SEARCH_STEPS = 32

# Within these bounds, the marginal gain per call is positive and strictly decreasing.
ELASTICITY_RANGE = (1e-6, 0.999)


def call_uplift(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each prescriber's incremental focus volume from one extra call next quarter.

    ``uplift`` is the gain over ``expected_trx`` from one call beyond last quarter's
    ``recent_calls``. The model is trained on two earlier quarters and saved with its calibration
    slope on the holdout quarter: 1 means well calibrated and 0 means no predictive value. Check the
    calibration before using the estimates.
    """
    effects = estimate_effects(
        Tables.of(spark, data), settings, resolve_output_folder(spark, output_dir)
    )
    uplift = _expected_gain(F.col("recent_calls"), F.col("recent_calls") + 1).alias(
        "uplift"
    )
    return effects.select("rel_id", "recent_calls", "expected_trx", uplift)


def call_allocation(
    spark: SparkSession,
    data: TableSource,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Allocate each territory's calls for next quarter to maximise expected volume.

    A territory's budget is its call count from last quarter. Each prescriber is capped at one call
    per week, or their recent call count if higher, so the plan is never worse than the current
    allocation. ``expected_gain`` is the change in volume predicted by the uplift model.
    """
    tables = Tables.of(spark, data)
    effects = estimate_effects(
        tables, settings, resolve_output_folder(spark, output_dir)
    )
    aligned = assign_areas(
        effects, tables.prescribers, tables.zip_alignment, ["terr_number"]
    )
    return allocate_calls(checkpoint(aligned), most_calls=settings.quarter_weeks)


def estimate_effects(tables: Tables, settings: Settings, output_dir: str) -> DataFrame:
    """Fit and save the models, and return each prescriber's ``elasticity`` of volume to calls."""
    current_cutoff, holdout_cutoff, *train_cutoffs = cutoffs = [0, 1, 2, 3]
    is_train = F.col("cutoff").isin(train_cutoffs)
    snapshots = build_prescriber_snapshots(tables, settings, cutoffs).selectExpr(
        "rel_id",
        "cutoff",
        "specialty",
        "bigint(calls_quarter) AS recent_calls",
        *FEATURES,
        "log1p(greatest(next_trx, 0)) AS volume",
        "log1p(next_calls) AS effort",
    )
    dataset, counts = checkpoint_measured(snapshots, examples=F.count_if(is_train))

    volume_model = effort_model = effect_model = LinearModel()
    if counts["examples"]:
        train_df = dataset.where(is_train)
        volume_model, effort_model = run_concurrently(
            tables.spark,
            lambda: LinearModel.fit(
                _create_ridge_regression(),
                train_df,
                F.col("volume"),
                FEATURES,
                by_specialty=True,
            ),
            lambda: LinearModel.fit(
                _create_ridge_regression(),
                train_df,
                F.col("effort"),
                FEATURES,
                by_specialty=True,
            ),
        )
        effect_model = _fit_effect(
            _with_residuals(train_df, volume_model, effort_model)
        )
    for name, model in {
        "volume": volume_model,
        "effort": effort_model,
        "effect": effect_model,
    }.items():
        model.save(tables.spark, f"{output_dir}/uplift_{name}_model")

    holdout_df = _with_residuals(
        dataset.where(F.col("cutoff") == holdout_cutoff), volume_model, effort_model
    )
    calibration = F.regr_slope(
        "extra_volume", effect_model.predict() * F.col("extra_effort")
    )
    metrics = write_table(
        holdout_df.agg(calibration.alias("calibration")), f"{output_dir}/uplift_quality"
    )
    logger.info("The uplift model on the held-back quarter: %s", metrics.first())
    return dataset.where(F.col("cutoff") == current_cutoff).select(
        "rel_id",
        "recent_calls",
        F.expm1(F.greatest(volume_model.predict(), F.lit(0.0))).alias("expected_trx"),
        effect_model.predict().alias("elasticity"),
    )


def allocate_calls(effects: DataFrame, most_calls: int) -> DataFrame:
    """Greedily reallocate the recent calls within each ``terr_number`` by highest marginal gain.

    Each prescriber is capped at ``most_calls``, or their recent call count if higher. Marginal
    gains are strictly decreasing, so the optimal allocation includes every call above some gain
    threshold. A grid search brackets that threshold, and only the borderline calls are exploded
    and ranked. Calls with no gain are left unallocated.
    """
    min_elasticity, max_elasticity = ELASTICITY_RANGE
    effects = effects.withColumn(
        "elasticity", F.least("elasticity", F.lit(max_elasticity))
    )
    budgets = effects.groupBy("terr_number").agg(F.sum("recent_calls").alias("budget"))
    candidates = effects.where(F.col("elasticity") >= min_elasticity).withColumn(
        "most", F.greatest("recent_calls", F.lit(most_calls))
    )
    call_bounds = skew_safe_join(
        candidates, _search_gain_thresholds(candidates, budgets), ["terr_number"]
    ).withColumns(
        {
            "sure": _count_calls_with_min_gain(F.col("high")),
            "possible": _count_calls_with_min_gain(F.col("low")),
        }
    )

    call_no = F.col("call_no")
    borderline_calls = (
        call_bounds.where("possible > sure AND spare > 0")
        .withColumn("call_no", F.expr("explode(sequence(sure + 1, possible))"))
        .withColumn("gain", _expected_gain(call_no - 1, call_no))
        .select("terr_number", "rel_id", "spare", "call_no", "gain")
    )
    ranked = number_rows(
        borderline_calls,
        ["terr_number"],
        [F.desc("gain"), "call_no", "rel_id"],
        "place",
    )
    selected_calls = ranked.where("place <= spare").selectExpr("rel_id", "1L AS sure")
    allocated_calls = call_bounds.select("rel_id", "sure").union(selected_calls)
    planned_calls = allocated_calls.groupBy("rel_id").agg(
        F.sum("sure").alias("planned_calls")
    )

    allocation = effects.join(planned_calls, "rel_id", "left").fillna(
        {"planned_calls": 0}
    )
    gain = _expected_gain(F.col("recent_calls"), F.col("planned_calls")).alias(
        "expected_gain"
    )
    return allocation.select(
        "rel_id", "terr_number", "recent_calls", "planned_calls", gain
    )


def _search_gain_thresholds(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Bracket each territory's log-gain threshold. The budget covers all calls at or above ``high``
    with ``spare`` calls remaining, and no call below ``low`` is needed."""
    max_calls, step = F.col("most"), F.col("step")
    bounds = candidates.groupBy("terr_number").agg(
        (F.log(F.min(_expected_gain(max_calls - 1, max_calls))) - 1).alias("low"),
        (F.log(F.max(_expected_gain(F.lit(0), F.lit(1)))) + 1).alias("high"),
    )
    bounds = bounds.join(budgets, "terr_number")

    def interpolate_threshold(steps: Column) -> Column:
        return F.col("low") * (1 - steps / SEARCH_STEPS) + F.col("high") * (
            steps / SEARCH_STEPS
        )

    for _ in range(SEARCH_PASSES):
        grid = skew_safe_join(candidates, bounds, ["terr_number"]).withColumn(
            "step", F.explode(F.sequence(F.lit(1), F.lit(SEARCH_STEPS)))
        )
        call_counts = grid.groupBy("terr_number", "low", "high", "budget", "step").agg(
            F.sum(_count_calls_with_min_gain(interpolate_threshold(step))).alias(
                "calls"
            )
        )
        bounds = first_per_key(
            call_counts.where("calls <= budget"), ["terr_number"], ["step"]
        ).select(
            "terr_number",
            interpolate_threshold(step - 1).alias("low"),
            interpolate_threshold(step).alias("high"),
            "budget",
            F.expr("budget - calls AS spare"),
        )
    return bounds


def _count_calls_with_min_gain(log_gain: Column) -> Column:
    """Count a prescriber's calls, up to the cap, with marginal gain of at least ``exp(log_gain)``.

    By the mean value theorem, a call's gain equals the response curve's slope at some point in its
    interval. Solving for where the slope reaches the threshold leaves only one call to check.
    """
    elasticity = F.col("elasticity")
    log_volume = F.log1p("expected_trx")
    log_slope = log_volume - elasticity * F.log1p("recent_calls") + F.log(elasticity)
    calls = F.floor(F.least(F.exp((log_slope - log_gain) / (1 - elasticity)), "most"))
    is_below_threshold = (calls > 0) & (
        _expected_gain(calls - 1, calls) < F.exp(log_gain)
    )
    return calls - is_below_threshold.cast("long")


def _expected_gain(from_calls: Column, to_calls: Column) -> Column:
    """Return the change in a prescriber's expected volume from ``from_calls`` to ``to_calls``."""

    def response_multiplier(calls: Column) -> Column:
        return F.pow((calls + 1) / (F.col("recent_calls") + 1), "elasticity")

    return (1 + F.col("expected_trx")) * (
        response_multiplier(to_calls) - response_multiplier(from_calls)
    )


def _create_ridge_regression() -> LinearRegression:
    return LinearRegression(regParam=1e-3)


def _with_residuals(
    df: DataFrame, volume_model: LinearModel, effort_model: LinearModel
) -> DataFrame:
    return df.withColumns(
        {
            "extra_volume": F.col("volume") - volume_model.predict(),
            "extra_effort": F.col("effort") - effort_model.predict(),
        }
    )


def _fit_effect(residuals: DataFrame) -> LinearModel:
    """Fit ``extra_volume = effect(features) * extra_effort``, where ``effect`` is linear."""
    interactions = {
        name: F.col(name) * F.col("extra_effort") for name in EFFECT_FEATURES
    }
    features = ["extra_effort", *interactions]
    label = F.col("extra_volume")
    weights = LinearModel.fit(
        _create_ridge_regression(), residuals.withColumns(interactions), label, features
    ).weights
    return LinearModel(
        weights["extra_effort"], {name: weights[name] for name in interactions}
    )
