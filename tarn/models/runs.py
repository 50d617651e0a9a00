"""Predict a run's failure probability and duration at submission time.

Both models train on runs before a cutoff and score runs submitted at or after it. To prevent data leakage, a run's
features come only from its manifest and from runs that completed before it was submitted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.times import seconds_between, timestamp_literal
from tarn.functions.values import list_length
from tarn.operators.running import Running, with_running
from tarn.session import materialize_observed
from tarn.sources.schemas import TRANSFORM_KINDS
from tarn.transforms.ledger import deduplicate_runs, has_unpinned_input

SLOW_FACTOR = 3

# History is keyed by both transform and output table, since one transform may write to many tables.
_HISTORY_KEY = ("transform_name", "output_table")
# Priors for transforms with no history, and for all runs when there is no training data.
_PRIOR_FAILURES = 0.5
_PRIOR_SUCCESSES = 3.5
_PRIOR_SECONDS = 60.0

_FAILURE_FEATURES = (
    f"ln((past_failures + {_PRIOR_FAILURES}) / (past_runs - past_failures + {_PRIOR_SUCCESSES}))",
    "ln(1 + past_runs)",
    "last_run.failed",
    "is_rerun",
    "is_dataframe_step",
    "has_unknown_kind",
    "creates_table",
    "has_unpinned_input",
    "ln(1 + input_count)",
)
_DURATION_FEATURES = (
    "try_divide(past_log_seconds, past_timed)",
    "last_timed.log_seconds",
    "past_timed = 0",
    "is_dataframe_step",
    "ln(1 + input_count)",
)


@dataclass(frozen=True)
class ScoringResult:
    """Predictions, one row per scored run, and their evaluation metrics. Undefined metrics are ``None``."""

    scores: DataFrame
    quality: dict[str, float | None]


def score_failures(runs: DataFrame, cutoff: datetime) -> ScoringResult:
    """Predict failures with logistic regression. The scores are ``(run_id, failed, failure_probability)``."""
    train_df, test_df = _train_test_split(
        _with_history(runs), cutoff, _FAILURE_FEATURES, "failed"
    )
    if train_df is None:
        probability = F.lit(_PRIOR_FAILURES / (_PRIOR_FAILURES + _PRIOR_SUCCESSES))
    else:
        model = LogisticRegression(maxIter=25, regParam=0.001, tol=1e-4).fit(train_df)
        probability = 1 / (1 + F.exp(-_linear_score(model)))
    scores = test_df.withColumn("failure_probability", probability)

    means = (
        F.mean("label").alias("failed_share"),
        F.mean("failure_probability").alias("mean_probability"),
    )
    metrics = scores.agg(F.count("*").alias("runs"), *means).first().asDict()
    metrics["training_runs"] = 0 if train_df is None else train_df.count()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="failure_probability")
    metrics["area_under_roc"] = (
        None if metrics["failed_share"] in (None, 0, 1) else evaluator.evaluate(scores)
    )
    return ScoringResult(
        scores.select("run_id", "failed", "failure_probability"), metrics
    )


def score_durations(
    runs: DataFrame, cutoff: datetime, slow_factor: float = SLOW_FACTOR
) -> ScoringResult:
    """Predict the duration of successful runs with linear regression on log seconds.

    The scores are ``(run_id, actual_seconds, expected_seconds, is_slow)``. ``quality`` reports the mean absolute error
    in log space, both for the model and for a baseline that always predicts the training median.
    """
    timed_runs = _with_history(runs).dropna(subset=["log_seconds"])
    train_df, test_df = _train_test_split(
        timed_runs, cutoff, _DURATION_FEATURES, "log_seconds"
    )
    if train_df is None:
        baseline = math.log(_PRIOR_SECONDS)
        test_df = test_df.withColumn("prediction", F.lit(baseline))
    else:
        (baseline,) = train_df.approxQuantile("label", [0.5], 0.001)
        model = LinearRegression(solver="normal", regParam=0.001).fit(train_df)
        test_df = test_df.withColumn("prediction", _linear_score(model))

    metrics = test_df.agg(
        F.count("*").alias("runs"),
        F.mean(F.abs(F.col("label") - F.col("prediction"))).alias("log_error"),
        F.mean(F.abs(F.col("label") - baseline)).alias("baseline_log_error"),
    )
    scores = test_df.selectExpr(
        "run_id", "seconds AS actual_seconds", "exp(prediction) AS expected_seconds"
    )
    is_slow = F.col("actual_seconds") > slow_factor * F.col("expected_seconds")
    return ScoringResult(
        scores.withColumn("is_slow", is_slow), metrics.first().asDict()
    )


def _with_history(runs: DataFrame) -> DataFrame:
    """Deduplicate runs and add manifest features and the transform's history as of submission time."""
    seconds = seconds_between(F.col("submitted_at"), F.col("completed_at"))
    run_features = deduplicate_runs(
        runs,
        *_HISTORY_KEY,
        "submitted_at",
        # Guard against clock skew: a run's outcome cannot be known before it is submitted.
        F.expr(
            "if(completed_at < submitted_at, submitted_at, completed_at) AS known_at"
        ),
        F.expr("status = 'failed' AS failed"),
        F.when(F.col("status") == "succeeded", seconds).alias("seconds"),
        F.expr("rerun_of IS NOT NULL AS is_rerun"),
        F.expr("kind = 'pyspark' AS is_dataframe_step"),
        (~F.col("kind").isin(*TRANSFORM_KINDS)).alias("has_unknown_kind"),
        F.expr("output_mode = 'create' AS creates_table"),
        has_unpinned_input().alias("has_unpinned_input"),
        list_length(F.col("inputs")).alias("input_count"),
    ).withColumn("log_seconds", F.expr("if(seconds > 0, ln(seconds), NULL)"))

    events = run_features.selectExpr(
        "*", "stack(2, submitted_at, false, known_at, true) AS (time, is_outcome)"
    )
    history_aggs = {
        "past_runs": Running("sum", F.expr("int(is_outcome)")),
        "past_failures": Running("sum", F.expr("int(is_outcome AND failed)")),
        "past_timed": Running(
            "sum", F.expr("int(is_outcome AND log_seconds IS NOT NULL)")
        ),
        "past_log_seconds": Running("sum", F.expr("if(is_outcome, log_seconds, NULL)")),
        "last_run": Running(
            "max", F.expr("if(is_outcome, struct(time, run_id, failed), NULL)")
        ),
        "last_timed": Running(
            "max",
            F.expr(
                "if(is_outcome AND seconds > 0, struct(time, run_id, log_seconds), NULL)"
            ),
        ),
    }
    timeline = with_running(
        events.dropna(subset=["time"]),
        _HISTORY_KEY,
        ["time", "is_outcome"],
        history_aggs,
    )
    return timeline.filter("NOT is_outcome")


def _train_test_split(
    runs: DataFrame, cutoff: datetime, features: Sequence[str], label: str
) -> tuple[DataFrame | None, DataFrame]:
    """Split runs into a training set submitted before the cutoff (``None`` if empty) and a test set at or after it.

    Runs known to have finished at or after the cutoff are excluded from training, since their outcomes would leak
    into the earliest predictions.
    """
    is_test = F.col("submitted_at") >= timestamp_literal(cutoff)
    is_train = F.greatest("submitted_at", "known_at") < timestamp_literal(cutoff)
    features_sql = ", ".join(f"coalesce(double({feature}), 0)" for feature in features)
    passthrough_columns = ("run_id", "submitted_at", "known_at", "failed", "seconds")
    examples = runs.selectExpr(
        *passthrough_columns,
        f"array({features_sql}) AS features",
        f"double({label}) AS label",
    )
    examples, observed = materialize_observed(examples, training=F.count_if(is_train))
    train_df = examples.filter(is_train).select(
        array_to_vector(F.col("features")).alias("features"), "label"
    )
    return train_df if observed["training"] else None, examples.filter(is_test)


def _linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the linear predictor as a Column, which supports codegen and avoids sending the model to executors."""
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))
