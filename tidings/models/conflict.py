"""Classify events as conflict or cooperation using only actor, location and media tone features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tidings.functions.values import is_conflict, is_cooperation
from tidings.models.common import (
    BacktestResult,
    compute_roc_auc,
    clamp_feature,
    build_feature_stages,
    with_group_mean,
)

_CATEGORICAL_FEATURES = [
    "actor1type1code",
    "actor2type1code",
    "actor1countrycode",
    "actor2countrycode",
    "actiongeo_countrycode",
]
_NUMERIC_FEATURES = ["tone"]
# Regularisation strength, expressed in rows. Shrinks the coefficients of rare codes.
_PRIOR_ROWS = 5


def backtest_conflict_classifier(
    events: DataFrame,
    model_path: str,
    last_training_year: int = 2011,
    max_iterations: int = 500,
) -> BacktestResult:
    """Train on the years up to ``last_training_year``, save the model, and score later years with the saved copy.

    The model is a logistic regression whose features exclude the event's action codes. The baseline is
    the conflict rate for the first actor's role. If the training data lacks either class, no model is
    fitted and every probability is the training conflict rate (0.5 with no training rows). If training
    does not converge within ``max_iterations``, raises ``RuntimeError`` without saving the model.
    """
    labelled = events.filter(is_conflict() | is_cooperation()).withColumn(
        "is_conflict", is_conflict()
    )
    train_events = labelled.filter(col("eventyear") <= last_training_year)
    training = _with_features(train_events).select(
        *_CATEGORICAL_FEATURES,
        *_NUMERIC_FEATURES,
        col("is_conflict").cast("double").alias("label"),
    )
    test_events = labelled.filter(col("eventyear") > last_training_year)

    row_count, conflict_rate = training.agg(
        count("*"), coalesce(avg("label"), lit(0.5))
    ).first()
    if row_count and 0 < conflict_rate < 1:
        regression = LogisticRegression(
            family="binomial",
            regParam=_PRIOR_ROWS / row_count,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
        )
        model = Pipeline(
            stages=[
                *build_feature_stages(_CATEGORICAL_FEATURES, _NUMERIC_FEATURES, 4096),
                regression,
            ]
        ).fit(training)
        if model.stages[-1].summary.totalIterations >= max_iterations:
            raise RuntimeError(
                f"the classifier has not converged after {max_iterations} iterations"
            )
        model.save(model_path)
        predictions = predict_conflict(test_events, model_path)
    else:
        predictions = test_events.withColumn("conflict_probability", lit(conflict_rate))

    with_baseline = with_group_mean(
        predictions, training, "actor1type1code", conflict_rate
    )
    predictors = {"model": "conflict_probability", "rate_of_role": "baseline"}
    return BacktestResult(
        predictions, compute_roc_auc(with_baseline, "is_conflict", predictors)
    )


def predict_conflict(events: DataFrame, model_path: str) -> DataFrame:
    """Add ``conflict_probability`` from a saved model."""
    scored = PipelineModel.load(model_path).transform(_with_features(events))
    return scored.select(
        *events.columns, vector_to_array("probability")[1].alias("conflict_probability")
    )


def _with_features(events: DataFrame) -> DataFrame:
    return events.withColumn("tone", clamp_feature("avgtone", -100, 100, 0))
