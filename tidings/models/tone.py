"""Predict an event's tone from its action type, location and year."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tidings.functions.values import is_finite
from tidings.models.common import (
    BacktestResult,
    clamp_feature,
    build_feature_stages,
    compute_rmse,
    with_group_mean,
)
from tidings.schema import FIRST_YEAR

_CATEGORICAL_FEATURES = ["quadclass", "eventrootcode", "actiongeo_countrycode"]
_NUMERIC_FEATURES = ["impact", "decades"]
# Regularisation strength: the coefficient of a code with about this many rows is shrunk by half.
_PRIOR_ROWS = 25


def backtest_tone_model(
    events: DataFrame, model_path: str, last_training_year: int = 2011
) -> BacktestResult:
    """Train on the years up to ``last_training_year``, save the model, and score later years with the saved copy.

    The model is a ridge regression, solved in one pass. The baseline is the mean tone for the
    row's ``quadclass``. With no training rows, no model is fitted and every prediction is 0.
    """
    train_events = events.filter(
        (col("eventyear") <= last_training_year) & is_finite("avgtone")
    )
    training = _with_features(train_events).select(
        *_CATEGORICAL_FEATURES,
        *_NUMERIC_FEATURES,
        clamp_feature("avgtone", -100, 100, 0).alias("label"),
    )
    test_events = events.filter(col("eventyear") > last_training_year)

    row_count, mean_tone = training.agg(
        count("*"), coalesce(avg("label"), lit(0.0))
    ).first()
    if row_count:
        regression = LinearRegression(
            solver="normal", regParam=_PRIOR_ROWS / row_count, standardization=False
        )
        Pipeline(
            stages=[
                *build_feature_stages(_CATEGORICAL_FEATURES, _NUMERIC_FEATURES, 512),
                regression,
            ]
        ).fit(training).save(model_path)
        predictions = predict_tone(test_events, model_path)
    else:
        predictions = test_events.withColumn("predicted_tone", lit(0.0))

    with_baseline = with_group_mean(predictions, training, "quadclass", mean_tone)
    predictors = {"model": "predicted_tone", "mean_of_class": "baseline"}
    return BacktestResult(
        predictions, compute_rmse(with_baseline, "avgtone", predictors)
    )


def predict_tone(events: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_tone`` from a saved model. Predictions are always finite and do not depend on ``avgtone``."""
    scored = PipelineModel.load(model_path).transform(_with_features(events))
    return scored.select(*events.columns, col("prediction").alias("predicted_tone"))


def _with_features(events: DataFrame) -> DataFrame:
    decades = (clamp_feature("eventyear", FIRST_YEAR, 2030, 2000) - 2000) / 10
    return events.withColumns(
        {"impact": clamp_feature("goldsteinscale", -10, 10, 0), "decades": decades}
    )
