"""Forecast next month's conflict count for each country."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    sequence,
    var_pop,
    when,
)

from tidings.analytics.conflict import monthly_conflict
from tidings.functions.dates import month_start
from tidings.models.common import BacktestResult, compute_rmse
from tidings.storage.scratch import materialize_and_measure

# Each feature is the trailing mean count over this many months before the forecast month.
_LOOKBACK_MONTHS = {"last_month": 1, "last_year": 12, "last_three_years": 36}


def backtest_conflict_forecast(
    events: DataFrame, test_year: int = 2013
) -> BacktestResult:
    """Forecast every month of ``test_year``, one month ahead, for each country with conflict before that year.

    The model is a linear combination of last month's count and longer-term moving averages. One set of weights
    is fitted across all countries and earlier months: sparse data favours the averages, and dense data the
    latest count. The baselines are last month's count and last year's mean.
    """
    first_test_month = test_year * 12
    last_test_month = test_year * 12 + 11
    is_training = col("month") < first_test_month
    panel, metrics = materialize_and_measure(
        _build_monthly_panel(
            monthly_conflict(events), first_test_month, last_test_month
        ),
        count_if(is_training & (col("last_three_years") > 0)).alias("informative"),
        var_pop(when(is_training, col("actual_count"))).alias("variance"),
    )

    if metrics["informative"] and metrics["variance"]:
        training = VectorAssembler(
            inputCols=list(_LOOKBACK_MONTHS), outputCol="features"
        ).transform(panel.filter(is_training))
        regression = LinearRegression(
            labelCol="actual_count", solver="normal", fitIntercept=False, regParam=1e-4
        )
        weights = regression.fit(training).coefficients
        forecast = sum(
            float(weight) * col(name) for weight, name in zip(weights, _LOOKBACK_MONTHS)
        )
    else:
        forecast = col("last_year")

    predictions = panel.filter(col("month") >= first_test_month).withColumn(
        "forecast_count", greatest(forecast, lit(0.0))
    )
    predictors = {
        "model": "forecast_count",
        "previous_month": "last_month",
        "previous_year_mean": "last_year",
    }
    return BacktestResult(
        predictions.select(
            "country",
            month_start("month").alias("month_start"),
            "actual_count",
            "forecast_count",
        ),
        compute_rmse(predictions, "actual_count", predictors),
    )


def _build_monthly_panel(
    counts: DataFrame, first_test_month: int, last_test_month: int
) -> DataFrame:
    """Return counts and features for every month from each country's first conflict to the end of the test period."""
    first_months = (
        counts.groupBy("country")
        .agg(F.min("month").alias("since"))
        .filter(col("since") < first_test_month)
    )
    months = first_months.select(
        "country", explode(sequence("since", lit(last_test_month))).alias("month")
    )
    series = months.join(counts, ["country", "month"], "left").select(
        "country", "month", coalesce("conflict_count", lit(0)).alias("actual_count")
    )
    window = Window.partitionBy("country").orderBy("month")
    rolling_sums = {
        span: F.sum("actual_count").over(window.rowsBetween(-span, -1))
        for span in _LOOKBACK_MONTHS.values()
    }
    return series.withColumns(
        {
            name: coalesce(rolling_sums[span], lit(0)) / span
            for name, span in _LOOKBACK_MONTHS.items()
        }
    )
