"""Shared model utilities: the backtest result type, feature preparation and evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
)

from tidings.functions.values import null_if_not_finite
from tidings.operators.partitions import with_range_slice
from tidings.storage.scratch import materialize


@dataclass(frozen=True)
class BacktestResult:
    """Held-out rows with their predictions, and one row of ``quality`` metrics per predictor."""

    predictions: DataFrame
    quality: DataFrame


def clamp_feature(col_name: str, low: float, high: float, default: float) -> Column:
    """Clamp a numeric feature to ``[low, high]``, replacing null and non-finite values with ``default``."""
    return least(
        greatest(coalesce(null_if_not_finite(col_name), lit(default)), lit(low)),
        lit(high),
    )


def build_feature_stages(
    categorical_cols: Sequence[str], numeric_cols: Sequence[str], num_buckets: int
) -> list[Transformer]:
    """Return the stages that build ``features``. Hashing needs no vocabulary, so it handles null and unseen codes."""
    return [
        FeatureHasher(
            inputCols=list(categorical_cols),
            categoricalCols=list(categorical_cols),
            outputCol="categories",
            numFeatures=num_buckets,
        ),
        VectorAssembler(inputCols=["categories", *numeric_cols], outputCol="features"),
    ]


def with_group_mean(
    df: DataFrame, training: DataFrame, group_key: str, global_mean: float
) -> DataFrame:
    """Add ``baseline``: the training mean of ``label`` per ``group_key``, or ``global_mean`` for null or unseen keys."""
    means = training.groupBy(group_key).agg(avg("label").alias("baseline"))
    return df.join(means, group_key, "left").fillna({"baseline": global_mean})


def compute_rmse(
    df: DataFrame, label_col: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Return ``(predictor, row_count, rmse)`` for each prediction column, over rows with a finite label."""
    error = col("prediction") - null_if_not_finite(label_col)
    return (
        _unpivot_predictions(df, label_col, predictors)
        .groupBy("predictor")
        .agg(count(error).alias("row_count"), sqrt(avg(error * error)).alias("rmse"))
    )


def compute_roc_auc(
    df: DataFrame, label_col: str, predictors: Mapping[str, str]
) -> DataFrame:
    """Return ``(predictor, row_count, auc)`` for each probability column, counting ties as 0.5.

    Rows are grouped by exact probability, and the cumulative sum is computed over ordered range slices.
    """
    counts = (
        _unpivot_predictions(df, label_col, predictors)
        .groupBy("predictor", "prediction")
        .agg(
            count_if(label_col).cast("double").alias("yes"),
            count_if(~col(label_col)).cast("double").alias("no"),
        )
    )
    sliced_counts = with_range_slice(
        materialize(counts, "scores"), ["predictor", "prediction"]
    )
    negatives_before_slice = F.sum("no").over(
        Window.partitionBy("predictor").orderBy("slice")
    ) - col("no")
    slice_totals = sliced_counts.groupBy("predictor", "slice").agg(
        F.sum("no").alias("no")
    )
    running_negatives = (
        F.sum("no").over(Window.partitionBy("predictor", "slice").orderBy("prediction"))
        - col("no") / 2
    )
    return (
        sliced_counts.join(
            slice_totals.select(
                "predictor", "slice", negatives_before_slice.alias("earlier")
            ),
            ["predictor", "slice"],
        )
        .withColumn("wins", col("yes") * (col("earlier") + running_negatives))
        .groupBy("predictor")
        .agg(
            F.sum(col("yes") + col("no")).cast("bigint").alias("row_count"),
            try_divide(F.sum("wins"), F.sum("yes") * F.sum("no")).alias("auc"),
        )
    )


def _unpivot_predictions(
    df: DataFrame, label_col: str, predictors: Mapping[str, str]
) -> DataFrame:
    predictions = [
        col(column).cast("double").alias(name) for name, column in predictors.items()
    ]
    return df.unpivot(label_col, predictions, "predictor", "prediction")
