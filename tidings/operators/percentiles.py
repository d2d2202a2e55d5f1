"""Exact and approximate quantiles per group, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    exists,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from tidings.operators.partitions import merge_salt, with_range_slice

# A KLL sketch of this size has a normalized rank error below 0.1%.
_SKETCH_SIZE = 4096


def exact_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    probabilities: Mapping[str, float],
    slice_count: int | None = None,
) -> DataFrame:
    """Return each group's ``value_count`` and one linearly interpolated percentile per entry in ``probabilities``.

    Spark's ``percentile`` holds all of a group's distinct values in one task. This instead range-partitions
    the value counts into slices and sorts only the slices that contain a target rank.
    """
    value_counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(group_col, value_col)
        .agg(count("*").alias("copies"))
    )
    sliced_df = with_range_slice(value_counts_df, [group_col, value_col], slice_count)

    group_window = Window.partitionBy(group_col).orderBy("slice")
    slice_stats_df = (
        sliced_df.groupBy(group_col, "slice")
        .agg(F.sum("copies").alias("size"))
        .select(
            col(group_col).alias("slice_group"),
            col("slice").alias("slice_number"),
            "size",
            (F.sum("size").over(group_window) - col("size")).alias("slice_start"),
            F.sum("size").over(Window.partitionBy(group_col)).alias("value_count"),
        )
    )
    positions = {
        name: probability * (col("value_count") - 1)
        for name, probability in probabilities.items()
    }
    target_ranks = array(
        *(
            round_fn(position)
            for position in positions.values()
            for round_fn in (floor, ceil)
        )
    )
    target_slices_df = slice_stats_df.filter(
        exists(target_ranks, lambda rank: _contains_rank("slice_start", "size", rank))
    )

    join_condition = col(group_col).eqNullSafe(col("slice_group")) & (
        col("slice") == col("slice_number")
    )
    slice_window = Window.partitionBy(group_col, "slice").orderBy(value_col)
    start_rank = col("slice_start") + F.sum("copies").over(slice_window) - col("copies")
    ranked_df = sliced_df.join(target_slices_df, join_condition).withColumn(
        "start", start_rank
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(
                when(
                    _contains_rank("start", "copies", round_fn(position)),
                    col(value_col),
                )
            )
            for round_fn in (floor, ceil)
        )
        return lower + (position - floor(position)) * (upper - lower)

    return ranked_df.groupBy(group_col, "value_count").agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def approx_quantiles(
    df: DataFrame, group_col: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's exact ``value_count`` and one approximate quantile per entry in ``probabilities``.

    Each estimate is a value that occurs in the group. Runs in a single pass and shuffles only sketches.
    """
    partial_sketches_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(group_col, merge_salt())
        .agg(
            count("*").alias("copies"),
            kll_sketch_agg_double(value_col, _SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketches_df = partial_sketches_df.groupBy(group_col).agg(
        F.sum("copies").alias("value_count"),
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
    )
    estimates = (
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in probabilities.items()
    )
    return merged_sketches_df.select(group_col, "value_count", *estimates)


def _contains_rank(start_col: str, length_col: str, rank: Column) -> Column:
    return (col(start_col) <= rank) & (rank < col(start_col) + col(length_col))
