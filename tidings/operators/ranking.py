"""Global and per-group top-N and row numbering, without sorting all rows in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tidings.operators.partitions import with_range_slice


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1. Only each partition's local top rows are merged."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit before the shuffle, so a skewed group shuffles at most ``limit`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def number_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    slice_count: int | None = None,
) -> DataFrame:
    """Assign 1-based row numbers within groups too large for a single task. Grouping keys must not be null."""
    sliced_df = with_range_slice(df, [*group_cols, *order_by], slice_count)
    slice_offset = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    ) - col("count")
    offsets_df = (
        sliced_df.groupBy(*group_cols, "slice")
        .count()
        .select(*group_cols, "slice", slice_offset.alias("_offset"))
    )
    rank_in_slice = row_number().over(
        Window.partitionBy(*group_cols, "slice").orderBy(*order_by)
    )
    return sliced_df.join(offsets_df, [*group_cols, "slice"]).select(
        *df.columns, (col("_offset") + rank_in_slice).alias(rank_col)
    )
