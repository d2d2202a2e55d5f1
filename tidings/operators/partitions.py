"""Helpers for partition sizing, range partitioning and salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tidings.storage.scratch import materialize

_MERGE_SALT_BUCKETS = 128


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a partition count for narrow rows, targeting at most two million each and avoiding tiny partitions."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / 50_000)
    )
    return max(useful_parallelism, math.ceil(row_count / 2_000_000), 1)


def with_range_slice(
    df: DataFrame, order_by: Sequence[Column | str], slice_count: int | None = None
) -> DataFrame:
    """Range-partition the rows into slices of roughly equal size and add the partition ID as ``slice``.

    Window partitions over ``(key, slice)`` stay bounded regardless of key skew. The result is materialized
    because range boundaries are sampled and could change if recomputed after an executor is lost.
    """
    partitioned_df = (
        df.repartitionByRange(slice_count, *order_by)
        if slice_count
        else df.repartitionByRange(*order_by)
    )
    return materialize(
        partitioned_df.withColumn("slice", spark_partition_id()), "slices"
    )


def merge_salt() -> Column:
    """Return a salt column to use as an extra grouping key when merging sketches in two stages.

    Every scan task emits one sketch per group. Without a salt, a single reducer would fetch all of a
    group's sketches, potentially from a million tasks.
    """
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")
