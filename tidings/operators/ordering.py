"""Global sorting and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    regexp_extract,
)

from tidings.sinks.parquet import save_parquet

_MAX_BROADCAST_FILES = 1_000_000


def save_sorted(
    df: DataFrame, order_by: Sequence[Column | str], path: str, position_col: str
) -> DataFrame:
    """Write globally sorted Parquet files and return the rows with their 1-based positions.

    A row's position is its index within its file plus the row count of all preceding files, which
    avoids numbering the whole table in one task. ``df`` should be a stored table, so that retries
    read the same data.
    """
    # Range partitioning sends equal keys to one partition. A unique tiebreaker lets it split skewed keys.
    sorted_df = (
        df.withColumn("_tie", monotonically_increasing_id())
        .orderBy(*order_by, "_tie")
        .drop("_tie")
    )
    saved_df = save_parquet(sorted_df, path)
    indexed_df = saved_df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )

    partition_id, file_index = (
        regexp_extract("_file", r"\Apart-(\d+)-.*[-.]c(\d+)\.", group).cast("int")
        for group in (1, 2)
    )
    file_window = Window.orderBy(partition_id, file_index).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = (
        indexed_df.groupBy("_file")
        .count()
        .select(
            "_file", (F.sum("count").over(file_window) - col("count")).alias("_offset")
        )
    )
    if len(saved_df.inputFiles()) <= _MAX_BROADCAST_FILES:
        offsets_df = broadcast(offsets_df)
    position = col("_offset") + col("_row") + 1
    return indexed_df.join(offsets_df, "_file").select(
        position.alias(position_col), *df.columns
    )
