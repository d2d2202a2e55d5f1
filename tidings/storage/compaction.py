"""Compaction of the small files that frequent loads create in a saved table."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from tidings.session import session_settings
from tidings.storage.saved_table import SavedTable, isin_null_safe

# Spark sorts each task's rows by partition before writing, unless the writer limit exceeds what the task needs.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def file_counts(table: SavedTable) -> DataFrame:
    """Return each partition's ``row_count``, ``file_count`` and ``max_file_rows`` (the most rows in any one file)."""
    partition_col = table.partition_by
    file_row_counts = table.read().groupBy(partition_col, "_metadata.file_name").count()
    return file_row_counts.groupBy(partition_col).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("file_count"),
        F.max("count").alias("max_file_rows"),
    )


def compact(table: SavedTable, rows_per_file: int = 1_000_000) -> list[int | None]:
    """Rewrite partitions that have a file exceeding ``rows_per_file``, or more than twice as many files as needed.

    Returns the rewritten partition values. Compaction is idempotent and leaves row contents and other partitions
    unchanged. Each task streams about one file's worth of rows, sorting them only if the table has a ``lookup_key``.
    """
    if rows_per_file < 1:
        raise ValueError(
            f"a file must be allowed at least one row, not {rows_per_file}"
        )
    partition_col = table.partition_by
    min_files = ceil(col("row_count") / rows_per_file)
    needs_compaction = (col("max_file_rows") > rows_per_file) | (
        col("file_count") > 2 * min_files
    )
    row_counts = dict(
        file_counts(table)
        .filter(needs_compaction)
        .select(partition_col, "row_count")
        .collect()
    )
    if not row_counts:
        return []

    # Hash each partition's rows into one bucket per output file, with one task per bucket.
    buckets = {
        value: math.ceil(row_count / rows_per_file)
        for value, row_count in row_counts.items()
    }
    offsets = dict(zip(buckets, itertools.accumulate(buckets.values(), initial=0)))
    salt = xxhash64("_metadata.file_name", "_metadata.row_index")
    bucket = _lookup_by_partition(partition_col, offsets) + pmod(
        salt, _lookup_by_partition(partition_col, buckets)
    )
    df = (
        table.read()
        .filter(isin_null_safe(partition_col, row_counts))
        .withColumn("_lane", bucket.cast("int"))
    )
    repartitioned = df.repartitionById(sum(buckets.values()), "_lane").drop("_lane")
    with session_settings(table.spark, _CONCURRENT_WRITER_CONF):
        table.replace_partitions(
            repartitioned, row_counts.__contains__, rows_per_file=rows_per_file
        )
    return list(row_counts)


def _lookup_by_partition(partition_col: str, mapping: dict[int | None, int]) -> Column:
    map_col = create_map(
        *(lit(item) for key, value in mapping.items() for item in (str(key), value))
    )
    return map_col[coalesce(col(partition_col).cast("string"), lit(str(None)))]
