"""Parquet output."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, when

from tidings.functions.fields import quoted
from tidings.session import session_settings
from tidings.storage.folder import escape_glob

ROWS_PER_LOOKUP_GROUP = 250_000
# A lookup probes each row group's Bloom filter once per id, so the false positive rate per probe must be low.
_BLOOM_FILTER_FPP = 1e-4

MAX_OPEN_FILES = 64
# Limit memory use: every open file buffers one page per column.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.size": 64 << 10,
    "parquet.page.row.count.limit": 4000,
}
# Rows take more space in a shuffle, so shuffling would also spread one scan task's rows over several files.
_FILES_PER_TASK = 8


@dataclass(frozen=True)
class QuarantineSplit:
    """The clean and quarantined rows produced by a validation check."""

    clean: DataFrame
    quarantine: DataFrame


def save_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows to a new directory and return a DataFrame that reads them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    saved_df = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
    return (
        saved_df.select([quoted(name) for name in rows.columns])
        if partition_by
        else saved_df
    )


def is_clustered_by(rows: DataFrame, column: str) -> bool:
    """Return whether tasks hold so few distinct values that partitioning by ``column`` needs no shuffle to avoid small files.

    This scans the column once, so it is intended for rows read directly from a saved table.
    """
    files_per_task_df = (
        rows.select(spark_partition_id().alias("task"), column)
        .distinct()
        .groupBy("task")
        .count()
    )
    num_tasks, total_files, max_files = files_per_task_df.agg(
        count("*"), F.sum("count"), F.max("count")
    ).first()
    # Exclude the task with the most files: small partitions are packed into it and would get one file each anyway.
    return not num_tasks or (
        max_files <= MAX_OPEN_FILES
        and total_files - max_files <= _FILES_PER_TASK * num_tasks
    )


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    lookup_key: str | None = None,
    rows_per_file: int | None = None,
    grouped: bool = False,
) -> None:
    """Write a table's data files to a new directory.

    Small partitions get one file each, and large ones are spread across many tasks. With ``rows_per_file``, the existing
    DataFrame partitioning is kept instead. With a ``lookup_key``, each file is sorted by that key so that its row
    groups and pages cover narrow ranges, and each row group gets a Bloom filter.

    Set ``grouped`` if each task holds rows from only a few partitions. Rows are then streamed to their files without a
    shuffle or sort, unless there is a ``lookup_key``, whose sort needs the shuffle to keep tasks small.
    """
    use_concurrent_writers = grouped and not lookup_key
    if partition_by and not rows_per_file and not use_concurrent_writers:
        rows = rows.hint("rebalance", partition_by)
    options = {"maxRecordsPerFile": rows_per_file or 0} | (
        _SMALL_PAGE_OPTIONS if use_concurrent_writers else {}
    )
    if lookup_key:
        rows = rows.sortWithinPartitions(*filter(None, [partition_by, lookup_key]))
        options |= {
            "parquet.block.row.count.limit": ROWS_PER_LOOKUP_GROUP,
            f"parquet.enable.dictionary#{lookup_key}": False,
            f"parquet.bloom.filter.enabled#{lookup_key}": True,
            f"parquet.bloom.filter.fpp#{lookup_key}": _BLOOM_FILTER_FPP,
            # Parquet stores the smallest sufficient candidate, so a year with few rows avoids a megabyte-sized filter.
            "parquet.bloom.filter.adaptive.enabled": True,
            f"parquet.bloom.filter.candidates.number#{lookup_key}": 9,
        }
    with session_settings(
        rows.sparkSession,
        _concurrent_writer_conf(rows.sparkSession) if use_concurrent_writers else {},
    ):
        rows.write.options(**options).parquet(path, partitionBy=partition_by)


def save_with_quarantine(
    rows: DataFrame,
    is_clean: Column,
    path: str,
    clean_columns: Sequence[str],
    quarantine_columns: Sequence[str],
) -> QuarantineSplit:
    """Write each row to either the ``outcome=clean`` or the ``outcome=quarantine`` partition.

    Both are written in a single pass and commit, so every row ends up in exactly one of them. Columns
    needed only by the other partition are stored as null, which takes no space.
    """

    def build_column_expr(name: str) -> str:
        if name in clean_columns and name in quarantine_columns:
            return quoted(name)
        outcome = "clean" if name in clean_columns else "quarantine"
        return (
            f"CASE WHEN outcome = '{outcome}' THEN {quoted(name)} END AS {quoted(name)}"
        )

    labeled_df = rows.withColumn(
        "outcome", when(is_clean, "clean").otherwise("quarantine")
    )
    column_names = dict.fromkeys([*clean_columns, *quarantine_columns])
    saved_df = save_parquet(
        labeled_df.selectExpr(*map(build_column_expr, column_names), "outcome"),
        path,
        ["outcome"],
    )
    return QuarantineSplit(
        saved_df.filter("outcome = 'clean'").selectExpr(*map(quoted, clean_columns)),
        saved_df.filter("outcome = 'quarantine'").selectExpr(
            *map(quoted, quarantine_columns)
        ),
    )


def _concurrent_writer_conf(spark: SparkSession) -> dict[str, str]:
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return {
        # Spark sorts each task's rows by partition first, unless the writer limit exceeds the number of files it needs.
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1),
        # A scan task usually gets far more rows than a post-shuffle task, and here its open writers buffer them all.
        "spark.sql.files.maxPartitionBytes": str(math.ceil(max_partition_bytes / 4)),
    }
