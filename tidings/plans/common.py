"""Shared helpers for plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.sinks.raw_files import write_single_files
from tidings.sources.data_folder import read_table
from tidings.storage.scratch import new_scratch_path


def world_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored flat events table."""
    return read_table(spark, data_dir, "world_events")


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return the ``output`` folder if provided, otherwise a new path in the shared scratch folder."""
    return output.rstrip("/") if output else new_scratch_path(spark, label)


def raw_folder(
    spark: SparkSession, data_dir: str, table_name: str = "event_lines"
) -> str:
    """Restore a table of archived lines to its original plain-text and gzip files, and return their folder."""
    return write_single_files(
        read_table(spark, data_dir, table_name), new_scratch_path(spark, table_name)
    )
