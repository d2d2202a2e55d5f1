"""Data quality checks for the raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.ingest import audit
from tidings.plans.common import resolve_output_folder, raw_folder
from tidings.sources.data_folder import read_table
from tidings.sources.events import parse_flat
from tidings.sources.raw_files import scan_folder, scan_folders


def check_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each archive in full before extraction to identify those that must be downloaded again."""
    return audit.check_archives(read_table(spark, data_dir, "event_archives"))


def daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of late-arriving and duplicate lines in each daily feed file."""
    return audit.feed_health(read_table(spark, data_dir, "daily_lines"))


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the plain-text and gzip files together and report the skew in line counts across files."""
    return audit.report_file_skew(scan_folder(spark, raw_folder(spark, data_dir)))


def rebalance_load(
    spark: SparkSession, data_dir: str, output: str | None = None, chunk_count: int = 32
) -> DataFrame:
    """Rewrite the raw files as evenly sized gzip chunks to avoid straggler tasks in later loads."""
    lines_df = scan_folder(spark, raw_folder(spark, data_dir))
    return audit.rebalance_lines(
        lines_df, resolve_output_folder(spark, output, "chunks"), chunk_count
    )


def period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing periods, duplicate files and lines stored under the wrong period."""
    return audit.period_coverage(read_table(spark, data_dir, "event_lines"))


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the 57-field historical files with the 58-field daily files and compare the sources by year."""
    folders = {
        "back": raw_folder(spark, data_dir, "event_lines"),
        "daily": raw_folder(spark, data_dir, "daily_lines"),
    }
    return audit.compare_sources(
        parse_flat(scan_folders(spark, folders)),
        {"back": "back_rows", "daily": "daily_rows"},
    )


def loader_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the flat loader's nulls and the nested loader's zero defaults affect each numeric field."""
    return audit.compare_loaders(
        read_table(spark, data_dir, "event_lines").select("line")
    )


def format_size_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the storage size of the same events as text, gzip, JSON Lines and Parquet."""
    lines_df = read_table(spark, data_dir, "event_lines").select("line")
    return audit.compare_formats(
        lines_df, resolve_output_folder(spark, output, "formats")
    )
