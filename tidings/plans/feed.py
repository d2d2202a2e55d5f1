"""Streaming plans for the daily feed. Each processes all available data and returns its result table.

When rerun with the same ``output``, a plan resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.plans.common import resolve_output_folder
from tidings.sources.data_folder import read_table, stream_table
from tidings.streaming.bursts import track_conflict_bursts
from tidings.streaming.countries import (
    track_conflict_alerts,
    track_daily_counts,
    track_sliding_tone,
)
from tidings.streaming.dedupe import dedupe_feed_lines
from tidings.streaming.top_tone import track_top_tone


def stream_drop_resent_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate feed lines, regardless of how often or how late they are resent."""
    events_df = dedupe_feed_lines(
        _read_daily_stream(spark, data_dir),
        resolve_output_folder(spark, output, "distinct_lines"),
    ).finish()
    return events_df.select(
        "eventid",
        "eventday",
        "actor1code",
        "actor2code",
        "eventcode",
        "nummentions",
        "avgtone",
        "sourceurl",
    )


def stream_daily_country_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running counts per event date and country, including late-arriving events."""
    return track_daily_counts(
        _read_daily_stream(spark, data_dir),
        resolve_output_folder(spark, output, "daily_counts"),
    ).finish()


def stream_sliding_tone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each country's tone over a 24-hour window that slides every six hours."""
    return track_sliding_tone(
        _read_daily_stream(spark, data_dir),
        resolve_output_folder(spark, output, "sliding_tone"),
    ).finish()


def stream_top_tone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running list of the top ten events by tone."""
    return track_top_tone(
        _read_daily_stream(spark, data_dir),
        resolve_output_folder(spark, output, "top_tone"),
    ).finish()


def stream_conflict_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize material conflict events into bursts per country pair, using a six-hour inactivity gap."""
    return track_conflict_bursts(
        _read_daily_stream(spark, data_dir),
        resolve_output_folder(spark, output, "bursts"),
    ).finish()


def stream_conflict_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert when a country's daily conflict event count reaches twice its daily baseline for the past week."""
    country_codes_df = read_table(spark, data_dir, "country_codes")
    return track_conflict_alerts(
        _read_daily_stream(spark, data_dir),
        country_codes_df,
        resolve_output_folder(spark, output, "alerts"),
    ).finish()


def _read_daily_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "daily_lines")
