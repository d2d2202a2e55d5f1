"""Streaming counts, tone and alerts per country. Re-sent lines are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, unix_date, window, year

from tidings.analytics.countries import filter_dated_country_events
from tidings.functions.dates import utc_date, year_month
from tidings.functions.values import (
    conflict_count,
    event_count,
    is_conflict,
    is_non_empty,
    is_finite,
    mean_tone,
)
from tidings.sources.events import parse_flat
from tidings.storage.saved_table import SavedTable
from tidings.streaming.job import (
    FeedJob,
    upsert_streaming_aggregate,
    small_state_conf,
    start,
)

_DAYS_PER_WEEK = 7


def track_daily_counts(
    feed: DataFrame, folder: str, interval: str | None = None
) -> FeedJob:
    """Maintain event count, conflict count and mean tone per country and event date, including all late data."""
    counts = (
        filter_dated_country_events(parse_flat(feed))
        .groupBy("event_date", "country")
        .agg(event_count(), conflict_count(), mean_tone())
    )
    counts_with_year = counts.withColumn("year", year("event_date"))
    return upsert_streaming_aggregate(
        counts_with_year, ["event_date", "country"], "year", folder, interval
    )


def track_sliding_tone(
    feed: DataFrame,
    folder: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    interval: str | None = None,
) -> FeedJob:
    """Maintain mean and minimum tone per country over sliding arrival-time windows, including open windows."""
    tone_stats = (
        parse_flat(feed)
        .filter(is_non_empty("actiongeo_countrycode") & is_finite("avgtone"))
        .groupBy(
            window("arrived_at", window_duration, slide_duration),
            col("actiongeo_countrycode").alias("country"),
        )
        .agg(event_count(), mean_tone(), F.min("avgtone").alias("min_tone"))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "* EXCEPT (window)",
        )
    )
    stats_with_month = tone_stats.withColumn(
        "month", year_month(utc_date("window_start"))
    )
    return upsert_streaming_aggregate(
        stats_with_month, ["window_start", "country"], "month", folder, interval
    )


def track_conflict_alerts(
    feed: DataFrame, country_codes: DataFrame, folder: str, interval: str | None = None
) -> FeedJob:
    """Maintain ``conflict_alerts`` from conflict event counts per actor 1 country and UTC arrival date.

    A late line raises the baseline for the following week and can invalidate an alert, so each batch
    recomputes all alerts from the counts, which have one row per country and day.
    """
    spark = feed.sparkSession
    counts = (
        parse_flat(feed)
        .filter(is_conflict() & is_non_empty("actor1countrycode"))
        .groupBy(
            col("actor1countrycode").alias("country"),
            utc_date("arrived_at").alias("arrival_date"),
        )
        .agg(count("*").alias("conflict_count"))
    )
    table = SavedTable(spark, f"{folder}/table").create(
        conflict_alerts(counts, country_codes).schema
    )
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        lambda all_counts, batch_id: table.replace(
            conflict_alerts(all_counts, country_codes), batch_id
        )
    )
    return FeedJob(
        start(spark, writer, folder, interval, small_state_conf(spark)), table.read
    )


def conflict_alerts(
    counts: DataFrame, country_codes: DataFrame, min_count: int = 2, min_ratio: int = 2
) -> DataFrame:
    """Return days when a country's count reaches ``min_count`` and ``min_ratio`` times its prior-week daily mean."""
    prior_week_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("arrival_date"))
        .rangeBetween(-_DAYS_PER_WEEK, -1)
    )
    daily_count = col("conflict_count")
    country_names = country_codes.select(
        col("actor_country").alias("country"), "country_name"
    )
    return (
        counts.withColumn(
            "prior_week_count",
            coalesce(F.sum(daily_count).over(prior_week_window), lit(0)),
        )
        .filter(
            (daily_count >= min_count)
            & (daily_count * _DAYS_PER_WEEK >= min_ratio * col("prior_week_count"))
        )
        .join(country_names, "country", "left")
        .select(
            "country",
            "arrival_date",
            "country_name",
            "conflict_count",
            "prior_week_count",
        )
    )
