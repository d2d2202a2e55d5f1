"""Sessionize material conflict reports into bursts per country pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    make_dt_interval,
    unix_seconds,
)

from tidings.functions.dates import utc_date, year_month
from tidings.functions.values import (
    event_count,
    is_non_empty,
    is_material_conflict,
    mention_sum,
)
from tidings.sources.events import parse_flat
from tidings.storage.saved_table import SavedTable
from tidings.streaming.job import FeedJob, apply_batches_exactly_once

_COUNTRY_PAIR_KEYS = ["source_country", "target_country"]


def track_conflict_bursts(
    feed: DataFrame, folder: str, gap_hours: int = 6, interval: str | None = None
) -> FeedJob:
    """Maintain one row per burst: a session of a country pair's reports with no arrival gap above ``gap_hours``.

    The table serves as the state and is partitioned by the month in which a burst ends. Each batch is merged
    with the partitions it could affect, so an out-of-order line can still extend a burst or merge two. Spark's
    session windows would either require a watermark or rewrite every burst in every batch.
    """
    gap = make_dt_interval(lit(0), lit(gap_hours))
    reports = (
        parse_flat(feed)
        .filter(
            is_material_conflict()
            & is_non_empty("actor1countrycode")
            & is_non_empty("actor2countrycode")
        )
        .select("actor1countrycode", "actor2countrycode", "arrived_at", "nummentions")
        .toDF(*_COUNTRY_PAIR_KEYS, "arrived_at", "nummentions")
    )
    schema = _merge(_preaggregate_by_time_bucket(reports, gap_hours), gap).schema
    table = SavedTable(feed.sparkSession, f"{folder}/table", "month").create(schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_intervals = _preaggregate_by_time_bucket(batch_df, gap_hours).persist()
        try:
            first_month = new_intervals.agg(
                year_month(utc_date(F.min("first_arrival") - gap))
            ).first()[0]
            if first_month is not None:
                existing_bursts = (
                    table.read().filter(col("month") >= first_month).drop("month")
                )
                bursts = _merge(new_intervals.unionByName(existing_bursts), gap)
                table.replace_partitions(
                    bursts, lambda month: month >= first_month, batch_id
                )
        finally:
            new_intervals.unpersist()

    return FeedJob(
        apply_batches_exactly_once(reports, table, merge_batch, folder, interval),
        lambda: table.read().drop("month"),
    )


def _preaggregate_by_time_bucket(reports: DataFrame, gap_hours: int) -> DataFrame:
    """Aggregate by country pair and gap-sized time bucket to reduce skew. Each group always falls in one burst."""
    time_bucket = floor(unix_seconds("arrived_at") / (gap_hours * 3600))
    arrival_bounds = [
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    ]
    return (
        reports.groupBy(*_COUNTRY_PAIR_KEYS, time_bucket.alias("slot"))
        .agg(*arrival_bounds, event_count(), mention_sum())
        .drop("slot")
    )


def _merge(intervals: DataFrame, gap: Column) -> DataFrame:
    """Merge each country pair's intervals that overlap or are at most ``gap`` apart."""
    pair_window = Window.partitionBy(*_COUNTRY_PAIR_KEYS).orderBy(
        "first_arrival", "last_arrival"
    )
    max_previous_end = F.max("last_arrival").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "starts_anew", col("first_arrival") - max_previous_end > gap
        )
        .withColumn("burst", count_if("starts_anew").over(pair_window))
        .groupBy(*_COUNTRY_PAIR_KEYS, "burst")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("event_count").alias("event_count"),
            F.sum("mention_sum").alias("mention_sum"),
        )
        .drop("burst")
        .withColumn("month", year_month(utc_date("last_arrival")))
    )
