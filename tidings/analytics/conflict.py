"""Conflict analytics: spike detection, episode sessionization and response delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from tidings.analytics.countries import (
    filter_cross_country_events,
    filter_dated_country_events,
)
from tidings.functions.dates import date_from_number, month_number, month_start
from tidings.functions.values import is_conflict, is_material_conflict

_BASELINE_MONTHS = 12


def monthly_conflict(events: DataFrame) -> DataFrame:
    """Return ``(country, month, conflict_count)`` for months with conflict. ``month`` is a ``month_number`` index."""
    conflicts = filter_dated_country_events(events.filter(is_conflict()))
    return conflicts.groupBy("country", month_number("event_date").alias("month")).agg(
        F.count("*").alias("conflict_count")
    )


def detect_spikes(
    events: DataFrame, min_count: int = 3, min_ratio: int = 3
) -> DataFrame:
    """Return the months where a country's conflict count is at least ``min_ratio`` times its prior 12-month mean.

    Months without conflict count as 0 in the baseline. ``z_score`` is null if the baseline has zero variance.
    """
    months = _BASELINE_MONTHS
    baseline_window = (
        Window.partitionBy("country").orderBy("month").rangeBetween(-months, -1)
    )
    # Use exact integer sums so that a constant baseline has a variance of exactly 0.
    count = col("conflict_count").cast("decimal(15, 0)")
    baselines = monthly_conflict(events).withColumns(
        {
            "sum": coalesce(F.sum(count).over(baseline_window), lit(0)).cast(
                "decimal(17, 0)"
            ),
            "squares": coalesce(
                F.sum(count * count).over(baseline_window), lit(0)
            ).cast("decimal(33, 0)"),
        }
    )
    mean = col("sum").cast("double") / months
    variance = (months * col("squares") - col("sum") * col("sum")).cast("double") / (
        months * (months - 1)
    )
    return baselines.filter(
        (count >= min_count) & (months * count >= min_ratio * col("sum"))
    ).select(
        "country",
        month_start("month").alias("month_start"),
        "conflict_count",
        mean.alias("baseline_mean"),
        sqrt(variance).alias("baseline_sd"),
        try_divide(col("conflict_count") - mean, sqrt(variance)).alias("z_score"),
    )


def sessionize_episodes(events: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Group each country's material conflict days into episodes, splitting on gaps longer than ``max_gap_days``.

    ``peak_date`` is the day with the most events. Ties go to the earliest date.
    """
    daily = (
        filter_dated_country_events(events.filter(is_material_conflict()))
        .groupBy("country", "event_date")
        .count()
    )
    country_window = Window.partitionBy("country").orderBy("event_date")
    gap_days = datediff("event_date", lag("event_date").over(country_window))
    return (
        daily.withColumn("starts_anew", gap_days > max_gap_days)
        .withColumn("episode", count_if("starts_anew").over(country_window))
        .groupBy("country", "episode")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            F.count("*").alias("active_days"),
            F.sum("count").alias("event_count"),
            min_by("event_date", struct(-col("count"), "event_date")).alias(
                "peak_date"
            ),
        )
        .drop("episode")
    )


def summarize_responses(events: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Count hostile days per directed country pair, with how many drew a response and the mean delay.

    A response is a hostile day in the reverse direction, 1 to ``max_delay_days`` days later. Both
    directions share a window partition, so finding the next response needs no self-join.
    """
    pair_keys = ["first_country", "second_country"]
    hostile_days = (
        filter_cross_country_events(events.filter(is_conflict()))
        .select(
            *pair_keys,
            "source_country",
            "target_country",
            unix_date(date_from_number("eventday")).alias("day"),
        )
        .distinct()
        .filter(col("day").isNotNull())
    )
    response_window = (
        Window.partitionBy(*pair_keys).orderBy("day").rangeBetween(1, max_delay_days)
    )
    is_forward = col("source_country") == col("first_country")
    next_forward = F.min(when(is_forward, col("day"))).over(response_window)
    next_reverse = F.min(when(~is_forward, col("day"))).over(response_window)
    return (
        hostile_days.withColumn(
            "delay", when(is_forward, next_reverse).otherwise(next_forward) - col("day")
        )
        .groupBy(*pair_keys, "source_country", "target_country")
        .agg(
            F.count("*").alias("hostile_days"),
            F.count("delay").alias("answered_days"),
            avg("delay").alias("mean_delay_days"),
        )
        .drop(*pair_keys)
    )
