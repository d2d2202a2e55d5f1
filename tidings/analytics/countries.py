"""Time series per country and per country pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_repeat,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    unix_date,
    when,
)

from tidings.functions.dates import date_from_number, month_number, month_start
from tidings.functions.values import (
    are_non_empty_and_different,
    conflict_count,
    event_count,
    null_if_not_finite,
    is_conflict,
    is_cooperation,
    is_non_empty,
    is_finite,
    mean_tone,
)


def filter_dated_country_events(events: DataFrame) -> DataFrame:
    """Keep events with a valid date and a non-empty action country, adding ``event_date`` and ``country``."""
    located = events.filter(is_non_empty("actiongeo_countrycode")).withColumn(
        "country", col("actiongeo_countrycode")
    )
    return located.withColumn("event_date", date_from_number("eventday")).filter(
        col("event_date").isNotNull()
    )


def filter_cross_country_events(events: DataFrame) -> DataFrame:
    """Keep events between two different countries, adding ``source_country`` and ``target_country``.

    ``first_country`` and ``second_country`` hold the same pair in alphabetical order, as a direction-independent key.
    """
    source = "actor1countrycode"
    target = "actor2countrycode"
    return events.filter(are_non_empty_and_different(source, target)).withColumns(
        {
            "source_country": col(source),
            "target_country": col(target),
            "first_country": least(source, target),
            "second_country": greatest(source, target),
        }
    )


def month_panel(events: DataFrame) -> DataFrame:
    """Aggregate cooperation, conflict and tone per country and month, filling gaps within each country's date range.

    ``weighted_impact`` is the mean Goldstein score, weighted by mentions.
    """
    weight = when(
        is_finite("goldsteinscale") & (col("nummentions") > 0),
        col("nummentions").cast("double"),
    )
    monthly = (
        filter_dated_country_events(events)
        .groupBy("country", month_number("event_date").alias("month"))
        .agg(
            event_count(),
            count_if(is_cooperation()).alias("cooperation_count"),
            conflict_count(),
            mean_tone(),
            (F.sum(weight * col("goldsteinscale")) / F.sum(weight)).alias(
                "weighted_impact"
            ),
        )
    )
    # Fill gaps by exploding each row into its own month plus the empty months before the next row.
    fill_end = coalesce(
        lead("month").over(Window.partitionBy("country").orderBy("month")) - 1, "month"
    )
    filled = monthly.withColumn("last", fill_end).withColumn(
        "covered", explode(sequence("month", "last"))
    )
    has_events = col("covered") == col("month")
    count_cols = ["event_count", "cooperation_count", "conflict_count"]
    mean_cols = ["mean_tone", "weighted_impact"]
    return filled.select(
        "country",
        month_start("covered").alias("month_start"),
        *(when(has_events, col(name)).otherwise(0).alias(name) for name in count_cols),
        *(when(has_events, col(name)).alias(name) for name in mean_cols),
    )


def rolling_event_share(events: DataFrame, days: int = 30) -> DataFrame:
    """Compute each country's share of all events over a trailing calendar-day window, for each date it has events.

    Using a share rather than a count normalizes for growth in the archive's volume.
    """
    daily = (
        filter_dated_country_events(events)
        .groupBy("country", "event_date")
        .agg(event_count())
    )
    trailing_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    # Explode each daily total into every window that contains it, to avoid an unpartitioned window.
    global_totals = (
        daily.groupBy("event_date")
        .agg(F.sum("event_count").alias("day_count"))
        .select(
            explode(sequence(lit(0), lit(days - 1))).alias("ahead"),
            "event_date",
            "day_count",
        )
        .groupBy(date_add("event_date", "ahead").alias("event_date"))
        .agg(F.sum("day_count").alias("all_window_count"))
    )
    return (
        daily.withColumn("window_count", F.sum("event_count").over(trailing_window))
        .join(global_totals, "event_date")
        .select(
            "country", "event_date", "event_count", "window_count", "all_window_count"
        )
        .withColumn("attention_share", col("window_count") / col("all_window_count"))
    )


def pair_trends(events: DataFrame) -> DataFrame:
    """Aggregate per directed country pair and year, with year-over-year and reverse-direction conflict metrics."""
    pair_keys = ["first_country", "second_country"]
    yearly = (
        filter_cross_country_events(events.filter(col("eventyear").isNotNull()))
        .groupBy(*pair_keys, "source_country", "target_country", "eventyear")
        .agg(
            event_count(),
            conflict_count(),
            avg(null_if_not_finite("goldsteinscale")).alias("mean_impact"),
        )
        # Repartition by pair so that both windows share one shuffle.
        .repartition(*pair_keys)
    )
    direction_window = Window.partitionBy(*pair_keys, "source_country").orderBy(
        "eventyear"
    )
    has_prev_year = lag("eventyear").over(direction_window) + 1 == col("eventyear")
    prev_year_conflicts = when(
        has_prev_year, lag("conflict_count").over(direction_window)
    ).otherwise(0)
    pair_conflicts = F.sum("conflict_count").over(
        Window.partitionBy(*pair_keys, "eventyear")
    )
    return yearly.withColumns(
        {
            "conflict_change": col("conflict_count") - prev_year_conflicts,
            "reverse_conflict_count": pair_conflicts - col("conflict_count"),
        }
    ).drop(*pair_keys)


def triad_balance(events: DataFrame) -> DataFrame:
    """Count country triangles per year by their number of hostile pairs, from 0 to 3.

    A pair is friendly in a year if it has more cooperation than conflict, and hostile if it has
    less. Triangles with 0 or 2 hostile pairs are structurally balanced.

    Triangles are counted without enumerating them. Each pair intersects its two countries' friendly and
    hostile adjacency lists, which hold only alphabetically later countries and are bounded by the country count.
    """
    edges = (
        filter_cross_country_events(events.filter(col("eventyear").isNotNull()))
        .groupBy("eventyear", "first_country", "second_country")
        .agg((count_if(is_cooperation()) - count_if(is_conflict())).alias("goodwill"))
    )
    adjacency = edges.groupBy("eventyear", "first_country").agg(
        collect_list(when(col("goodwill") > 0, col("second_country"))).alias("friends"),
        collect_list(when(col("goodwill") < 0, col("second_country"))).alias("foes"),
    )
    second_adjacency = adjacency.toDF(
        "eventyear", "second_country", "second_friends", "second_foes"
    )
    with_first_adjacency = edges.join(adjacency, ["eventyear", "first_country"])
    pairs = with_first_adjacency.join(
        second_adjacency, ["eventyear", "second_country"], "left"
    )

    def count_common(left_col: str, right_col: str):
        return coalesce(
            array_size(array_intersect(left_col, f"second_{right_col}")), lit(0)
        ).cast("bigint")

    zero = lit(0).cast("bigint")
    # Count the common neighbours that have zero, one or two hostile edges to the pair.
    mixed_count = count_common("friends", "foes") + count_common("foes", "friends")
    neighbour_counts = [
        count_common("friends", "friends"),
        mixed_count,
        count_common("foes", "foes"),
    ]
    triangle_counts = (
        when(col("goodwill") > 0, array(*neighbour_counts, zero))
        .when(col("goodwill") < 0, array(zero, *neighbour_counts))
        .otherwise(array_repeat(zero, 4))
    )
    return (
        pairs.select(
            "eventyear", posexplode(triangle_counts).alias("hostile_pairs", "triangles")
        )
        .groupBy("eventyear", "hostile_pairs")
        .agg(F.sum("triangles").alias("triangle_count"))
        .withColumn("is_balanced", col("hostile_pairs").isin(0, 2))
    )
