"""Table-wide aggregates and referential integrity checks against the code lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from tidings.functions import values
from tidings.functions.values import (
    event_count,
    is_non_empty,
    mean_tone,
    mention_sum,
    total,
)

_CLASS_COLUMNS = {
    "verbal_cooperation": values.VERBAL_COOPERATION,
    "material_cooperation": values.MATERIAL_COOPERATION,
    "verbal_conflict": values.VERBAL_CONFLICT,
    "material_conflict": values.MATERIAL_CONFLICT,
}
_CODE_LEVELS = ["eventrootcode", "eventbasecode", "eventcode"]


def totals_by(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate events, mentions and mean tone per group. Null keys form their own group."""
    return events.groupBy(*keys).agg(event_count(), mention_sum(), mean_tone())


def code_rollup(events: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Roll up events and mentions by event code, with subtotals per base and root code and a grand total.

    Each row is labelled by its most specific code. Null codes are treated as ''.
    """
    grouped = events.groupBy(
        *(coalesce(name, lit("")).alias(name) for name in _CODE_LEVELS)
    )
    by_code = grouped.agg(
        F.count("*").alias("events"), F.sum("nummentions").alias("mentions")
    )
    agg_exprs = [
        total("events").alias("event_count"),
        F.sum("mentions").alias("mention_sum"),
    ]
    subtotals = by_code.groupingSets(
        [_CODE_LEVELS[:depth] for depth in (1, 2, 3)], *_CODE_LEVELS
    ).agg(*agg_exprs)
    # Grouping sets return no rows for empty input, so compute the grand total separately to guarantee its row.
    rollup = subtotals.unionByName(by_code.agg(*agg_exprs), allowMissingColumns=True)

    level = (
        when(col("eventcode").isNotNull(), "code")
        .when(col("eventbasecode").isNotNull(), "base")
        .when(col("eventrootcode").isNotNull(), "root")
        .otherwise("total")
    )
    labels = event_codes.select(col("eventcode").alias("finest_code"), "code_label")
    return (
        rollup.withColumn("finest_code", coalesce(*reversed(_CODE_LEVELS)))
        .join(labels, "finest_code", "left")
        .select(
            level.alias("code_level"),
            *_CODE_LEVELS,
            "code_label",
            "event_count",
            "mention_sum",
        )
    )


def classes_by_region(events: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Pivot event counts by quad class, per region of the acting country and year.

    Countries missing from the lookup table are grouped under a null region.
    """
    counts = events.groupBy(
        col("actor1countrycode").alias("actor_country"), "eventyear", "quadclass"
    ).count()
    with_region = counts.join(
        country_codes.select("actor_country", "region_name"), "actor_country", "left"
    )
    class_counts = {
        name: when(col("quadclass") == code, col("count"))
        for name, code in _CLASS_COLUMNS.items()
    }
    pivoted = with_region.groupBy("region_name", "eventyear").agg(
        *(total(count).alias(name) for name, count in class_counts.items()),
        total("count").alias("all_events"),
    )
    classified_count = sum(col(name) for name in _CLASS_COLUMNS)
    return pivoted.select(
        "region_name",
        "eventyear",
        *_CLASS_COLUMNS,
        (col("all_events") - classified_count).alias("unclassified"),
        try_divide(
            col("verbal_conflict") + col("material_conflict"), classified_count
        ).alias("conflict_share"),
    )


def find_unmatched_codes(
    events: DataFrame, event_codes: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Find event and country codes that are missing from the lookup tables, with an example event ID for each."""
    known_codes = event_codes.selectExpr(
        "'eventcode' AS column_name", "eventcode AS code_value"
    ).union(
        country_codes.selectExpr(
            "stack(3, 'actor1countrycode', actor_country, 'actor2countrycode', actor_country,"
            " 'actiongeo_countrycode', geo_country)"
        )
    )
    code_cols = [
        "eventcode",
        "actor1countrycode",
        "actor2countrycode",
        "actiongeo_countrycode",
    ]
    return (
        events.unpivot("eventid", code_cols, "column_name", "code_value")
        .filter(is_non_empty("code_value"))
        .groupBy("column_name", "code_value")
        .agg(event_count(), F.min("eventid").alias("first_eventid"))
        .join(known_codes, ["column_name", "code_value"], "left_anti")
    )
