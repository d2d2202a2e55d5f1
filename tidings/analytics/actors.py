"""Actor analytics covering both the actor1 and actor2 roles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lag,
    lead,
    left,
    length,
    lit,
    split,
    struct,
    substr,
    try_add,
    when,
)

from tidings.functions.dates import date_from_number
from tidings.functions.values import (
    conflict_count,
    event_count,
    null_if_empty,
    is_non_empty,
    mean_tone,
    total,
)
from tidings.operators.partitions import merge_salt
from tidings.operators.ranking import top_per_group

# HyperLogLog sketches use 2^14 buckets, for a typical relative error of 0.8%.
SKETCH_BITS = 14
_STATUSES = ("new", "continuing", "returning", "gone")


def top_actors_by_year(events_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top actor codes per year by event count. An event with the same actor in both roles counts once."""
    roles_df = events_df.filter(col("eventyear").isNotNull()).selectExpr(
        "eventyear",
        "stack(2, actor1code, true, actor1code = actor2code, nullif(actor2code, actor1code), false, true)"
        " AS (actor_code, is_first, is_second)",
    )
    counts_df = (
        roles_df.filter(is_non_empty("actor_code"))
        .groupBy("eventyear", "actor_code")
        .agg(
            event_count(),
            count_if("is_first").alias("as_actor1"),
            count_if("is_second").alias("as_actor2"),
        )
    )
    ranked_df = top_per_group(
        counts_df,
        ["eventyear"],
        [desc("event_count"), "actor_code"],
        count,
        "actor_rank",
    )
    return ranked_df.select(
        "eventyear", "actor_rank", "actor_code", "event_count", "as_actor1", "as_actor2"
    )


def build_actor_directory(events_df: DataFrame) -> DataFrame:
    """Return each actor code's appearance count, distinct name count, most frequent name, and first and last date."""
    appearances_df = events_df.select(
        date_from_number("eventday").alias("event_date"),
        expr(
            "stack(2, actor1code, actor1name, actor2code, actor2name) AS (actor_code, name)"
        ),
    )
    name_stats_df = (
        appearances_df.filter(is_non_empty("actor_code"))
        .groupBy("actor_code", null_if_empty("name").alias("name"))
        .agg(
            F.count("*").alias("uses"),
            F.min("event_date").alias("first"),
            F.max("event_date").alias("last"),
        )
    )
    name_sort_key = when(col("name").isNotNull(), struct(-col("uses"), "name"))
    return name_stats_df.groupBy("actor_code").agg(
        F.sum("uses").alias("appearance_count"),
        F.count("name").alias("name_count"),
        F.min(name_sort_key)["name"].alias("usual_name"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )


def yearly_turnover(events_df: DataFrame) -> DataFrame:
    """Count the actor names per year that are new, retained from the previous year, returning or churned."""
    actor_years_df = (
        events_df.filter(col("eventyear").isNotNull())
        .select("eventyear", explode(array("actor1name", "actor2name")).alias("actor"))
        .filter(is_non_empty("actor"))
        .distinct()
    )
    actor_window = Window.partitionBy("actor").orderBy("eventyear")
    prev_active_year = lag("eventyear").over(actor_window)
    next_active_year = lead("eventyear").over(actor_window)
    status = (
        when(prev_active_year.isNull(), "new")
        .when(prev_active_year + 1 == col("eventyear"), "continuing")
        .otherwise("returning")
    )
    next_year = try_add("eventyear", lit(1))
    churn_year = when(~next_active_year.eqNullSafe(next_year), next_year)
    statuses_df = actor_years_df.select(
        "eventyear", status.alias("status"), churn_year.alias("gone_in")
    ).selectExpr("stack(2, eventyear, status, gone_in, 'gone') AS (eventyear, status)")
    counts_df = statuses_df.groupBy("eventyear").agg(
        count_if(col("status") != "gone").alias("active_count"),
        *(count_if(col("status") == name).alias(f"{name}_count") for name in _STATUSES),
    )
    return counts_df.filter(col("active_count") > 0)


def role_matrix(nested_events_df: DataFrame) -> DataFrame:
    """Return event count, conflict count and mean tone per source/target role pair. An actor has up to three roles."""

    def explode_roles(actor_col: str) -> Column:
        role_codes = array(*(f"{actor_col}.type{i}code" for i in (1, 2, 3)))
        return explode(array_distinct(role_codes))

    return (
        nested_events_df.withColumn("source_role", explode_roles("actor1"))
        .filter(is_non_empty("source_role"))
        .withColumn("target_role", explode_roles("actor2"))
        .filter(is_non_empty("target_role"))
        .groupBy("source_role", "target_role")
        .agg(event_count(), conflict_count(), mean_tone())
    )


def estimate_distinct_counts(events_df: DataFrame) -> DataFrame:
    """Estimate distinct actor and place names per year, with the grand total in the row with a null year.

    Runs in a single pass and shuffles only HyperLogLog sketches. The grand total is the union of the yearly sketches.
    """
    name_cols = ["actor1name", "actor2name", "actiongeo_fullname"]
    sketches_df = events_df.groupBy("eventyear", merge_salt()).agg(
        F.count("*").alias("events"),
        *(hll_sketch_agg(null_if_empty(c), SKETCH_BITS).alias(c) for c in name_cols),
    )
    merge_aggs = [
        total("events").alias("event_count"),
        *(hll_union_agg(c, True).alias(c) for c in name_cols),
    ]
    # A zero-count placeholder guarantees a grand total row even when the input is empty.
    placeholder_df = events_df.sparkSession.range(0, 1, 1, 1).selectExpr("0L AS events")
    rollup_input_df = sketches_df.withColumn(
        "eventyear", explode(array_distinct(array("eventyear", lit(None))))
    ).unionByName(placeholder_df, allowMissingColumns=True)
    return (
        rollup_input_df.groupBy("eventyear")
        .agg(*merge_aggs)
        .select(
            "eventyear",
            "event_count",
            hll_sketch_estimate(hll_union("actor1name", "actor2name", True)).alias(
                "actor_estimate"
            ),
            hll_sketch_estimate("actiongeo_fullname").alias("place_estimate"),
        )
    )


def find_frequent_pairs(events_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the directed actor code pairs that account for at least ``min_share`` of the events with two actors.

    Uses a single-pass frequent-items sketch instead of counting every pair. There are no false negatives, but a
    share can be overestimated by up to half of ``min_share``, so pairs just below the threshold may be included.
    """
    max_items_tracked = math.ceil(10 / min_share)
    # Prefix the first code's length so the key can be split unambiguously, whatever characters the codes contain.
    pair_key = concat_ws(":", length("actor1code"), concat("actor1code", "actor2code"))
    partial_sketches_df = (
        events_df.filter(is_non_empty("actor1code") & is_non_empty("actor2code"))
        .select(pair_key.alias("pair"), merge_salt())
        .groupBy("lane")
        .agg(
            F.count("*").alias("events"),
            expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global sketch aggregation would fail on it.
    merged_df = partial_sketches_df.groupBy(lit("all")).agg(
        F.sum("events").alias("total_count"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_k_items = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    candidates_df = merged_df.select("total_count", inline(top_k_items))
    min_count = col("total_count") * lit(str(min_share)).cast("decimal(12, 11)")
    key_parts = split("item", ":", 2)
    codes = key_parts[1]
    actor1_length = key_parts[0].cast("int")
    return candidates_df.filter(col("count") >= min_count).select(
        left(codes, actor1_length).alias("actor1code"),
        substr(codes, actor1_length + 1).alias("actor2code"),
        col("count").alias("count_estimate"),
        "total_count",
    )
