"""News coverage analytics: hosts, articles and reporting lag. An article is a distinct source URL."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_sort,
    col,
    collect_set,
    count,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    size,
    try_divide,
    unix_date,
    when,
)

from tidings.analytics.actors import SKETCH_BITS
from tidings.analytics.countries import filter_dated_country_events
from tidings.functions.dates import date_from_number, date_from_text
from tidings.functions.text import extract_host
from tidings.functions.values import event_count, null_if_not_finite, is_non_empty
from tidings.storage.scratch import materialize, materialize_and_measure

OUTLET_SCHEMA = (
    "outlet_id bigint, host string, country string, reach double, note string"
)
_RULE_SCHEMA = "antecedent string, consequent string, article_count bigint, confidence double, lift double"


def host_summary(events: DataFrame, outlets: DataFrame) -> DataFrame:
    """Aggregate events, articles and tone per host, adding the country from ``outlets`` where available."""
    tone = null_if_not_finite("avgtone")
    articles = (
        events.filter(is_non_empty("sourceurl"))
        .groupBy("sourceurl")
        .agg(
            count("*").alias("events"),
            F.sum(tone).alias("tone_sum"),
            count(tone).alias("tones"),
        )
    )
    hosts = (
        articles.groupBy(extract_host("sourceurl").alias("host"))
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("article_count"),
            try_divide(F.sum("tone_sum"), F.sum("tones")).alias("mean_tone"),
        )
        .filter(is_non_empty("host"))
    )
    countries = (
        outlets.filter(is_non_empty("country"))
        .groupBy("host")
        .agg(F.min("country").alias("outlet_country"))
    )
    return hosts.join(countries, "host", "left")


def reporting_lag(events: DataFrame) -> DataFrame:
    """Count late, future-dated and undated events per collection date, with the mean and maximum lag in days."""
    daily = events.groupBy("dateadded", "eventday").count()
    dated = daily.withColumn("added_date", date_from_text("dateadded")).filter(
        col("added_date").isNotNull()
    )
    lag = datediff("added_date", date_from_number("eventday"))
    lag_sum = F.sum(col("lag") * col("count"))

    def count_lines_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        dated.withColumn("lag", lag)
        .groupBy("added_date")
        .agg(
            F.sum("count").alias("line_count"),
            count_lines_where(col("lag").isNull()).alias("undated_count"),
            count_lines_where(col("lag") > 0).alias("late_count"),
            count_lines_where(col("lag") < 0).alias("future_count"),
            try_divide(lag_sum, count_lines_where(col("lag").isNotNull())).alias(
                "mean_lag_days"
            ),
            F.max("lag").alias("max_lag_days"),
        )
    )


def daily_article_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a mergeable HyperLogLog sketch of article URLs per country and date."""
    return (
        filter_dated_country_events(events.filter(is_non_empty("sourceurl")))
        .groupBy("country", "event_date")
        .agg(event_count(), hll_sketch_agg("sourceurl", SKETCH_BITS).alias("articles"))
    )


def estimate_rolling_articles(sketches: DataFrame, days: int = 30) -> DataFrame:
    """For each daily sketch, estimate the country's distinct articles over a trailing calendar-day window."""
    trailing_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("articles").over(trailing_window))
    return sketches.select(
        "country", "event_date", "event_count", estimate.alias("article_estimate")
    )


def estimate_articles_between(
    sketches: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Estimate distinct articles per country for an inclusive date range, without rescanning the events."""
    in_range = sketches.filter(col("event_date").between(first_date, last_date))
    return in_range.groupBy("country").agg(
        hll_sketch_estimate(hll_union_agg("articles")).alias("article_estimate")
    )


def mine_association_rules(
    events: DataFrame, min_articles: int = 2, support_denominator: int = 1000
) -> DataFrame:
    """Mine association rules between root codes that co-occur in articles.

    An itemset is frequent if it appears in at least ``min_articles`` articles and has a support of at least
    ``1 / support_denominator``. Each of its codes is the consequent of one rule, with the others as the
    antecedent. Basket size is bounded by the number of root codes, however many events an article has.
    """
    coded_events = events.filter(
        is_non_empty("sourceurl") & is_non_empty("eventrootcode")
    )
    baskets = (
        coded_events.groupBy("sourceurl")
        .agg(collect_set("eventrootcode").alias("items"))
        .select("items")
    )
    baskets, metrics = materialize_and_measure(baskets, label="articles")
    article_count = metrics["rows"]
    min_support_count = max(
        min_articles, math.ceil(article_count / support_denominator)
    )
    if min_support_count > article_count:
        return events.sparkSession.createDataFrame([], _RULE_SCHEMA)

    # FPGrowth converts minSupport back to a count by rounding up; subtracting 0.5 keeps that count exact.
    model = FPGrowth(minSupport=(min_support_count - 0.5) / article_count).fit(baskets)
    itemsets = materialize(
        model.freqItemsets.select(array_sort("items").alias("codes"), "freq"),
        "itemsets",
    )
    rules = itemsets.filter(size("codes") > 1).select(
        "codes", "freq", explode("codes").alias("consequent")
    )
    antecedents = itemsets.toDF("others", "antecedent_count")
    consequents = itemsets.filter(size("codes") == 1).select(
        col("codes")[0].alias("consequent"), col("freq").alias("consequent_count")
    )
    confidence = col("freq") / col("antecedent_count")
    return (
        rules.withColumn("others", array_remove("codes", col("consequent")))
        .join(antecedents, "others")
        .join(consequents, "consequent")
        .select(
            array_join("others", ",").alias("antecedent"),
            "consequent",
            col("freq").alias("article_count"),
            confidence.alias("confidence"),
            (confidence * article_count / col("consequent_count")).alias("lift"),
        )
    )
