"""Tone rankings and statistics. Null, NaN and infinite tones are excluded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    covar_pop,
    desc,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tidings.functions.values import is_non_empty, is_finite
from tidings.operators.percentiles import approx_quantiles, exact_percentiles
from tidings.operators.ranking import top_per_group, top_rows

ACTOR2_COLUMNS = ["actor2code", "actor2name", "actor2countrycode"]

# SQL equivalent of `highest_tones` for a named table, parameterized by `table` and `count`.
HIGHEST_TONES_SQL = """
    WITH highest AS (
        SELECT eventid, actor2code, actor2name, actor2countrycode, avgtone
        FROM IDENTIFIER(:table)
        WHERE abs(avgtone) < double('inf')
        ORDER BY avgtone DESC, eventid NULLS LAST,
            actor2code NULLS LAST, actor2name NULLS LAST, actor2countrycode NULLS LAST
        LIMIT :count
    )
    SELECT
        row_number() OVER (
            ORDER BY avgtone DESC, eventid NULLS LAST,
                actor2code NULLS LAST, actor2name NULLS LAST, actor2countrycode NULLS LAST
        ) AS tone_rank,
        actor2code, actor2name, actor2countrycode, avgtone
    FROM highest
"""


def highest_tones(events: DataFrame, count: int = 10, probe_rows: int = 0) -> DataFrame:
    """Return the second actors of the top ``count`` events by tone. Ties are broken by smallest ID, then by actor.

    For a saved or cached table, pass ``probe_rows``. The top-N cutoff in a sample of that size is a lower bound for
    the full table, so the scan can filter out most rows before sorting. This affects performance, never the result.
    """
    tones = events.filter(is_finite("avgtone")).select(
        "eventid", *ACTOR2_COLUMNS, "avgtone"
    )
    if probe_rows:
        sample = sorted(tone for (tone,) in tones.select("avgtone").take(probe_rows))
        if 0 < count <= len(sample):
            # Filter just below the cutoff, because Parquet orders -0.0 before 0.0 while Spark treats them as equal.
            tones = tones.filter(
                col("avgtone") >= math.nextafter(sample[-count], -math.inf)
            )
    sort_order = [
        desc("avgtone"),
        *(asc_nulls_last(name) for name in ["eventid", *ACTOR2_COLUMNS]),
    ]
    return top_rows(tones, sort_order, count, "tone_rank").drop("eventid")


def extremes_per_country(events: DataFrame, count: int = 3) -> DataFrame:
    """Return each country's highest-tone ('high') and lowest-tone ('low') events, ranked separately."""
    tones = _tones_with_country(events).select(
        "country", "eventid", "actor2name", "avgtone"
    )
    tiebreaks = [asc_nulls_last("eventid"), asc_nulls_last("actor2name")]
    highest, lowest = (
        top_per_group(
            tones, ["country"], [order, *tiebreaks], count, "tone_rank"
        ).withColumn("tone_side", lit(side))
        for side, order in (("high", desc("avgtone")), ("low", asc("avgtone")))
    )
    return highest.union(lowest).select(
        "country", "tone_side", "tone_rank", "eventid", "actor2name", "avgtone"
    )


def percentiles_per_action(events: DataFrame) -> DataFrame:
    """Compute the exact 5th, 25th, 50th, 75th and 95th percentiles of tone for each root code."""
    fractions = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    percentiles = exact_percentiles(
        events.filter(is_finite("avgtone")), "eventrootcode", "avgtone", fractions
    )
    return percentiles.withColumnRenamed("value_count", "tone_count")


def quantiles_per_country(events: DataFrame) -> DataFrame:
    """Approximate the 1st, 50th and 99th percentiles of tone for each country in a single pass."""
    fractions = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    quantiles = approx_quantiles(
        _tones_with_country(events), "country", "avgtone", fractions
    )
    return quantiles.withColumnRenamed("value_count", "tone_count")


def impact_correlation(events: DataFrame) -> DataFrame:
    """Compute the yearly correlation of Goldstein score and tone, and the least-squares regression of tone on score.

    Statistics that require non-zero variance are null for years without it.
    """
    impact, tone = "goldsteinscale", "avgtone"
    moments = (
        events.filter(is_finite(impact) & is_finite(tone))
        .groupBy("eventyear")
        .agg(
            F.count("*").alias("pair_count"),
            covar_pop(impact, tone).alias("covariance"),
            avg(impact).alias("impact_mean"),
            avg(tone).alias("tone_mean"),
            when(F.min(impact) < F.max(impact), var_pop(impact)).alias(
                "impact_variance"
            ),
            when(F.min(tone) < F.max(tone), var_pop(tone)).alias("tone_variance"),
        )
    )
    slope = try_divide("covariance", "impact_variance")
    return moments.select(
        "eventyear",
        "pair_count",
        try_divide("covariance", sqrt("impact_variance") * sqrt("tone_variance")).alias(
            "correlation"
        ),
        slope.alias("slope"),
        (col("tone_mean") - slope * col("impact_mean")).alias("intercept"),
    )


def _tones_with_country(events: DataFrame) -> DataFrame:
    valid_events = events.filter(
        is_non_empty("actiongeo_countrycode") & is_finite("avgtone")
    )
    return valid_events.withColumnRenamed("actiongeo_countrycode", "country")
