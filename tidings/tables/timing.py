"""Benchmark the execution time of SQL statements."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from statistics import fmean

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    lit,
    try_divide,
    when,
)

from tidings.functions.values import null_if_not_finite

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = "query_name string, query_text string, iteration int, result_rows bigint, elapsed_secs double"


def time_statements(
    spark: SparkSession, statements: Mapping[str, str], iterations: int = 15
) -> DataFrame:
    """Run each named statement ``iterations`` times sequentially and return the run log.

    Every run is replanned, since a second action on the same DataFrame would reuse its shuffle output. The
    result is computed in full and counted on the executors, so it may be of any size.
    """
    if iterations < 1:
        raise ValueError(f"the number of iterations must be positive, not {iterations}")
    runs = []
    for name, statement in statements.items():
        for iteration in range(1, iterations + 1):
            observation = Observation()
            start_time = time.perf_counter()
            spark.sql(statement).observe(
                observation, count("*").alias("rows")
            ).write.format("noop").mode("append").save()
            elapsed = time.perf_counter() - start_time
            runs.append((name, statement, iteration, observation.get["rows"], elapsed))
        durations = [run[-1] for run in runs[-iterations:]]
        log.info(
            "%s: mean %.3f s, %.3f to %.3f s: %s",
            name,
            fmean(durations),
            min(durations),
            max(durations),
            statement,
        )
    return spark.createDataFrame(runs, RUN_LOG_SCHEMA)


def summarise_runs(runs: DataFrame, keys: Sequence[str] = ("query_text",)) -> DataFrame:
    """Return the mean, max and min ``elapsed_secs`` per statement. Runs without a finite time count as failed."""
    elapsed_secs = null_if_not_finite("elapsed_secs")
    return runs.groupBy(*keys).agg(
        count(elapsed_secs).alias("run_count"),
        count_if(elapsed_secs.isNull()).alias("failed_count"),
        avg(elapsed_secs).alias("avg_secs"),
        F.max(elapsed_secs).alias("max_secs"),
        F.min(elapsed_secs).alias("min_secs"),
    )


def benchmark_statements(
    spark: SparkSession, statements: Mapping[str, str], iterations: int = 15
) -> DataFrame:
    """Benchmark the statements and return one row each with its text, row count, timings and physical plan."""
    runs = time_statements(spark, statements, iterations)
    plans = {
        name: spark.sql(f"EXPLAIN {statement}").first()[0]
        for name, statement in statements.items()
    }
    plan_by_name = create_map(*(lit(text) for entry in plans.items() for text in entry))
    return summarise_runs(runs, ["query_name", "query_text", "result_rows"]).select(
        "query_name",
        "query_text",
        col("run_count").cast("int").alias("iterations"),
        "result_rows",
        "avg_secs",
        "max_secs",
        "min_secs",
        plan_by_name[col("query_name")].alias("query_plan"),
    )


def warm_up_costs(runs: DataFrame) -> DataFrame:
    """Return each statement's mean time for cold runs (the first of each series) and warm runs (the rest).

    ``mean_inflation`` is the overall mean divided by the warm mean, showing how much cold runs distort a summary.
    """
    elapsed_secs = null_if_not_finite("elapsed_secs")
    is_first_run = col("iteration") == 1
    cold_mean = avg(when(is_first_run, elapsed_secs))
    warm_mean = avg(when(~is_first_run, elapsed_secs))
    return runs.groupBy("query_text").agg(
        count_if(is_first_run).alias("series_count"),
        cold_mean.alias("first_secs"),
        warm_mean.alias("later_secs"),
        try_divide(avg(elapsed_secs), warm_mean).alias("mean_inflation"),
    )
