"""Plans for registering, caching and querying tables with Spark SQL."""

from __future__ import annotations

import logging
import operator
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from tidings.functions.values import event_count, null_if_not_finite, mention_sum
from tidings.plans.common import resolve_output_folder, world_events
from tidings.schema import FLAT_SCHEMA
from tidings.sources.data_folder import read_table
from tidings.sources.events import parse_flat
from tidings.storage.scratch import materialize
from tidings.tables import catalog, timing

log = logging.getLogger(__name__)

HOT_COLUMNS = ("eventyear", "actor2countrycode", "nummentions", "avgtone")

BENCHMARK_STATEMENTS = {
    "count": "SELECT count(*) FROM timed_events",
    "top_tone": (
        "SELECT actor2code, actor2name, actor2countrycode, avgtone FROM timed_events"
        " ORDER BY avgtone DESC NULLS LAST LIMIT 10"
    ),
    "by_year": "SELECT eventyear, count(*) FROM timed_events GROUP BY eventyear",
}

# Countries that were the target of conflict at least twice since 2006, when the archive switched to monthly files.
CONFLICT_TARGETS_SQL = """
    WITH targets AS (
        SELECT
            actor2countrycode AS actor_country,
            count(*) AS event_count,
            count(DISTINCT nullif(actor1code, '')) AS opponent_count,
            min(CASE WHEN abs(avgtone) < double('inf') THEN avgtone END) AS min_tone
        FROM world_events
        WHERE eventyear >= 2006 AND quadclass IN (3, 4)
        GROUP BY actor2countrycode
    )
    SELECT actor_country, country_name, event_count, opponent_count, min_tone
    FROM targets JOIN country_codes USING (actor_country)
    WHERE event_count >= 2
"""


def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the event table and count its rows, as a smoke test after each load."""
    tables = {"world_events": world_events(spark, data_dir)}
    return catalog.run_sql(
        spark, "SELECT count(*) AS event_count FROM world_events", tables
    )


def run_sql(
    spark: SparkSession, data_dir: str, statement: str = CONFLICT_TARGETS_SQL
) -> DataFrame:
    """Run a SQL statement against the ``world_events`` and ``country_codes`` tables."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("world_events", "country_codes")
    }
    return catalog.run_sql(spark, statement, tables)


def append_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the stored events and the updates, and register their union as ``all_events``."""
    stored = catalog.register_table(
        world_events(spark, data_dir), "stored_events", cache=True
    )
    updates = catalog.register_table(
        read_table(spark, data_dir, "event_updates"), "added_events", cache=True
    )
    return catalog.register_table(
        catalog.append_tables(stored.rows, updates.rows), "all_events"
    ).rows


def grow_cached_table(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[str] = ("20140201", "20140301"),
) -> DataFrame:
    """Append the daily files to the cached ``event_table`` in batches, and count it and ``base_table`` after each."""
    base = catalog.register_table(
        world_events(spark, data_dir), "base_table", cache=True
    )
    catalog.register_table(base.rows, "event_table")
    lines = read_table(spark, data_dir, "daily_lines")

    labels_by_query: dict[DataFrame, list[Column]] = {}
    for stage in range(len(cutoffs) + 2):
        if stage:
            catalog.append_to_table(
                "event_table",
                parse_flat(
                    lines.filter(_batch_file_filter(stage, cutoffs)).select("line")
                ),
            )
        for name in ("event_table", "base_table"):
            statement = f"""
                SELECT quadclass, count(*) AS event_count, sum(nummentions) AS mention_sum
                FROM {name} GROUP BY quadclass
            """
            totals = spark.sql(statement)
            # An unchanged table yields the same query plan, so reuse it and run it once for all such stages.
            totals = next(filter(totals.sameSemantics, labels_by_query), totals)
            label = struct(
                lit(stage).alias("stage_number"),
                lit(name).alias("table_name"),
                lit(catalog.is_served_from_cache(spark, name)).alias("is_cached"),
            )
            labels_by_query.setdefault(totals, []).append(label)
    reports = [
        totals.select("*", inline(array(labels)))
        for totals, labels in labels_by_query.items()
    ]
    columns = (
        "stage_number",
        "table_name",
        "quadclass",
        "event_count",
        "mention_sum",
        "is_cached",
    )
    return materialize(reduce(DataFrame.union, reports).select(*columns))


def cache_hot_columns(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = HOT_COLUMNS
) -> DataFrame:
    """Cache frequently used columns as ``hot_events``, and aggregate them by year and target country."""
    cached_table = catalog.cache_columns(
        world_events(spark, data_dir), columns, "hot_events"
    )
    return cached_table.rows.groupBy("eventyear", "actor2countrycode").agg(
        event_count(),
        mention_sum(),
        F.max(null_if_not_finite("avgtone")).alias("max_tone"),
    )


def guarded_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to register the updates over two tables, with and without the overwrite guard, and report on each table."""
    rejection_counts = {"flat_table": 0, "second_table": 0}
    catalog.register_table(world_events(spark, data_dir), "flat_table", cache=True)
    catalog.register_table(read_table(spark, data_dir, "nested_events"), "second_table")
    updates = read_table(spark, data_dir, "event_updates")
    for name, guard in (("flat_table", True), ("second_table", False)):
        try:
            catalog.register_table(updates, name, guard=guard)
        except catalog.TableExistsError as error:
            log.info("refused: %s", error)
            rejection_counts[name] += 1

    is_cached = catalog.list_tables(spark)
    reports = [
        spark.table(name).agg(
            lit(name).alias("table_name"),
            lit(is_cached[name]).alias("is_cached"),
            count("*").alias("row_count"),
            lit(len(spark.table(name).columns)).alias("column_count"),
            lit(rejection_count).alias("refused_count"),
        )
        for name, rejection_count in rejection_counts.items()
    ]
    return reduce(DataFrame.union, reports)


def insert_into_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a persistent table, insert two batches, and count the cached rows per year after each insert."""
    name = f"event_store_{uuid.uuid4().hex}"
    catalog.create_table(
        spark,
        name,
        FLAT_SCHEMA,
        f"{resolve_output_folder(spark, output, 'tables')}/{name}",
    )
    log.info("created the table %s", name)

    catalog.insert_into(name, world_events(spark, data_dir))
    catalog.cache_table_eagerly(spark, name)
    try:
        before = materialize(
            spark.sql(
                f"SELECT eventyear, count(*) AS rows_before FROM {name} GROUP BY eventyear"
            )
        )
        catalog.insert_into(name, read_table(spark, data_dir, "event_updates"))
        after = materialize(
            spark.sql(
                f"SELECT eventyear, count(*) AS rows_after FROM {name} GROUP BY eventyear"
            )
        )
    finally:
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE {name}")

    joined = after.join(
        before, after["eventyear"].eqNullSafe(before["eventyear"]), "left"
    )
    return joined.select(
        after["eventyear"],
        coalesce("rows_before", lit(0)).alias("rows_before"),
        "rows_after",
    )


def benchmark_sql_queries(
    spark: SparkSession,
    data_dir: str,
    statements: Mapping[str, str] = BENCHMARK_STATEMENTS,
    iterations: int = 15,
) -> DataFrame:
    """Benchmark statements against the events, cached as ``timed_events``, and log their SQL text and timings."""
    table = catalog.register_table(
        world_events(spark, data_dir), "timed_events", cache=True
    )
    try:
        return timing.benchmark_statements(spark, statements, iterations).drop(
            "query_text", "query_plan"
        )
    finally:
        catalog.release_cache(spark, table.name)


def timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the query run log with the mean, maximum and minimum duration in seconds per statement."""
    return timing.summarise_runs(read_table(spark, data_dir, "query_runs"))


def timing_warm_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each statement's warm-up overhead (first run vs. later runs) and its effect on the mean duration."""
    return timing.warm_up_costs(read_table(spark, data_dir, "query_runs"))


def _batch_file_filter(number: int, cutoffs: Sequence[str]) -> Column:
    """Build the file name filter for a 1-based batch number. A range predicate lets Parquet skip other batches."""
    file_name = col("file_name")
    sorted_cutoffs = sorted(cutoffs)
    bounds = [
        file_name >= cutoff if i < number else file_name < cutoff
        for i, cutoff in enumerate(sorted_cutoffs, 1)
    ]
    return reduce(operator.and_, bounds, lit(True))
