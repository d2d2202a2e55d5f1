"""Register, cache, append to and query tables in the session catalog."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidings.functions.fields import quoted
from tidings.operators.reshape import select_fields
from tidings.schema import as_schema
from tidings.tables.cached_parts import (
    PART_VIEW_PREFIX,
    cached_parts,
    union_by_name,
    with_unique_plan,
)

log = logging.getLogger(__name__)


class TableExistsError(ValueError):
    """Raised when a table is registered with ``guard`` set and its name is already in use."""


@dataclass(frozen=True)
class RegisteredTable:
    """A registered table. ``cached_rows`` is its row count if it was eagerly cached, otherwise None."""

    name: str
    rows: DataFrame
    cached_rows: int | None = None


def register_table(
    df: DataFrame,
    name: str,
    cache: bool = False,
    compressed: bool = True,
    guard: bool = False,
) -> RegisteredTable:
    """Register the DataFrame as the temporary view ``name``, optionally caching it eagerly.

    An existing table of that name is replaced, unless ``guard`` is set: then ``TableExistsError`` is raised and
    nothing changes. If ``df`` is a cached table or an ``append_tables`` union of them, the view shares and retains
    those caches; with ``cache`` it gets its own. The replaced table's cache is released once it is unreferenced.
    """
    spark = df.sparkSession
    if guard and spark.catalog.tableExists(name):
        raise TableExistsError(f"the table name {name} is in use")
    shared_parts = cached_parts(spark).of(df)
    _replace_view(name, df)
    if cache:
        row_count = cache_table_eagerly(spark, name, compressed)
        return RegisteredTable(name, spark.table(name), row_count)
    cached_parts(spark).assign(name, shared_parts)
    return RegisteredTable(name, spark.table(name))


def append_to_table(
    name: str, batch_df: DataFrame, compressed: bool = True
) -> RegisteredTable:
    """Append a batch to a registered table in place, matching columns as ``append_tables`` does.

    The batch is cached separately, and cached rows are never re-read from their source. Similarly sized batches are
    compacted periodically, so the table's plan stays small however many are appended.
    """
    spark = batch_df.sparkSession
    registry = cached_parts(spark)
    existing_df = spark.table(name)
    columns = union_by_name([existing_df, batch_df]).columns
    parts = (
        [registry.fill(name, compressed)]
        if spark.catalog.isCached(name)
        else registry.of(existing_df)
    )
    parts = registry.merge_tiers(
        [*parts, registry.add(batch_df, compressed)], compressed
    )
    _replace_view(
        name,
        union_by_name([part.rows for part in parts]).selectExpr(*map(quoted, columns)),
    )
    registry.assign(name, parts)
    return RegisteredTable(name, spark.table(name))


def cache_table_eagerly(spark: SparkSession, name: str, compressed: bool = True) -> int:
    """Cache a table eagerly rather than on its first query, and return its row count.

    The cache spills to disk, and partitions on a lost executor are recomputed from the source.
    """
    cached_part = cached_parts(spark).fill(name, compressed)
    cached_parts(spark).assign(name, [cached_part])
    log.info("cached %d rows as %s", cached_part.row_count, name)
    return cached_part.row_count


def cache_columns(
    df: DataFrame, columns: Sequence[str], name: str, compressed: bool = True
) -> RegisteredTable:
    """Cache selected columns of a wide table as a separate view. Queries must use ``name`` to hit the cache."""
    return register_table(
        select_fields(df, columns), name, cache=True, compressed=compressed
    )


def release_cache(spark: SparkSession, name: str) -> None:
    """Uncache a table without dropping it. Caches that other tables still reference are retained."""
    if spark.catalog.getTable(name).isTemporary:
        _replace_view(name, spark.table(name))
    else:
        spark.catalog.uncacheTable(name)
    cached_parts(spark).assign(name, [])


def list_tables(spark: SparkSession) -> dict[str, bool]:
    """Map each registered table and each table in the current database to whether it is fully cached."""
    names = sorted(row.tableName for row in spark.sql("SHOW TABLES").collect())
    return {
        name: is_served_from_cache(spark, name)
        for name in names
        if not name.startswith(PART_VIEW_PREFIX)
    }


def is_served_from_cache(spark: SparkSession, name: str) -> bool:
    """Return whether the table is cached or consists entirely of cached parts."""
    return spark.catalog.isCached(name) or all(
        part.is_cached for part in cached_parts(spark).of(spark.table(name))
    )


def append_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, keeping duplicates and filling missing columns with nulls.

    No data is copied, and cached inputs are read from their caches.
    """
    return cached_parts(tables[0].sparkSession).union(tables)


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame] | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` by name and run the statement, binding ``parameters`` to its ``:name`` markers."""
    for name, df in (tables or {}).items():
        register_table(df, name)
    return spark.sql(statement, args=dict(parameters) if parameters else None)


def create_table(
    spark: SparkSession, name: str, schema: StructType | str, location: str
) -> None:
    """Create a persistent Parquet table in the session catalog. The table must not already exist."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({as_schema(schema).toDDL()}) USING parquet LOCATION '{escaped_location}'"
    )


def insert_into(name: str, df: DataFrame) -> None:
    """Insert rows into a persistent table, matching columns by name. A cached table stays up to date."""
    spark = df.sparkSession
    spark.sql(
        f"INSERT INTO {name} SELECT * FROM {{batch}}",
        batch=df.select(spark.table(name).columns),
    )


def _replace_view(name: str, df: DataFrame) -> None:
    cached_parts(df.sparkSession).vacate(name)
    with_unique_plan(df).createTempView(name)
