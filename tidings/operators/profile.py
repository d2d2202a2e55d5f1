"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, get, lit, posexplode
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from tidings.functions.fields import quoted
from tidings.functions.values import total


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact counts of nulls, empty strings and distinct non-null values for each column.

    Columns of the same type are unpivoted together and counted by value before the shuffle. Dozens of
    ``count(DISTINCT ...)`` aggregates in one query would instead expand every full-width row once per column.
    """
    positions_by_type: dict[DataType, list[int]] = {}
    for position, field in enumerate(df.schema):
        positions_by_type.setdefault(field.dataType, []).append(position)

    def count_values(data_type: DataType, positions: list[int]) -> DataFrame:
        columns_sql = ", ".join(quoted(df.columns[position]) for position in positions)
        value_counts_df = (
            df.selectExpr(f"posexplode(array({columns_sql})) AS (index, value)")
            .groupBy("index", "value")
            .count()
        )
        is_empty = "value = ''" if isinstance(data_type, StringType) else "false"
        return value_counts_df.selectExpr(
            f"get(array({', '.join(map(str, positions))}), index) AS position",
            "CASE WHEN value IS NULL THEN count END AS nulls",
            f"CASE WHEN {is_empty} THEN count END AS empties",
            "value IS NOT NULL AS is_value",
        )

    zero_counts_df = df.sparkSession.range(0, len(df.columns), 1, 1).selectExpr(
        "int(id)", "0L", "0L", "false"
    )
    value_stats_df = reduce(
        DataFrame.union,
        [
            *(count_values(*entry) for entry in positions_by_type.items()),
            zero_counts_df,
        ],
    )
    column_stats_df = value_stats_df.groupBy("position").agg(
        total("nulls").alias("null_count"),
        total("empties").alias("empty_count"),
        count_if("is_value").alias("distinct_count"),
    )
    column_name = get(lit(df.columns), col("position"))
    return column_stats_df.select(
        column_name.alias("column_name"), "null_count", "empty_count", "distinct_count"
    )


def describe_fields(df: DataFrame) -> DataFrame:
    """Return one row per leaf field, in schema order, with its type and count of null, '' or zero values."""
    leaf_fields = list(_iter_leaf_fields(df.schema, ()))
    counts_sql = ", ".join(
        f"count_if({_is_default(path, data_type)})" for path, data_type in leaf_fields
    )
    default_counts_df = df.selectExpr(f"array({counts_sql}) AS counts").select(
        posexplode("counts")
    )
    return default_counts_df.select(
        get(lit([".".join(path).lower() for path, _ in leaf_fields]), col("pos")).alias(
            "field_path"
        ),
        col("pos").alias("field_position"),
        get(
            lit([data_type.simpleString() for _, data_type in leaf_fields]), col("pos")
        ).alias("data_type"),
        col("col").alias("default_count"),
    )


def _iter_leaf_fields(
    schema: StructType, parent_path: tuple[str, ...]
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name), field.dataType


def _is_default(path: tuple[str, ...], data_type: DataType) -> str:
    field_ref = ".".join(map(quoted, path))
    if isinstance(data_type, StringType):
        return f"{field_ref} IS NULL OR {field_ref} = ''"
    if isinstance(data_type, NumericType):
        return f"{field_ref} IS NULL OR {field_ref} = 0"
    return f"{field_ref} IS NULL"
