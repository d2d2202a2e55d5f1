"""Helpers for comparing results against DuckDB queries and lists of expected rows."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tidings.sources.data_folder import SCHEMAS


def connect_duckdb(data_dir):
    """Open a DuckDB connection with every table in the data folder registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    return connection


def read_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df):
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def assert_rows_equal(df, expected):
    """Assert that rows match in any order, counting duplicates. NaN equals NaN, and floats use a tolerance."""
    actual = sorted(df if isinstance(df, list) else collect_rows(df), key=_sort_key)
    expected = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    expected = pa.table(connect_duckdb(data_dir).sql(sql).arrow())
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert_rows_equal(actual, collect_rows(expected))


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_type(data_type):
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
