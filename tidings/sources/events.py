"""Parse raw event lines into the flat or nested event schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidings.functions.fields import field_at, value_or_default
from tidings.schema import FLAT_SCHEMA, NESTED_FIELDS, EventField, nested_columns
from tidings.sources.delimited import (
    FIELD_ARRAY_COLUMN,
    passthrough_column_exprs,
    parse_delimited,
    split_lines,
)


def parse_flat(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the 58 flat columns, using null for missing or unparseable values."""
    return parse_delimited(lines, FLAT_SCHEMA)


def parse_nested(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with the 21 nested columns, using '' or zero for missing or unparseable values.

    These defaults affect query results: a missing tone counts as 0, and an event without a location
    gets coordinates (0, 0). The article URL is dropped.
    """
    select_exprs = nested_select_exprs(
        lambda field: value_or_default(
            field_at(FIELD_ARRAY_COLUMN, field.position), field.nested_type
        )
    )
    return split_lines(lines, len(NESTED_FIELDS)).selectExpr(
        *passthrough_column_exprs(lines), *select_exprs
    )


def nested_select_exprs(build_field_expr: Callable[[EventField], str]) -> list[str]:
    """Build SQL expressions for the nested columns from per-field expressions, grouping actors and locations into structs."""
    select_exprs = []
    for name, fields in nested_columns().items():
        if fields[0].struct:
            struct_args = ", ".join(
                f"'{field.member}', {build_field_expr(field)}" for field in fields
            )
            select_exprs.append(f"named_struct({struct_args}) AS {name}")
        else:
            select_exprs.append(f"{build_field_expr(fields[0])} AS {name}")
    return select_exprs
