"""Parse headerless tab-delimited lines into typed rows for any schema.

Spark's CSV reader is unsuitable because it converts empty strings to null and skips blank lines.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, posexplode
from pyspark.sql.types import StructType

from tidings.functions.fields import (
    field_at,
    finite_or_null,
    quoted,
    split_fields,
    value_or_null,
)
from tidings.schema import BIGINT, DOUBLE, as_schema

FIELD_ARRAY_COLUMN = "_fields"
_NUMERIC_TYPES = {"bigint": BIGINT, "double": DOUBLE}


class InferredColumn(NamedTuple):
    """A column's inferred type. ``misfit_count`` counts non-empty values that do not match the type and load as null."""

    column_name: str
    field_position: int
    data_type: str
    filled_count: int
    misfit_count: int


InferredColumns = list[InferredColumn]


def split_lines(lines: DataFrame, num_fields: int | None = None) -> DataFrame:
    """Split each ``line`` into a ``_fields`` array, optionally limited to ``num_fields`` fields plus the remainder.

    The array passes through a single-element ``explode``, which acts as an optimizer barrier.
    Otherwise the split would be inlined into every downstream filter and evaluated once per predicate.
    """
    split_expr = split_fields("line", -1 if num_fields is None else num_fields + 1)
    return lines.selectExpr(
        "*", f"explode(array({split_expr})) AS {FIELD_ARRAY_COLUMN}"
    )


def typed_field_exprs(schema: StructType) -> list[str]:
    """Return a SQL expression for each schema column, read by position from the array added by ``split_lines``."""
    return [
        f"{value_or_null(field_at(FIELD_ARRAY_COLUMN, position), field.dataType)} AS {quoted(field.name)}"
        for position, field in enumerate(schema)
    ]


def passthrough_column_exprs(lines: DataFrame) -> list[str]:
    """Return SQL expressions for all columns other than ``line``, such as a file name or an id."""
    return [quoted(name) for name in lines.columns if name != "line"]


def parse_delimited(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Replace the ``line`` column with the schema's columns. No rows are dropped.

    Trailing empty fields count as missing, missing fields are null, and extra fields are
    ignored. Strings are kept verbatim. Empty or unparseable numbers are null.
    """
    schema = as_schema(schema)
    return split_lines(lines, len(schema)).selectExpr(
        *passthrough_column_exprs(lines), *typed_field_exprs(schema)
    )


def infer_columns(
    lines: DataFrame, header: str, min_match_ratio: float = 0.95
) -> InferredColumns:
    """Infer a type for each column in the tab-delimited ``header``, in a single pass over all lines.

    A column is bigint if at least ``min_match_ratio`` of its non-empty values are integers, else double if that many are
    finite numbers, else string. Values with a leading zero, such as the code ``040``, are not treated as numeric.
    """
    names = header.rstrip("\r\n").split("\t")
    fields_df = split_lines(lines, len(names)).select(
        posexplode(F.slice(FIELD_ARRAY_COLUMN, 1, len(names)))
    )
    match_counts = (
        count(expr(_number_or_null("col", name))).alias(name) for name in _NUMERIC_TYPES
    )
    counts = {
        row.pos: row
        for row in fields_df.filter("col != ''")
        .groupBy("pos")
        .agg(count("*"), *match_counts)
        .collect()
    }

    def infer_column(position: int, name: str) -> InferredColumn:
        non_empty_count = counts[position][1] if position in counts else 0
        for type_name in _NUMERIC_TYPES if non_empty_count else ():
            if (
                counts[position][type_name]
                >= Fraction(str(min_match_ratio)) * non_empty_count
            ):
                return InferredColumn(
                    name,
                    position,
                    type_name,
                    non_empty_count,
                    non_empty_count - counts[position][type_name],
                )
        return InferredColumn(name, position, "string", non_empty_count, 0)

    return [infer_column(position, name) for position, name in enumerate(names)]


def parse_inferred(lines: DataFrame, columns: InferredColumns) -> DataFrame:
    """Replace ``line`` with the inferred columns, using null for type mismatches. No rows are dropped."""

    def build_value_expr(column: InferredColumn) -> str:
        field_expr = field_at(FIELD_ARRAY_COLUMN, column.field_position)
        return (
            field_expr
            if column.data_type == "string"
            else _number_or_null(field_expr, column.data_type)
        )

    select_exprs = (
        f"{build_value_expr(column)} AS {quoted(column.column_name)}"
        for column in columns
    )
    return split_lines(lines, len(columns)).selectExpr(
        *passthrough_column_exprs(lines), *select_exprs
    )


def _number_or_null(field_expr: str, type_name: str) -> str:
    number_expr = value_or_null(field_expr, _NUMERIC_TYPES[type_name])
    finite_expr = finite_or_null(number_expr) if type_name == "double" else number_expr
    return rf"CASE WHEN {field_expr} NOT RLIKE r'\A0[0-9]' THEN {finite_expr} END"
