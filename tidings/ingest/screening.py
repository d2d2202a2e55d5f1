"""Validate input and quarantine malformed records instead of silently coercing them to nulls or zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tidings.functions.dates import date_from_number
from tidings.functions.fields import field_at, finite_or_null
from tidings.schema import (
    DOUBLE,
    EVENT_COLUMNS,
    FIELDS,
    FLAT_SCHEMA,
    JSON_SCHEMA,
    NESTED_FIELDS,
    NUMERIC_FIELDS,
)
from tidings.sinks.parquet import QuarantineSplit, save_with_quarantine
from tidings.sources.delimited import FIELD_ARRAY_COLUMN, split_lines, typed_field_exprs
from tidings.sources.jsonl import parse_json

# Historical files end with the collection date; newer files append the article URL.
VALID_WIDTHS = (len(NESTED_FIELDS), len(FIELDS))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each ``line``, adding the flat schema columns, ``field_count`` and ``verdict``.

    ``verdict`` is the first matching status out of 'blank', 'wrong_width', 'bad_number' (a non-empty
    numeric field does not parse to a finite value), 'no_id', 'bad_date' and 'ok'.
    """
    parsed = split_lines(lines).selectExpr(
        "*",
        f"coalesce(array_size({FIELD_ARRAY_COLUMN}), 0) AS field_count",
        *typed_field_exprs(FLAT_SCHEMA),
    )
    bad_number_conditions = [
        f"({finite_or_null(field.name) if field.data_type == DOUBLE else field.name} IS NULL"
        f" AND {field_at(FIELD_ARRAY_COLUMN, field.position)} != '')"
        for field in NUMERIC_FIELDS
    ]
    validation_status = (
        when(col("field_count") == 0, "blank")
        .when(~col("field_count").isin(*VALID_WIDTHS), "wrong_width")
        .when(expr(" OR ".join(bad_number_conditions)), "bad_number")
        .when(col("eventid").isNull(), "no_id")
        .when(date_from_number("eventday").isNull(), "bad_date")
        .otherwise("ok")
    )
    return parsed.withColumn("verdict", validation_status).drop(FIELD_ARRAY_COLUMN)


def screen_lines(lines: DataFrame, folder: str) -> QuarantineSplit:
    """Write valid lines to a typed table and quarantine invalid lines verbatim."""
    metadata_cols = [
        *(name for name in lines.columns if name != "line"),
        "field_count",
        "verdict",
    ]
    is_valid = col("verdict") == "ok"
    return save_with_quarantine(
        validate_lines(lines),
        is_valid,
        folder,
        [*metadata_cols, *EVENT_COLUMNS],
        [*metadata_cols, "line"],
    )


def screen_json_lines(lines: DataFrame, folder: str) -> QuarantineSplit:
    """Write JSON lines that match the event schema to a typed table and quarantine the rest verbatim."""
    metadata_cols = [name for name in lines.columns if name != "line"]
    parsed = parse_json(lines, JSON_SCHEMA, EVENT_COLUMNS)
    return save_with_quarantine(
        parsed,
        col("is_good"),
        folder,
        [*metadata_cols, *EVENT_COLUMNS],
        [*metadata_cols, "line"],
    )
