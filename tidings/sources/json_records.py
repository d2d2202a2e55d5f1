"""Load JSON objects as typed records in a single VARIANT column, for data with a wide or evolving schema."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    schema_of_variant,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tidings.functions.json_text import is_json_object
from tidings.session import session_settings
from tidings.sinks.parquet import QuarantineSplit, save_with_quarantine

RECORD_COLUMN = "record"

_VARIANT_WRITE_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would infer each file's columns from its first records and store their integers as decimals.
    "spark.sql.variant.writeShredding.enabled": "false",
}
# Variant type name prefixes for each JSON type, and for each column type that accepts only certain variant types.
_TYPE_PREFIXES_BY_KIND = {
    "boolean": ["BOO"],
    "number": ["BIG", "DEC", "DOU"],
    "string": ["STR"],
    "array": ["ARR"],
    "object": ["OBJ"],
}
_COMPATIBLE_TYPE_PREFIXES = {
    "bigint": ["BIG"],
    "double": _TYPE_PREFIXES_BY_KIND["number"],
    "boolean": _TYPE_PREFIXES_BY_KIND["boolean"],
}


@contextmanager
def with_records(lines: DataFrame) -> Iterator[DataFrame]:
    """Yield the lines with a ``record`` column, which is null unless the line is a single, strictly valid JSON object.

    Duplicate keys keep their last value. This relies on a session config, so write the rows inside the ``with`` block.
    """
    with session_settings(lines.sparkSession, _VARIANT_WRITE_CONF):
        yield lines.withColumn(
            RECORD_COLUMN, when(is_json_object("line"), try_parse_json("line"))
        )


def save_records(lines: DataFrame, folder: str) -> QuarantineSplit:
    """Write each JSON object as a ``record`` with its passthrough columns, and quarantine all other lines verbatim.

    No schema is required or inferred, so this takes a single pass and the output columns do not depend on the keys.
    Each value keeps its own type, even if other records have a different type for the same key.
    """
    passthrough_columns = [name for name in lines.columns if name != "line"]
    with with_records(lines) as parsed_df:
        return save_with_quarantine(
            parsed_df,
            col(RECORD_COLUMN).isNotNull(),
            folder,
            [*passthrough_columns, RECORD_COLUMN],
            [*passthrough_columns, "line"],
        )


def record_value(key: str, data_type: str = "variant") -> Column:
    """Extract a record's value for a top-level key, which is matched exactly and may contain any character.

    Values are never coerced to ``bigint``, ``double`` or ``boolean``: type mismatches and missing keys return null.
    ``string`` returns any value as text. ``variant`` preserves the type and keeps JSON null distinct from SQL NULL.
    """
    if re.fullmatch(r"\w+", key, re.ASCII):
        value = try_variant_get(RECORD_COLUMN, f"$.{key}", "variant")
    else:
        # Not every key can be expressed as a JSON path.
        value = try_element_at(_record_as_map(), lit(key))
    if data_type == "variant":
        return value
    typed_value = try_variant_get(value, "$", data_type)
    return (
        when(
            _variant_type_prefix(value).isin(_COMPATIBLE_TYPE_PREFIXES[data_type]),
            typed_value,
        )
        if data_type in _COMPATIBLE_TYPE_PREFIXES
        else typed_value
    )


def value_kind(value: Column) -> Column:
    """Return a variant's JSON type ('null', 'boolean', 'number', 'string', 'array' or 'object'), or null if missing."""
    kind_by_prefix = {"VOI": "null"} | {
        prefix: kind
        for kind, prefixes in _TYPE_PREFIXES_BY_KIND.items()
        for prefix in prefixes
    }
    return create_map(*(lit(item) for pair in kind_by_prefix.items() for item in pair))[
        _variant_type_prefix(value)
    ]


def profile_keys(records: DataFrame) -> DataFrame:
    """Return the record count and min/max number or string for each top-level ``key_name`` and ``value_kind``."""
    entries_df = records.select(explode(_record_as_map()).alias("key_name", "value"))
    typed_entries_df = entries_df.withColumn("value_kind", value_kind(col("value")))
    number_value, string_value = (
        when(col("value_kind") == kind, try_variant_get("value", "$", data_type)).alias(
            kind
        )
        for kind, data_type in (("number", "double"), ("string", "string"))
    )
    return (
        typed_entries_df.select("key_name", "value_kind", number_value, string_value)
        .groupBy("key_name", "value_kind")
        .agg(
            count("*").alias("value_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("string").alias("min_text"),
            F.max("string").alias("max_text"),
        )
    )


def _record_as_map() -> Column:
    return col(RECORD_COLUMN).cast("map<string, variant>")


def _variant_type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)
