"""Strict JSON parsing and validation.

By default, Spark accepts single quotes and unquoted NaN, ignores anything after the first value
on a line, and coerces any value into a string column. These helpers detect or reject those cases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    from_json,
    get_json_object,
    least,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(line: str) -> Column:
    """Check that the line is exactly one valid JSON object with no trailing content. Never returns null."""
    error_schema = StructType().add("error", "string")
    error = from_json(
        line,
        error_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )["error"]
    # In the array [line, sentinel], the sentinel is the second element only if nothing follows the
    # object. The sentinel is the line's own hash, so the line cannot contain it.
    sentinel = xxhash64(line).cast("string")
    second_element = get_json_object(
        concat(lit("["), line, lit(","), sentinel, lit("]")), "$[1]"
    )
    return coalesce(
        col(line).rlike(r"\A\s*\{") & error.isNull() & (second_element == sentinel),
        lit(False),
    )


def strip_nested_content(line: str) -> Column:
    """Empty every nested object and array in a valid JSON object. This is slow, so use it only on rare lines."""
    tokens = regexp_extract_all(
        line, lit(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]]|[^"{}\[\]]++'), 0
    )

    def merge_token(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        text = when(
            least(depth, acc["depth"]) <= 1, concat(acc["text"], token)
        ).otherwise(acc["text"])
        return struct(depth.alias("depth"), text.alias("text"))

    return aggregate(
        tokens, struct(lit(0).alias("depth"), lit("").alias("text")), merge_token
    )["text"]


def infer_json_type(variant: str) -> str:
    """Return SQL that infers the type of a JSON value: null, 'bigint', 'double', 'boolean' or 'string'.

    'bigint' is a number with no fraction or exponent that fits in 64 bits, and 'double' is any other
    number. Objects and arrays are 'nested'.
    """
    return f"""
        CASE substring(schema_of_variant({variant}), 1, 3)
            WHEN 'STR' THEN 'string' WHEN 'BIG' THEN 'bigint' WHEN 'DEC' THEN 'double' WHEN 'DOU' THEN 'double'
            WHEN 'BOO' THEN 'boolean' WHEN 'OBJ' THEN 'nested' WHEN 'ARR' THEN 'nested'
        END"""


def is_type_compatible(variant: str, data_type: DataType) -> str:
    """Return an SQL predicate that is true if a JSON value is missing, null or compatible with ``data_type``."""
    type_patterns = {
        "string": "STRING",
        "bigint": "BIGINT",
        "double": "BIGINT|DOUBLE|DECIMAL",
        "boolean": "BOOLEAN",
    }
    if data_type.simpleString() not in type_patterns:
        raise ValueError(
            f"a JSON column must be one of {', '.join(type_patterns)}, not {data_type.simpleString()}"
        )
    return rf"(schema_of_variant({variant}) RLIKE r'\A(?:VOID|{type_patterns[data_type.simpleString()]})') IS NOT FALSE"
