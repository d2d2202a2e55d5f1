"""Parse JSON Lines into typed rows, using an explicit schema or one inferred from all lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lit,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from tidings.functions.fields import quoted
from tidings.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_type_compatible,
    is_json_object,
    infer_json_type,
    strip_nested_content,
)
from tidings.operators.ranking import number_per_group
from tidings.schema import as_schema
from tidings.sources.delimited import passthrough_column_exprs
from tidings.sources.json_records import RECORD_COLUMN, record_value, with_records
from tidings.storage.scratch import materialize

# Corrupt record column for lines that Spark can only partially parse, named to avoid colliding with ordinary keys.
_CORRUPT_RECORD_KEY = "\0unreadable"


@dataclass(frozen=True)
class InferredTable:
    rows: DataFrame
    columns: DataFrame


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or directory as raw text into a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def parse_json(
    lines: DataFrame, schema: StructType | str, names: Sequence[str] | None = None
) -> DataFrame:
    """Parse each ``line``, adding an ``is_good`` flag and the schema's columns, optionally aliased to ``names``.

    A line is valid if it is a single well-formed object whose known keys are null or match their column's type;
    values are never coerced. Keys are case-sensitive, unknown keys are ignored, and duplicate keys keep their
    last value. Column values are undefined where ``is_good`` is false.
    """
    schema = as_schema(schema)
    value_columns = [f"_value{position}" for position in range(len(schema))]
    type_checks = (
        is_type_compatible(column, field.dataType)
        for column, field in zip(value_columns, schema)
    )
    is_valid = " AND ".join(["_is_object", "_unreadable IS NULL", *type_checks])
    return _with_variant_values(
        lines.withColumn("_is_object", is_json_object("line")), schema
    ).selectExpr(
        *passthrough_column_exprs(lines),
        "line",
        f"{is_valid} AS is_good",
        *_typed_value_exprs(schema, names or schema.names),
    )


def infer_table(
    lines: DataFrame, columns: Sequence[str] | None = None
) -> InferredTable:
    """Load the lines that are JSON objects, with one column per key, in code point order.

    A column is bigint, double or boolean if all its values are, and string otherwise. Spark's built-in schema
    inference differs: it adds a corrupt record column, accepts '' as a number, drops keys that
    only contain empty objects and rejects keys that differ only in case.

    Query planning is slow for tables with thousands of columns. For such data, pass the keys to extract as ``columns``,
    which may be empty. They are followed by the VARIANT column ``record``, from which ``record_value`` extracts any key
    with its type. In both layouts, the returned schema report has one row for every key.
    """
    objects_df = lines.filter(is_json_object("line")).select("line")
    key_types_df = materialize(_infer_key_types(objects_df), "keys")
    selected_keys_df = (
        key_types_df
        if columns is None
        else key_types_df.filter(col("column_name").isin(*columns))
    )
    type_names = dict(
        sorted(selected_keys_df.select("column_name", "data_type").collect())
    )
    parsed_df = (
        _parse_as_columns(objects_df, type_names)
        if columns is None
        else _parse_as_records(lines, columns, type_names)
    )

    numbered_df = number_per_group(
        key_types_df.withColumn("all", lit(0)),
        ["all"],
        ["column_name"],
        "column_position",
    )
    report_df = numbered_df.select(
        "column_name", col("column_position").cast("int"), "data_type", "non_null_count"
    )
    return InferredTable(parsed_df, report_df)


def _parse_as_columns(objects_df: DataFrame, type_names: dict[str, str]) -> DataFrame:
    types = {name: DataType.fromDDL(name) for name in set(type_names.values())}
    schema = StructType(
        [StructField(key, types[name]) for key, name in type_names.items()]
    )
    return _with_variant_values(objects_df, schema).selectExpr(
        *_typed_value_exprs(schema, schema.names)
    )


def _parse_as_records(
    lines: DataFrame, columns: Sequence[str], type_names: dict[str, str]
) -> DataFrame:
    if invalid_keys := [
        key for key in columns if key not in type_names or key.lower() == RECORD_COLUMN
    ]:
        raise ValueError(
            f"these keys occur in no line, or would clash with the column {RECORD_COLUMN}: {invalid_keys}"
        )
    with with_records(lines) as parsed_df:
        records = materialize(parsed_df.select(RECORD_COLUMN), "records").filter(
            col(RECORD_COLUMN).isNotNull()
        )
    return records.select(
        *(record_value(key, type_names[key]).alias(key) for key in columns),
        RECORD_COLUMN,
    )


def _infer_key_types(objects_df: DataFrame) -> DataFrame:
    # A variant cannot hold duplicate keys, so fall back to stripping nested content. Only its type matters here.
    parse_attempts = (
        from_json(text, "map<string, variant>", STRICT_JSON_OPTIONS)
        for text in ("line", strip_nested_content("line"))
    )
    parsed_df = objects_df.select(
        explode(array(coalesce(*parse_attempts))).alias("object")
    )
    entries_df = parsed_df.selectExpr("""
        inline(CASE WHEN size(array_distinct(map_keys(object))) = size(object) THEN map_entries(object)
            ELSE filter(
                map_entries(object),
                (member, i) -> NOT array_contains(slice(map_keys(object), i + 2, size(object)), member.key))
        END)
        """)
    type_counts_df = entries_df.groupBy(
        col("key").alias("column_name"), expr(infer_json_type("value")).alias("kind")
    ).count()

    def all_types_in(*allowed_types: str):
        return bool_and(col("kind").isin(*allowed_types))

    data_type = (
        when(all_types_in("bigint"), "bigint")
        .when(all_types_in("bigint", "double"), "double")
        .when(all_types_in("boolean"), "boolean")
    ).otherwise("string")
    non_null_count = F.sum(when(col("kind").isNotNull(), col("count")).otherwise(0))
    return type_counts_df.groupBy("column_name").agg(
        data_type.alias("data_type"), non_null_count.alias("non_null_count")
    )


def _with_variant_values(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add each key's value as a variant column, named by position because keys may differ only in case."""
    variant_schema = StructType(
        [StructField(field.name, VariantType()) for field in schema]
    ).add(_CORRUPT_RECORD_KEY, StringType())
    value_columns = [f"_value{position}" for position in range(len(schema))]
    # As in `split_lines`, the generator acts as an optimizer barrier so that each line is parsed only once.
    parsed = from_json(
        "line",
        variant_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT_RECORD_KEY},
    )
    return lines.select("*", inline(array(parsed)).alias(*value_columns, "_unreadable"))


def _typed_value_exprs(schema: StructType, names: Sequence[str]) -> list[str]:
    return [
        f"try_variant_get(_value{position}, '$', '{field.dataType.simpleString()}') AS {quoted(name)}"
        for position, (field, name) in enumerate(zip(schema, names))
    ]
