"""Convert tab-delimited lines to JSON Lines."""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from tidings.functions.fields import field_at, finite_or_null, quoted, value_or_null
from tidings.schema import as_schema
from tidings.sources.delimited import (
    FIELD_ARRAY_COLUMN,
    passthrough_column_exprs,
    split_lines,
)


def to_json_lines(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Replace each tab-delimited ``line`` with ``json_line``, ``member_count`` and ``null_count``.

    Missing fields are omitted from the object, while empty, unparseable or non-finite numbers
    are written as null. Strings are escaped, so every object is valid JSON.
    """
    schema = as_schema(schema)
    value_columns = [f"_value{position}" for position in range(len(schema))]
    typed_df = split_lines(lines, len(schema)).selectExpr(
        *passthrough_column_exprs(lines),
        f"least(coalesce(array_size({FIELD_ARRAY_COLUMN}), 0), {len(schema)}) AS member_count",
        *(
            f"{value_or_null(field_at(FIELD_ARRAY_COLUMN, position), field.dataType)} AS {value_columns[position]}"
            for position, field in enumerate(schema)
        ),
    )
    member_exprs = [
        (
            finite_or_null(column)
            if isinstance(field.dataType, (DoubleType, FloatType))
            else column
        )
        for column, field in zip(value_columns, schema)
    ]
    struct_args = ", ".join(
        f"{expr} AS {quoted(field.name)}" for expr, field in zip(member_exprs, schema)
    )
    null_flag_exprs = [
        f"int({expr} IS NULL AND {position} < member_count)"
        for position, (expr, field) in enumerate(zip(member_exprs, schema))
        if not isinstance(field.dataType, StringType)
    ]
    serialized_df = typed_df.selectExpr(
        *passthrough_column_exprs(lines),
        f"to_json(struct({struct_args}), map('ignoreNullFields', 'false')) AS _whole",
        "member_count",
        f"{' + '.join(null_flag_exprs) or 0} AS null_count",
    )
    # Spark serializes either all null fields or none. Missing fields are always trailing, so they can be truncated.
    json_line = F.expr(f"""
        CASE member_count WHEN {len(schema)} THEN _whole WHEN 0 THEN '{{}}'
            ELSE concat(left(_whole, length(_whole) - get(array({_null_suffix_lengths(schema)}), member_count)), '}}')
        END
        """)
    return serialized_df.select(
        *passthrough_column_exprs(lines),
        json_line.alias("json_line"),
        "member_count",
        "null_count",
    )


def write_json_lines(
    json_df: DataFrame, folder: str, compression: str = "none"
) -> None:
    """Write the ``json_line`` column produced by ``to_json_lines`` to a new directory."""
    json_df.select("json_line").write.text(folder, compression=compression)


def _null_suffix_lengths(schema: StructType) -> str:
    """Return the comma-separated lengths of the ``,"key":null`` suffix from each position through the closing brace."""
    lengths = [
        len(f",{json.dumps(name, ensure_ascii=False)}:null") for name in schema.names
    ]
    return ", ".join(
        str(1 + length) for length in reversed(list(accumulate(reversed(lengths))))
    )
