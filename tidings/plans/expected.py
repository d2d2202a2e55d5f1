"""DuckDB reference queries that define each plan's expected result.

``sql/<plan>.sql`` runs against the data folder's tables, registered as views with the same names. The
queries favour clarity over performance and share the ``$fragments`` defined below.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from tidings.schema import (
    BIGINT,
    DOUBLE,
    EVENT_COLUMNS,
    FIELDS,
    NESTED_FIELDS,
    NUMERIC_FIELDS,
    EventField,
    nested_columns,
)

_SQL_DIR = Path(__file__).with_name("sql")
_DECIMAL_PATTERN = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"


def has_expected_sql(plan_name: str) -> bool:
    return (_SQL_DIR / f"{plan_name}.sql").is_file()


def load_expected_sql(plan_name: str) -> str:
    return substitute_fragments((_SQL_DIR / f"{plan_name}.sql").read_text())


def substitute_fragments(sql_template: str) -> str:
    return Template(sql_template).substitute(_SQL_FRAGMENTS)


def _flat_integer_sql(raw_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({raw_expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({raw_expr}) AS BIGINT) END"


def _flat_decimal_sql(raw_expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({raw_expr}, ' *[+-]?{_DECIMAL_PATTERN} *')"
        f" THEN TRY_CAST(rtrim(trim({raw_expr}), 'fFdD') AS DOUBLE)"
        f" WHEN regexp_full_match(lower({raw_expr}), ' *(nan|[+-]?inf|[+-]?infinity) *')"
        f" THEN CAST(ltrim(trim({raw_expr}), '+') AS DOUBLE) END"
    )


def _flat_value_sql(field: EventField) -> str:
    raw_expr = f"fields[{field.position + 1}]"
    return {
        BIGINT: _flat_integer_sql(raw_expr),
        DOUBLE: _flat_decimal_sql(raw_expr),
    }.get(field.data_type, raw_expr)


def _nested_value_sql(field: EventField) -> str:
    raw_expr = f"fields[{field.position + 1}]"
    if field.data_type == BIGINT:
        return _to_nested_type_sql(
            field,
            f"CASE WHEN regexp_full_match({raw_expr}, '[+-]?[0-9]+') THEN {raw_expr} END",
        )
    if field.data_type == DOUBLE:
        is_numeric = f"regexp_full_match({raw_expr}, ' *[+-]?({_DECIMAL_PATTERN}|NaN|Infinity) *')"
        return _to_nested_type_sql(
            field,
            f"CASE WHEN {is_numeric} THEN rtrim(trim({raw_expr}, ' +'), 'fFdD') END",
        )
    return _to_nested_type_sql(field, raw_expr)


def _to_nested_type_sql(field: EventField, expr: str) -> str:
    if field.name == "isrootevent":
        return f"CAST(((coalesce(TRY_CAST({expr} AS INTEGER), 0)::BIGINT + 128) % 256 + 256) % 256 - 128 AS TINYINT)"
    if field.is_number:
        sql_type = "INTEGER" if field.data_type == BIGINT else "FLOAT"
        return f"coalesce(TRY_CAST({expr} AS {sql_type}), 0::{sql_type})"
    return f"coalesce({expr}, '')"


def _to_flat_type_sql(field: EventField) -> str:
    expr = f"{field.nested_path}::{field.data_type.simpleString()}"
    if field.member in ("lat", "long", "featureid"):
        return f"CASE WHEN {field.struct}.type IS DISTINCT FROM 0 THEN {expr} END"
    return expr


def _nested_select_sql(build_field_expr) -> str:
    return ",\n".join(
        (
            f"{{{', '.join(f'{field.member!r}: {build_field_expr(field)}' for field in fields)}}} AS {name}"
            if fields[0].struct
            else f"{build_field_expr(fields[0])} AS {name}"
        )
        for name, fields in nested_columns().items()
    )


def _parse_date_sql(raw_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({raw_expr}, '[1-9][0-9]{{7}}') THEN try_strptime({raw_expr}, '%Y%m%d')::DATE END"


_SQL_FRAGMENTS = {
    "fields": "string_split(nullif(rtrim(line, chr(9)), ''), chr(9)) AS fields",
    "flat_columns": ",\n".join(
        f"{_flat_value_sql(field)} AS {field.name}" for field in FIELDS
    ),
    "nested_columns": _nested_select_sql(_nested_value_sql),
    "nested_from_flat": _nested_select_sql(
        lambda field: (
            "coalesce(eventid, 0)"
            if field.name == "eventid"
            else _to_nested_type_sql(field, field.name)
        )
    ),
    "flat_from_nested": ",\n".join(
        f"{_to_flat_type_sql(field)} AS {field.name}" for field in NESTED_FIELDS
    ),
    "number_fields": ",\n".join(
        f"{{'field_name': '{field.name}', 'text': fields[{field.position + 1}],"
        f" 'flat': ({_flat_value_sql(field)})::DOUBLE, 'nested': ({_nested_value_sql(field)})::DOUBLE}}"
        for field in NUMERIC_FIELDS
    ),
    "field_changes": ",\n".join(
        f"{{'column_name': '{name}', 'is_changed': stored.{name} IS DISTINCT FROM latest.{name},"
        f" 'is_now_null': latest.{name} IS NULL}}"
        for name in EVENT_COLUMNS[1:]
    ),
    "text_columns": ", ".join(field.name for field in FIELDS if not field.is_number),
    "last_filled_position": "greatest({})".format(
        ", ".join(
            f"CASE WHEN {field.name}::VARCHAR != '' THEN {field.position} END"
            for field in FIELDS
        )
    ),
    "columns_up_to_last_filled": ",\n".join(
        (
            field.name
            if field.is_number
            else f"CASE WHEN {field.position} <= last_filled THEN coalesce({field.name}, '') END AS {field.name}"
        )
        for field in FIELDS
    ),
    "archive_names": repr([field.key for field in FIELDS]),
    "as_integer": _flat_integer_sql("field"),
    "as_decimal": _flat_decimal_sql("field"),
    "has_bad_number": " OR ".join(
        f"(fields[{field.position + 1}] != '' AND NOT coalesce(isfinite({field.name}::DOUBLE), false))"
        for field in NUMERIC_FIELDS
    ),
    "outlet_id": _flat_integer_sql("fields[1]"),
    "reach": _flat_decimal_sql("fields[4]"),
    "event_date": _parse_date_sql("eventday::VARCHAR"),
    "added_date": _parse_date_sql("dateadded"),
    "file_date": _parse_date_sql("file_name[:8]"),
    "tone": "CASE WHEN isfinite(avgtone) THEN avgtone END",
}
