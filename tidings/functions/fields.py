"""SQL expression builders that parse the fields of a tab-delimited line into typed values.

The builders take and return SQL strings, for ``selectExpr`` or ``F.expr``. An event has 58 fields,
and building that many expressions through the ``Column`` API costs a second of JVM round trips.

Numbers are validated before casting. Spark's cast accepts more than the file format allows
(hexadecimal floats, control characters), and it throws and catches an exception for every empty
field. Fields of plain digits are cast directly, and only the others are matched against a regex.
"""

from __future__ import annotations

import sys

from pyspark.sql.types import (
    ByteType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

# Accepted number formats. The flat loader allows spaces around any number and case-insensitive special
# values; the nested loader allows spaces only around floats, and its special values are case-sensitive.
_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[fFdD]?"
_FLAT_INTEGER = rf" *+{_INTEGER} *+"
_FLAT_DECIMAL = rf" *+(?:[+-]?(?:{_DECIMAL}|(?i:infinity|inf))|(?i:nan)) *+"
_NESTED_DECIMAL = rf" *+[+-]?(?:{_DECIMAL}|NaN|Infinity) *+"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def split_fields(line: str, limit: int = -1) -> str:
    """Split a line into an array of fields, dropping trailing empty ones. The result is null if none remain.

    Quoting is not supported. With a ``limit``, the last element holds the unsplit remainder of the line.
    """
    trimmed = rf"CASE WHEN endswith({line}, '\t') THEN trim(TRAILING '\t' FROM {line}) ELSE {line} END"
    return rf"split(nullif({trimmed}, ''), '\t', {limit})"


def field_at(fields: str, position: int) -> str:
    """Get the field at a zero-based position, or null if the line has too few fields."""
    return f"get({fields}, {position})"


def value_or_null(field: str, data_type: DataType) -> str:
    """Parse a field with the flat loader's rules: strings are unchanged, and empty or invalid numbers become null."""
    if isinstance(data_type, StringType):
        return field
    if isinstance(data_type, IntegralType):
        return _cast_if_matches(field, _FLAT_INTEGER, data_type)
    if isinstance(data_type, FractionalType):
        return _cast_if_matches(field, _FLAT_DECIMAL, data_type)
    raise ValueError(
        f"a delimited field must be a string or a number, not {data_type.simpleString()}"
    )


def value_or_default(field: str, data_type: DataType) -> str:
    """Parse a field with the nested loader's rules: missing strings become '', and missing or invalid numbers 0."""
    if isinstance(data_type, StringType):
        return or_default(field, data_type)
    pattern = _INTEGER if isinstance(data_type, IntegralType) else _NESTED_DECIMAL
    return or_default(_guard_cast_input(field, pattern, data_type), data_type)


def or_default(value: str, data_type: DataType) -> str:
    """Cast a value to ``data_type``, defaulting to '' or zero if it is null or the cast fails."""
    if isinstance(data_type, StringType):
        return f"coalesce({value}, '')"
    if isinstance(data_type, ByteType):
        return low_byte(f"coalesce(try_cast({value} AS int), 0)")
    type_name = data_type.simpleString()
    return f"coalesce(try_cast({value} AS {type_name}), CAST(0 AS {type_name}))"


def low_byte(integer: str) -> str:
    """Truncate a 32-bit integer to its low 8 bits as a signed byte: 300 becomes 44."""
    return f"CAST(shiftright(shiftleft({integer}, 24), 24) AS tinyint)"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN abs({number}) <= {sys.float_info.max!r}D THEN {number} END"


def _guard_cast_input(field: str, pattern: str, data_type: DataType) -> str:
    """Null out fields that a cast would accept but the pattern rejects.

    Fields of plain numeric characters skip the regex, because the cast and the pattern agree on them.
    """
    plain_chars = (
        "0123456789-" if isinstance(data_type, IntegralType) else ".0123456789-"
    )
    is_plain = f"trim(LEADING '{plain_chars}' FROM {field}) = ''"
    return rf"CASE WHEN {field} > '' AND ({is_plain} OR {field} RLIKE r'\A{pattern}\z') THEN {field} END"


def _cast_if_matches(field: str, pattern: str, data_type: DataType) -> str:
    return f"try_cast({_guard_cast_input(field, pattern, data_type)} AS {data_type.simpleString()})"
