"""The event record layout, and the flat and nested schemas derived from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()

# The archive begins in 1979 with one file per year; from 2006 to 2012 there is one per month.
FIRST_YEAR = 1979
FIRST_MONTHLY_YEAR = 2006
LAST_MONTHLY_YEAR = 2012

# The fields of the archive's file format, in file order, named after their JSON keys.
_ACTOR_FIELDS = (
    "Code",
    "Name",
    "CountryCode",
    "KnownGroupCode",
    "EthnicCode",
    "Religion1Code",
    "Religion2Code",
    "Type1Code",
    "Type2Code",
    "Type3Code",
)
_GEO_FIELDS = {
    "Type": BIGINT,
    "FullName": STRING,
    "CountryCode": STRING,
    "ADM1Code": STRING,
    "Lat": DOUBLE,
    "Long": DOUBLE,
    "FeatureID": BIGINT,
}
_RECORD_LAYOUT = {
    "EventId": BIGINT,
    "Day": BIGINT,
    "MonthYear": BIGINT,
    "Year": BIGINT,
    "FractionDate": DOUBLE,
    "Actor1": _ACTOR_FIELDS,
    "Actor2": _ACTOR_FIELDS,
    "IsRootEvent": BIGINT,
    "EventCode": STRING,
    "EventBaseCode": STRING,
    "EventRootCode": STRING,
    "QuadClass": BIGINT,
    "GoldsteinScale": DOUBLE,
    "NumMentions": BIGINT,
    "NumSources": BIGINT,
    "NumArticles": BIGINT,
    "AvgTone": DOUBLE,
    "Actor1Geo": _GEO_FIELDS,
    "Actor2Geo": _GEO_FIELDS,
    "ActionGeo": _GEO_FIELDS,
    "DATEADDED": STRING,
    "SOURCEURL": STRING,
}

# Column names are the lowercased keys, except for the two that collide with SQL keywords.
_COLUMN_NAME_OVERRIDES = {"Day": "eventday", "Year": "eventyear"}


@dataclass(frozen=True)
class EventField:
    """One of the 58 event fields, with its name and type in the JSON, flat and nested schemas."""

    position: int
    key: str
    data_type: DataType
    struct: str | None = None
    member: str | None = None

    @property
    def name(self) -> str:
        """The column name in the flat table."""
        return _COLUMN_NAME_OVERRIDES.get(self.key, self.key.lower())

    @property
    def is_number(self) -> bool:
        return self.data_type != STRING

    @property
    def nested_path(self) -> str:
        """The dotted path in the nested table, such as ``actor2.name``."""
        return f"{self.struct}.{self.member}" if self.struct else self.name

    @property
    def nested_type(self) -> DataType:
        """The data type in the nested table, which uses 32-bit numbers and an 8-bit flag to save space."""
        if self.name == "isrootevent":
            return ByteType()
        return {STRING: STRING, BIGINT: IntegerType(), DOUBLE: FloatType()}[
            self.data_type
        ]


def _list_fields() -> tuple[EventField, ...]:
    fields = []
    for key, field_spec in _RECORD_LAYOUT.items():
        if field_spec is _ACTOR_FIELDS:
            fields += [
                (key + member, STRING, key.lower(), member.lower())
                for member in _ACTOR_FIELDS
            ]
        elif field_spec is _GEO_FIELDS:
            fields += [
                (f"{key}_{member}", dtype, key.lower(), member.lower())
                for member, dtype in _GEO_FIELDS.items()
            ]
        else:
            fields.append((key, field_spec))
    return tuple(EventField(position, *field) for position, field in enumerate(fields))


FIELDS = _list_fields()
NUMERIC_FIELDS = tuple(field for field in FIELDS if field.is_number)
NESTED_FIELDS = tuple(field for field in FIELDS if field.name != "sourceurl")
EVENT_COLUMNS = [field.name for field in FIELDS]
ARCHIVE_COLUMN_NAMES = {field.name: field.key for field in FIELDS}

FLAT_SCHEMA = StructType([StructField(field.name, field.data_type) for field in FIELDS])
JSON_SCHEMA = StructType([StructField(field.key, field.data_type) for field in FIELDS])


def nested_columns() -> dict[str, list[EventField]]:
    """Map each of the nested table's 21 top-level columns to the fields it contains."""
    columns: dict[str, list[EventField]] = {}
    for field in NESTED_FIELDS:
        columns.setdefault(field.struct or field.name, []).append(field)
    return columns


def nested_schema(id_type: DataType = IntegerType()) -> StructType:
    """Build the nested schema. Parsed lines use 32-bit ids; the saved table uses 64-bit ids."""
    schema = StructType()
    for name, fields in nested_columns().items():
        if fields[0].struct:
            schema.add(
                name,
                StructType(
                    [StructField(field.member, field.nested_type) for field in fields]
                ),
            )
        else:
            schema.add(name, id_type if name == "eventid" else fields[0].nested_type)
    return schema


def as_schema(schema: StructType | str) -> StructType:
    """Accept a schema as a ``StructType`` or as DDL text such as ``"id bigint, name string"``."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
