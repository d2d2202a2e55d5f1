"""Reshape events: select fields, nest or flatten the schema, and add date and point columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, year

from tidings.functions.dates import date_from_number, date_from_text, year_month
from tidings.functions.fields import or_default
from tidings.functions.geo import make_point
from tidings.schema import FIELDS, NESTED_FIELDS, EventField
from tidings.sources.events import nested_select_exprs

_POINT_GEO_PREFIXES = {
    "actor1_point": "actor1geo",
    "actor2_point": "actor2geo",
    "action_point": "actiongeo",
}


def select_fields(df: DataFrame, field_paths: Sequence[str]) -> DataFrame:
    """Select columns or dotted paths case-insensitively. ``Actor2.Name`` becomes the column ``actor2_name``."""
    return df.select(
        *(col(path).alias(path.lower().replace(".", "_")) for path in field_paths)
    )


def nest_events(flat_df: DataFrame) -> DataFrame:
    """Convert flat events to the nested schema.

    Nulls and values that overflow 32 bits default to '' or zero. Event IDs are not narrowed.
    """

    def build_field_expr(field: EventField) -> str:
        return or_default(
            field.name,
            field.data_type if field.name == "eventid" else field.nested_type,
        )

    return flat_df.selectExpr(*nested_select_exprs(build_field_expr))


def flatten_events(nested_df: DataFrame) -> DataFrame:
    """Convert nested events to the flat schema so they can be appended to flat tables.

    For locations of type 0, the default coordinates and feature ID are set to null so they are not
    mistaken for a point at (0, 0). Other defaults are indistinguishable from real values and are kept.
    """

    def build_field_expr(field: EventField) -> str:
        if field not in NESTED_FIELDS:
            return "NULL"
        if field.member in ("lat", "long", "featureid"):
            return (
                f"CASE WHEN NOT {field.struct}.type <=> 0 THEN {field.nested_path} END"
            )
        return field.nested_path

    return nested_df.selectExpr(
        *(
            f"CAST({build_field_expr(field)} AS {field.data_type.simpleString()}) AS {field.name}"
            for field in FIELDS
        )
    )


def with_dates(events_df: DataFrame) -> DataFrame:
    """Add ``event_date``, ``added_date`` and ``calendar_agrees`` (whether month and year match the event date)."""
    dated_df = events_df.withColumns(
        {
            "event_date": date_from_number("eventday"),
            "added_date": date_from_text("dateadded"),
        }
    )
    is_consistent = (col("monthyear") == year_month("event_date")) & (
        col("eventyear") == year("event_date")
    )
    return dated_df.withColumn("calendar_agrees", coalesce(is_consistent, lit(False)))


def with_points(events_df: DataFrame) -> DataFrame:
    """Add ``actor1_point``, ``actor2_point`` and ``action_point``, null where coordinates are missing or invalid."""
    return events_df.withColumns(
        {
            name: make_point(f"{prefix}_lat", f"{prefix}_long")
            for name, prefix in _POINT_GEO_PREFIXES.items()
        }
    )
