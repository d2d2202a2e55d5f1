"""Predicates and aggregations for event columns, whose values may be null, empty or NaN."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_if, lit, when

# The four event categories in `quadclass`.
VERBAL_COOPERATION = 1
MATERIAL_COOPERATION = 2
VERBAL_CONFLICT = 3
MATERIAL_CONFLICT = 4


def to_column(col: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def is_finite(col: Column | str) -> Column:
    """Check that a value is not null, NaN or infinite. Uses a range filter to allow Parquet predicate pushdown."""
    return to_column(col).between(-sys.float_info.max, sys.float_info.max)


def null_if_not_finite(col: Column | str) -> Column:
    """Replace non-finite values with null so that aggregations ignore them."""
    return when(is_finite(col), to_column(col))


def is_non_empty(col: Column | str) -> Column:
    """Check that a string is neither null nor empty. The archive uses '' for unknown actors and locations."""
    return to_column(col) != ""


def null_if_empty(col: Column | str) -> Column:
    """Replace empty strings with null."""
    return when(is_non_empty(col), to_column(col))


def are_non_empty_and_different(left_col: str, right_col: str) -> Column:
    """Check that both columns are non-empty and differ, i.e. the event involves two distinct parties."""
    return (
        is_non_empty(left_col)
        & is_non_empty(right_col)
        & (F.col(left_col) != F.col(right_col))
    )


def is_cooperation() -> Column:
    return F.col("quadclass").isin(VERBAL_COOPERATION, MATERIAL_COOPERATION)


def is_conflict() -> Column:
    return F.col("quadclass").isin(VERBAL_CONFLICT, MATERIAL_CONFLICT)


def is_material_conflict() -> Column:
    return F.col("quadclass") == MATERIAL_CONFLICT


def event_count() -> Column:
    return count("*").alias("event_count")


def conflict_count() -> Column:
    return count_if(is_conflict()).alias("conflict_count")


def mention_sum() -> Column:
    return F.sum("nummentions").alias("mention_sum")


def mean_tone() -> Column:
    """Average the finite tone values, so that a missing tone does not count as zero."""
    return avg(null_if_not_finite("avgtone")).alias("mean_tone")


def total(count_col: Column | str) -> Column:
    """Sum partial counts, returning 0 instead of null when there are none."""
    return coalesce(F.sum(count_col), lit(0))
