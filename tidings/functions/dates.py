"""Date helpers for the archive's yyyyMMdd numbers and strings. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    unix_seconds,
)

from tidings.functions.values import to_column


def date_from_number(col_name: str) -> Column:
    """Convert a numeric yyyyMMdd column to a Gregorian date, or null if it is invalid or before the year 1000.

    Invalid dates do not roll over: 19790230 is null. This uses arithmetic because a date parser would
    format the number as a string and throw an exception for every invalid value.
    """
    return expr(_date_from_number_sql(col_name))


def date_from_text(col_name: str) -> Column:
    """Like ``date_from_number``, but for a string column that must contain exactly eight ASCII digits."""
    return expr(
        _date_from_number_sql(
            rf"CAST(CASE WHEN {col_name} RLIKE r'\A[0-9]{{8}}\z' THEN {col_name} END AS bigint)"
        )
    )


def _date_from_number_sql(number: str) -> str:
    year = f"({number} DIV 10000)"
    month = f"({number} DIV 100 % 100)"
    day = f"CAST({number} % 100 AS int)"
    is_valid_month = f"{year} BETWEEN 1000 AND 9999 AND {month} BETWEEN 1 AND 12"
    first_day = f"make_date(CAST(CASE WHEN {is_valid_month} THEN {year} END AS int), CAST({month} AS int), 1)"
    return f"CASE WHEN {day} BETWEEN 1 AND day(last_day({first_day})) THEN date_add({first_day}, {day} - 1) END"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def month_number(date: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: Column | str) -> Column:
    """Return the first day of the month for a ``month_number`` index."""
    month_index = to_column(month_index)
    return make_date(
        floor(month_index / 12).cast("int"), (month_index % 12 + 1).cast("int"), lit(1)
    )


def year_month(date: Column | str) -> Column:
    """Return the date's year and month as a yyyyMM integer."""
    return F.year(date) * 100 + F.month(date)
