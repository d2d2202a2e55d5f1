"""Export an events table to raw files in the archive format, which the loaders can read back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, left, lit, when

from tidings.functions.dates import date_from_number
from tidings.schema import (
    ARCHIVE_COLUMN_NAMES,
    EVENT_COLUMNS,
    FIELDS,
    FIRST_MONTHLY_YEAR,
    FLAT_SCHEMA,
    JSON_SCHEMA,
)
from tidings.session import apply_tuning_defaults
from tidings.sinks.parquet import save_parquet
from tidings.sinks.raw_files import period_file_name, write_parts
from tidings.sources.raw_files import scan_folder
from tidings.storage.folder import escape_glob
from tidings.storage.versioned_folder import VersionedFolder

UNDATED = "undated"
_RAW = "raw"
_HEADER = "header.txt"
_SET_ASIDE = "set_aside"


@dataclass(frozen=True)
class ExportResult:
    """Export output. ``raw_folder`` is the loaders' input path; ``set_aside`` holds rows that could not be serialized."""

    raw_folder: str
    header_file: str
    line_count: int
    set_aside: DataFrame


def export_events(events: DataFrame, folder: str) -> ExportResult:
    """Write flat events as headerless, gzipped TSV files by period, fully replacing any previous export.

    Nulls become empty fields, strings are written verbatim, and numbers round-trip exactly. The format has no
    quoting, so rows with a tab or line break in a string are quarantined as Parquet. The export is published only
    if the number of lines read back plus the number of quarantined rows equals the input row count.
    """
    spark = apply_tuning_defaults(events.sparkSession)
    target = VersionedFolder(spark, folder)
    if target.current() and target.live.names() and not target.live.has(_HEADER):
        raise FileExistsError(f"{folder} holds something other than an export")
    flat_events = events.withColumnsRenamed(
        {ARCHIVE_COLUMN_NAMES[name]: name for name in ("eventday", "eventyear")}
    ).to(FLAT_SCHEMA)
    has_delimiter = _contains_delimiter()
    lines = flat_events.filter(~has_delimiter).select(
        period_file_name(event_period()).alias("file_name"), format_event_line()
    )

    with target.draft() as staging:
        write_parts(lines, staging / _RAW, "gzip")
        staging.publish_text(_HEADER, "\t".join(JSON_SCHEMA.names) + "\n")
        quarantined_count = save_parquet(
            flat_events.filter(has_delimiter), staging / _SET_ASIDE
        ).count()
        line_count = scan_folder(spark, staging / _RAW).count()
        row_count = flat_events.count()
        if line_count + quarantined_count != row_count:
            raise RuntimeError(
                f"of {row_count} rows, {line_count} were written and {quarantined_count} set aside"
            )
        target.publish(staging)
    quarantined = spark.read.schema(FLAT_SCHEMA).parquet(
        escape_glob(target.live / _SET_ASIDE)
    )
    return ExportResult(
        target.live / f"{_RAW}/", target.live / _HEADER, line_count, quarantined
    )


def format_event_line() -> Column:
    """Serialize the 58 event fields, in file order, into a tab-delimited ``line`` column."""
    fields_sql = ", ".join(f"coalesce(string({name}), '')" for name in EVENT_COLUMNS)
    return expr(rf"concat_ws('\t', {fields_sql})").alias("line")


def event_period() -> Column:
    """Return an event's archive period: yyyy before ``FIRST_MONTHLY_YEAR``, then yyyyMM, or ``UNDATED`` without a valid date."""
    year = F.year(date_from_number("eventday"))
    prefix_length = when(year < FIRST_MONTHLY_YEAR, 4).when(
        year >= FIRST_MONTHLY_YEAR, 6
    )
    return coalesce(left(col("eventday").cast("string"), prefix_length), lit(UNDATED))


def _contains_delimiter() -> Column:
    concatenated_strings = expr(
        f"concat_ws('', {', '.join(field.name for field in FIELDS if not field.is_number)})"
    )
    return concatenated_strings.rlike(r"[\t\r\n]")
