"""Data quality reports for raw input: file size distribution, completeness and the effects of parsing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    get,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from tidings.functions.dates import date_from_text, utc_date
from tidings.functions.fields import field_at, value_or_default, value_or_null
from tidings.functions.text import extract_period
from tidings.functions.values import is_non_empty, is_finite, total
from tidings.schema import (
    FIRST_MONTHLY_YEAR,
    FIRST_YEAR,
    FLAT_SCHEMA,
    LAST_MONTHLY_YEAR,
    NUMERIC_FIELDS,
)
from tidings.sinks.parquet import save_parquet
from tidings.sinks.raw_files import write_round_robin_chunks
from tidings.sources.archives import discard_lines, unzip
from tidings.sources.delimited import FIELD_ARRAY_COLUMN, parse_delimited, split_lines
from tidings.sources.events import parse_flat
from tidings.storage.folder import Folder, escape_glob

_CALENDAR_SCHEMA = StructType(FLAT_SCHEMA.fields[:4])


def count_lines_by_file(lines: DataFrame) -> DataFrame:
    """Count lines and uncompressed bytes per ``file_name``, excluding line terminators."""
    return lines.groupBy("file_name").agg(*_line_count_aggs())


def report_file_skew(lines: DataFrame) -> DataFrame:
    """Report each file's size and ``skew_ratio`` (line count / mean). Large gzip files cause straggler tasks."""
    file_stats = count_lines_by_file(lines)
    # The unpartitioned window only processes one row per file.
    skew_ratio = col("line_count") / avg("line_count").over(Window.partitionBy())
    is_gzip = col("file_name").endswith(".gz")
    return file_stats.select(
        "file_name",
        is_gzip.alias("is_gzip"),
        "line_count",
        "byte_count",
        skew_ratio.alias("skew_ratio"),
    )


def rebalance_lines(lines: DataFrame, folder: str, chunk_count: int) -> DataFrame:
    """Rewrite the lines as evenly sized gzip chunks and return per-chunk statistics from the written files."""
    chunk_stats = (
        write_round_robin_chunks(lines, folder, chunk_count)
        .groupBy("chunk_number")
        .agg(*_line_count_aggs())
    )
    chunk_numbers = lines.sparkSession.range(0, chunk_count, 1, 1).select(
        col("id").cast("int").alias("chunk_number")
    )
    # The unpartitioned window only processes one row per chunk.
    global_window = Window.partitionBy()
    return (
        chunk_numbers.join(chunk_stats, "chunk_number", "left")
        .fillna(0)
        .withColumn("total_lines", F.sum("line_count").over(global_window))
        .withColumn("total_bytes", F.sum("byte_count").over(global_window))
    )


def check_archives(archives: DataFrame) -> DataFrame:
    """Count downloads, corrupt downloads and lines in valid downloads per ``archive_name``. Writes no output."""
    unzip_results = unzip(
        archives.select("archive_name", "content"), sink=discard_lines
    )
    return unzip_results.groupBy(
        "archive_name", extract_period("archive_name").alias("period")
    ).agg(
        count("*").alias("download_count"),
        count("error").alias("bad_count"),
        total("line_count").alias("line_count"),
        F.min("error").alias("damage"),
    )


def feed_health(feed: DataFrame) -> DataFrame:
    """Count total, duplicate and late-arriving lines per daily file. A line is late if it arrives after the file's date.

    Among duplicates, the first to arrive is the original, with ties broken by the earliest file.
    Lines are compared by SHA-256 digest to avoid shuffling their full text.
    """
    file_date = date_from_text("substring(file_name, 1, 8)")
    with_delay = feed.withColumn("delay", datediff(utc_date("arrived_at"), file_date))
    file_stats = with_delay.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(col("delay") > 0).alias("late_lines"),
        F.max("delay").alias("max_delay_days"),
    )
    original_counts = (
        feed.groupBy(unhex(sha2("line", 256)))
        .agg(F.min(struct("arrived_at", "file_name"))["file_name"].alias("file_name"))
        .groupBy("file_name")
        .agg(count("*").alias("originals"))
    )
    duplicate_count = col("line_count") - coalesce("originals", lit(0))
    return file_stats.join(original_counts, "file_name", "left").select(
        *file_stats.columns, duplicate_count.alias("resent_lines")
    )


def expected_periods(last_year: int = LAST_MONTHLY_YEAR) -> list[str]:
    """List the periods in a complete archive: yyyy before ``FIRST_MONTHLY_YEAR``, and yyyyMM from then on."""
    years = [
        str(year) for year in range(FIRST_YEAR, min(FIRST_MONTHLY_YEAR, last_year + 1))
    ]
    months = [
        f"{year}{month:02d}"
        for year in range(FIRST_MONTHLY_YEAR, last_year + 1)
        for month in range(1, 13)
    ]
    return years + months


def period_coverage(lines: DataFrame, last_year: int = LAST_MONTHLY_YEAR) -> DataFrame:
    """Count files, lines and misfiled lines (those dated in another period) for each expected period.

    Periods with no files have zero counts. Files outside the expected periods are grouped under 'other'.
    """
    periods_sql = ", ".join(f"'{period}'" for period in expected_periods(last_year))
    parsed = parse_delimited(lines.select("file_name", "line"), _CALENDAR_SCHEMA)
    counts = (
        parsed.groupBy("file_name", "eventyear", "monthyear")
        .count()
        .withColumn("period", extract_period("file_name"))
    )
    period_counts = counts.withColumn(
        "period",
        expr(f"CASE WHEN period IN ({periods_sql}) THEN period ELSE 'other' END"),
    )
    record_period = when(length("period") == 4, col("eventyear")).otherwise(
        col("monthyear")
    )
    is_misfiled = record_period != col("period").try_cast("bigint")

    all_periods = lines.sparkSession.sql(
        f"SELECT explode(array({periods_sql})) AS period"
    )
    return (
        period_counts.unionByName(all_periods, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            count_distinct("file_name").alias("file_count"),
            total("count").alias("line_count"),
            total(when(is_misfiled, col("count"))).alias("misfiled_lines"),
        )
    )


def compare_sources(events: DataFrame, source_aliases: dict[str, str]) -> DataFrame:
    """Per year, count rows from each ``source`` (under its given alias), rows with a URL and distinct event IDs."""
    return events.groupBy("eventyear").agg(
        *(
            count_if(col("source") == source).alias(alias)
            for source, alias in source_aliases.items()
        ),
        count_if(is_non_empty("sourceurl")).alias("rows_with_url"),
        count_distinct("eventid").alias("distinct_ids"),
    )


def compare_loaders(lines: DataFrame) -> DataFrame:
    """Compare each numeric field's mean between the flat loader (defaults to null) and nested loader (defaults to zero).

    ``lost_values`` counts the non-zero values that the flat loader parses but the nested loader turns into zero.
    Each distinct raw value of a field is parsed only once per loader.
    """
    fields_sql = ", ".join(
        field_at(FIELD_ARRAY_COLUMN, field.position) for field in NUMERIC_FIELDS
    )
    raw_values = split_lines(lines.select("line")).selectExpr(
        f"posexplode(array({fields_sql})) AS (index, text)"
    )
    value_counts = raw_values.groupBy("index", "text").count()

    indexes_by_types: dict[tuple, list[str]] = {}
    for index, field in enumerate(NUMERIC_FIELDS):
        indexes_by_types.setdefault((field.data_type, field.nested_type), []).append(
            str(index)
        )
    flat_sql, nested_sql = "CASE", "CASE"
    for (flat_type, nested_type), indexes in indexes_by_types.items():
        flat_sql += f" WHEN index IN ({', '.join(indexes)}) THEN double({value_or_null('text', flat_type)})"
        nested_sql += f" WHEN index IN ({', '.join(indexes)}) THEN double({value_or_default('text', nested_type)})"
    parsed_values = value_counts.selectExpr(
        "index", "count", f"{flat_sql} END AS flat", f"{nested_sql} END AS nested"
    )

    def weighted_mean(col_name: str) -> Column:
        weight = when(is_finite(col_name), col("count"))
        return try_divide(F.sum(col(col_name) * weight), F.sum(weight))

    all_fields = lines.sparkSession.range(0, len(NUMERIC_FIELDS), 1, 1).selectExpr(
        "int(id) AS index"
    )
    summary = (
        parsed_values.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("index")
        .agg(
            total(when(col("flat").isNull(), col("count"))).alias("flat_nulls"),
            total(when((col("flat") != 0) & (col("nested") == 0), col("count"))).alias(
                "lost_values"
            ),
            weighted_mean("flat").alias("flat_mean"),
            weighted_mean("nested").alias("nested_mean"),
        )
    )
    field_name = get(lit([field.name for field in NUMERIC_FIELDS]), col("index"))
    return summary.select(
        field_name.alias("field_name"),
        "flat_nulls",
        "lost_values",
        "flat_mean",
        "nested_mean",
    )


def compare_formats(lines: DataFrame, folder: str) -> DataFrame:
    """Write the lines as text, gzip, JSON Lines and Parquet, read each back, and compare their sizes."""
    spark = lines.sparkSession
    raw_lines = lines.select("line")
    raw_lines.write.text(f"{folder}/text", compression="none")
    raw_lines.write.text(f"{folder}/gzip", compression="gzip")
    events = save_parquet(parse_flat(raw_lines), f"{folder}/parquet")
    events.write.json(f"{folder}/jsonl", compression="none")

    dfs_by_format = {
        "text": spark.read.text(escape_glob(f"{folder}/text")),
        "gzip": spark.read.text(escape_glob(f"{folder}/gzip")),
        "jsonl": spark.read.schema(FLAT_SCHEMA).json(escape_glob(f"{folder}/jsonl")),
        "parquet": events,
    }
    raw_bytes = raw_lines.agg(total(octet_length("line") + 1)).first()[0]
    reports = [
        df.agg(
            lit(format_name).alias("format_name"),
            count("*").alias("record_count"),
            lit(raw_bytes).cast("bigint").alias("raw_bytes"),
            lit(Folder(spark, f"{folder}/{format_name}").data_bytes())
            .cast("bigint")
            .alias("stored_bytes"),
        )
        for format_name, df in dfs_by_format.items()
    ]
    return reduce(DataFrame.union, reports).withColumn(
        "size_ratio", try_divide("stored_bytes", "raw_bytes")
    )


def _line_count_aggs() -> list[Column]:
    return [
        count("*").alias("line_count"),
        F.sum(octet_length("line")).alias("byte_count"),
    ]
