"""Load raw files into tables, either cached for the session or persisted as Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from tidings.ingest.unpack import unpack_archives
from tidings.schema import (
    ARCHIVE_COLUMN_NAMES,
    FIRST_YEAR,
    FLAT_SCHEMA,
    LAST_MONTHLY_YEAR,
)
from tidings.session import apply_tuning_defaults
from tidings.sinks.parquet import QuarantineSplit
from tidings.sources.delimited import (
    InferredColumns,
    infer_columns,
    parse_delimited,
    parse_inferred,
)
from tidings.sources.events import parse_flat, parse_nested
from tidings.sources.json_records import save_records
from tidings.sources.jsonl import InferredTable, infer_table, read_json_lines
from tidings.sources.raw_files import (
    GZIP_BYTES_PER_TASK,
    scan_folder,
    scan_patterns,
    scan_years,
    stream_folder,
)
from tidings.storage.saved_table import SavedTable
from tidings.tables.catalog import RegisteredTable, register_table


def load_year_table(
    spark: SparkSession,
    folder: str,
    start_year: int,
    end_year: int,
    cache: bool = True,
    table_name: str = "events",
    nested: bool = False,
    allow_missing_years: bool = False,
    archive_names: bool = False,
) -> RegisteredTable:
    """Load a range of years from a raw folder into a registered table, eagerly caching it by default.

    Files are selected by the year prefix of their name and may be plain or compressed. The folder
    path must end in '/'. Each line becomes one row in the flat schema, or the nested schema if ``nested`` is set.
    With ``archive_names``, columns use the archive's original names, such as ``Day`` and ``Year`` for
    ``eventday`` and ``eventyear``.
    """
    lines = scan_years(
        apply_tuning_defaults(spark), folder, start_year, end_year, allow_missing_years
    ).select("line")
    return register_table(_parse(lines, nested, archive_names), table_name, cache)


def load_matching_files(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str],
    cache: bool = True,
    table_name: str = "events",
    allow_unmatched: bool = False,
    archive_names: bool = False,
) -> RegisteredTable:
    """Load files matching glob patterns such as ``2006*`` into a flat table with a ``file_name`` column."""
    lines = scan_patterns(
        apply_tuning_defaults(spark),
        folder,
        patterns,
        allow_unmatched,
        GZIP_BYTES_PER_TASK,
    )
    return register_table(_parse(lines, False, archive_names), table_name, cache)


def load_archives(
    spark: SparkSession,
    archive_folder: str,
    raw_folder: str,
    start_year: int = FIRST_YEAR,
    end_year: int = LAST_MONTHLY_YEAR,
    table_name: str = "events",
    archive_names: bool = False,
) -> RegisteredTable:
    """Run end-to-end ingestion: unpack new archives into the raw folder, then load and cache a range of years.

    Years with no files are skipped. Use ``bad_archives`` to list unreadable downloads.
    """
    folder = unpack_archives(apply_tuning_defaults(spark), archive_folder, raw_folder)
    return load_year_table(
        spark,
        folder,
        start_year,
        end_year,
        True,
        table_name,
        allow_missing_years=True,
        archive_names=archive_names,
    )


def load_json_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> InferredTable:
    """Load JSON Lines into a registered table with an inferred schema, skipping lines that are not JSON objects.

    Every key becomes a column by default. With ``columns``, the table has those plus the full ``record`` as a VARIANT.
    """
    table = infer_table(read_json_lines(spark, path), columns)
    register_table(table.rows, table_name)
    return table


def store_json_table(lines: DataFrame, folder: str, table_name: str) -> QuarantineSplit:
    """Save JSON lines as typed records in a fixed-schema table, quarantine invalid lines, and register the table."""
    result = save_records(lines, folder)
    register_table(result.clean, table_name)
    return result


def load_delimited_table(
    lines: DataFrame, header: str, table_name: str, min_share: float = 0.95
) -> InferredColumns:
    """Load tab-delimited lines into a registered table, naming columns from ``header``, and return the inferred types."""
    columns = infer_columns(lines, header, min_share)
    register_table(parse_inferred(lines, columns), table_name)
    return columns


def convert_to_parquet(
    spark: SparkSession,
    raw_folder: str,
    table_path: str,
    nested: bool = False,
    archive_names: bool = False,
    for_lookups: bool = False,
) -> SavedTable:
    """Parse a whole raw folder once and save it as Parquet partitioned by event year, replacing any existing table.

    The new table is published only if its row count matches the input line count. With ``for_lookups``,
    the data layout is optimized for ``lookup_events``, and later writes preserve that layout.
    """
    lines = scan_folder(
        apply_tuning_defaults(spark), raw_folder, GZIP_BYTES_PER_TASK
    ).select("line")
    observation = Observation()

    def validate_row_count(written_df: DataFrame) -> None:
        row_count = written_df.count()
        # Re-executed tasks are double-counted in observed metrics, so recount the source files on a mismatch.
        if (not row_count or row_count != observation.get["lines"]) and row_count != (
            line_count := lines.count()
        ):
            raise RuntimeError(
                f"{raw_folder} has {line_count} lines, but {row_count} rows were saved"
            )

    year_col, event_id_col = (
        ARCHIVE_COLUMN_NAMES[name] if archive_names else name
        for name in ("eventyear", "eventid")
    )
    table = SavedTable(
        spark, table_path, year_col, lookup_key=event_id_col if for_lookups else None
    )
    observed_lines = lines.observe(observation, count("*").alias("lines"))
    events = _parse(
        observed_lines if for_lookups else _repartition_by_year(observed_lines),
        nested,
        archive_names,
    )
    table.replace(events, check=validate_row_count, grouped=not for_lookups)
    return table


def load_new_files(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    run_number: int,
    files_per_batch: int | None = None,
    archive_names: bool = False,
) -> DataFrame:
    """Incrementally append unprocessed files to ``<folder>/events`` and return that table.

    Each row includes its ``file_name`` and the ``run_number`` that loaded it. Runs as a streaming query
    with an ``availableNow`` trigger. The checkpoint in ``<folder>/progress`` tracks loaded files and the
    table exposes only committed batches, so each file is loaded exactly once, even across restarts.
    """
    events = _parse(
        stream_folder(
            apply_tuning_defaults(spark),
            raw_folder,
            files_per_batch,
            GZIP_BYTES_PER_TASK,
        ),
        False,
        archive_names,
    )
    output_df = events.withColumn("run_number", lit(run_number))
    writer = output_df.writeStream.format("parquet").option(
        "checkpointLocation", f"{folder}/progress"
    )
    writer.trigger(availableNow=True).start(f"{folder}/events").awaitTermination()
    return spark.read.schema(output_df.schema).parquet(f"{folder}/events")


def _repartition_by_year(lines: DataFrame) -> DataFrame:
    """Repartition raw lines by event year before full parsing, since text shuffles half the bytes of parsed rows."""
    prefix_schema = FLAT_SCHEMA[: FLAT_SCHEMA.names.index("eventyear") + 1]
    parsed = parse_delimited(lines.withColumn("raw_line", col("line")), prefix_schema)
    return (
        parsed.select("eventyear", col("raw_line").alias("line"))
        .hint("rebalance", "eventyear")
        .select("line")
    )


def _parse(lines: DataFrame, nested: bool, archive_names: bool) -> DataFrame:
    events = parse_nested(lines) if nested else parse_flat(lines)
    return events.withColumnsRenamed(ARCHIVE_COLUMN_NAMES) if archive_names else events
