"""Plans that load archives, raw files and JSON Lines into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, substring_index

from tidings.analytics.news import OUTLET_SCHEMA
from tidings.analytics.overview import totals_by
from tidings.analytics.tone import HIGHEST_TONES_SQL
from tidings.functions.values import event_count, mean_tone, mention_sum
from tidings.ingest import load, unpack
from tidings.ingest.export import export_events
from tidings.ingest.screening import screen_json_lines, screen_lines
from tidings.operators.ranking import top_rows
from tidings.plans.common import resolve_output_folder, raw_folder, world_events
from tidings.schema import FIRST_YEAR, JSON_SCHEMA, LAST_MONTHLY_YEAR
from tidings.sinks.jsonl import to_json_lines, write_json_lines
from tidings.sinks.raw_files import write_archive_files, write_raw_folder
from tidings.sources.archives import scan_archives
from tidings.sources.data_folder import read_table
from tidings.sources.delimited import parse_delimited
from tidings.sources.events import parse_flat, parse_nested
from tidings.sources.json_records import profile_keys
from tidings.sources.raw_files import scan_folder
from tidings.storage.scratch import materialize, new_scratch_path
from tidings.tables.catalog import register_table

_DEFAULT_GLOB_PATTERNS = ("2006*", "198[0-4].csv*", "201?12.*", "{1997,2003}.csv")
_HEADER = "\t".join(JSON_SCHEMA.names)
_COLUMN_REPORT_DDL = "column_name string, field_position int, data_type string, filled_count bigint, misfit_count bigint"


def scan_zip_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events directly from valid archives, without extracting to a raw folder, and aggregate by year."""
    return totals_by(
        parse_flat(
            scan_archives(spark, _stage_archives(spark, data_dir)).select("line")
        ),
        ["eventyear"],
    )


def archives_to_period_gzip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack the downloaded zip archives into gzip text by period, and return a summary of each period."""
    folder = unpack.unpack_archives(
        spark,
        _stage_archives(spark, data_dir),
        resolve_output_folder(spark, output, "raw"),
    )
    return unpack.unpack_report(spark, folder)


def archives_to_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Unpack zip archives to gzip files, load them into a cached table, and count events by year and class."""
    table = load.load_archives(
        spark,
        _stage_archives(spark, data_dir),
        resolve_output_folder(spark, output, "raw"),
        table_name="unpacked_events",
    )
    return spark.sql(f"""
        SELECT eventyear, quadclass, count(*) AS event_count, sum(nummentions) AS mention_sum
        FROM {table.name} GROUP BY eventyear, quadclass
        """)


def load_year_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw files for 1979 to 2005 into the cached table ``early_events``."""
    folder = raw_folder(spark, data_dir)
    return load.load_year_table(
        spark, folder, 1979, 2005, table_name="early_events", allow_missing_years=True
    ).rows


def load_file_patterns(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = _DEFAULT_GLOB_PATTERNS
) -> DataFrame:
    """Load raw files matching glob patterns as ``picked_events``; report counts and date ranges by file and year."""
    folder = raw_folder(spark, data_dir)
    load.load_matching_files(
        spark,
        folder,
        patterns,
        False,
        "picked_events",
        allow_unmatched=True,
        archive_names=True,
    )
    return spark.sql("""
        SELECT file_name, Year AS eventyear, count(*) AS event_count, min(Day) AS first_day, max(Day) AS last_day
        FROM picked_events GROUP BY file_name, Year
        """)


def top_tone_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quick-start example: load the raw files for 1979 to 2005 and query the top ten events by tone."""
    load_year_table(spark, data_dir)
    return spark.sql(HIGHEST_TONES_SQL, args={"table": "early_events", "count": 10})


def nested_counts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all years of raw files as a nested table, and count events per target country using struct fields."""
    folder = raw_folder(spark, data_dir)
    table = load.load_year_table(
        spark,
        folder,
        FIRST_YEAR,
        LAST_MONTHLY_YEAR,
        False,
        "nested_archive",
        nested=True,
        allow_missing_years=True,
    )
    return spark.sql(f"""
        SELECT
            actor2.countrycode AS target_country,
            count(*) AS event_count,
            sum(nummentions) AS mention_sum,
            count_if(actiongeo.type = 0) AS unplaced_count
        FROM {table.name} GROUP BY actor2.countrycode
        """)


def load_events_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into the 58 typed columns and register the result as ``flat_events``."""
    return register_table(
        parse_flat(_read_numbered_lines(spark, data_dir, "event_lines")), "flat_events"
    ).rows


def load_events_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines into actor and location structs and register the result as ``structured_events``."""
    return register_table(
        parse_nested(_read_numbered_lines(spark, data_dir, "event_lines")),
        "structured_events",
    ).rows


def load_delimited(
    spark: SparkSession, data_dir: str, schema: str = OUTLET_SCHEMA
) -> DataFrame:
    """Parse the tab-delimited list of news outlets using ``schema``."""
    return parse_delimited(read_table(spark, data_dir, "outlet_lines"), schema)


def infer_delimited_types(
    spark: SparkSession, data_dir: str, header: str = _HEADER, min_share: float = 0.95
) -> DataFrame:
    """Load raw lines as ``typed_events`` given only a header line, and report each column's inferred type."""
    lines_df = read_table(spark, data_dir, "event_lines").select("line")
    return spark.createDataFrame(
        load.load_delimited_table(lines_df, header, "typed_events", min_share),
        _COLUMN_REPORT_DDL,
    )


def first_rows(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Preview the first ``count`` records of the raw files in the nested schema. Only those lines are parsed."""
    preview_df = top_rows(
        read_table(spark, data_dir, "event_lines"),
        ["file_name", "line_id"],
        count,
        "row_position",
    )
    return parse_nested(preview_df.select("row_position", "line"))


def convert_to_jsonl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each raw line as a JSON object, and return the objects with their field and null counts."""
    json_df = materialize(
        to_json_lines(
            _read_numbered_lines(spark, data_dir, "event_lines"), JSON_SCHEMA
        ),
        "objects",
    )
    write_json_lines(json_df, resolve_output_folder(spark, output, "jsonl"))
    return json_df


def scan_jsonl_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load JSON Lines files as the table ``inferred_events`` using schema inference, and report its columns."""
    folder = new_scratch_path(spark, "event_json")
    read_table(spark, data_dir, "event_json").select("line").write.text(folder)
    return load.load_json_table(spark, folder, "inferred_events").columns


def store_json_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store complete JSON objects as the table ``json_records``, and profile each key's value types and range."""
    lines_df = _read_numbered_lines(spark, data_dir, "event_json")
    load.store_json_table(
        lines_df, resolve_output_folder(spark, output, "json_records"), "json_records"
    )
    return profile_keys(spark.table("json_records"))


def load_jsonl_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON lines that conform to the event schema and quarantine the rest."""
    lines_df = _read_numbered_lines(spark, data_dir, "event_json")
    return screen_json_lines(
        lines_df, resolve_output_folder(spark, output, "screened_json")
    ).clean


def validate_event_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split raw lines into a typed table and a quarantine table, and return each line's validation result."""
    lines_df = read_table(spark, data_dir, "event_lines")
    screening_result = screen_lines(
        lines_df, resolve_output_folder(spark, output, "screened")
    )
    columns = ["line_id", "file_name", "field_count", "verdict"]
    return screening_result.clean.select(columns).union(
        screening_result.quarantine.select(columns)
    )


def convert_to_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the raw folder to a Parquet table partitioned by year, and aggregate the saved table by year."""
    table = load.convert_to_parquet(
        spark,
        raw_folder(spark, data_dir),
        resolve_output_folder(spark, output, "events"),
    )
    actor1_code = col("actor1code")
    return (
        table.read()
        .groupBy("eventyear")
        .agg(
            event_count(),
            count_if(actor1_code == "").alias("empty_actor1"),
            count_if(actor1_code.isNull()).alias("null_actor1"),
            mention_sum(),
            mean_tone(),
        )
    )


def export_raw_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export events as gzip text by period, then read the files back and return the parsed events."""
    export_result = export_events(
        world_events(spark, data_dir), resolve_output_folder(spark, output, "export")
    )
    lines_df = scan_folder(spark, export_result.raw_folder)
    return parse_flat(
        lines_df.select(substring_index("file_name", ".", 1).alias("period"), "line")
    )


def incremental_file_load(
    spark: SparkSession, data_dir: str, cutoff: str = "20140215"
) -> DataFrame:
    """Replay the daily files through an incremental load and report totals per file and run.

    The load runs once for the files before ``cutoff``, then twice after the remaining files are added.
    """
    landing_dir = new_scratch_path(spark, "inbox")
    table_path = new_scratch_path(spark, "daily_events")
    lines_df = read_table(spark, data_dir, "daily_lines")
    is_before_cutoff = col("file_name") < cutoff

    write_raw_folder(lines_df.filter(is_before_cutoff), landing_dir)
    load.load_new_files(spark, landing_dir, table_path, run_number=1)
    write_raw_folder(lines_df.filter(~is_before_cutoff), landing_dir)
    load.load_new_files(spark, landing_dir, table_path, run_number=2)
    events_df = load.load_new_files(spark, landing_dir, table_path, run_number=3)
    return events_df.groupBy("file_name", "run_number").agg(
        event_count(), mention_sum()
    )


def _read_numbered_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).select("line_id", "line")


def _stage_archives(spark: SparkSession, data_dir: str) -> str:
    return write_archive_files(
        read_table(spark, data_dir, "event_archives"),
        new_scratch_path(spark, "downloads"),
    )
