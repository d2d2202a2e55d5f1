"""Read the Parquet tables in a data directory, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from tidings.schema import FLAT_SCHEMA, nested_schema
from tidings.session import apply_tuning_defaults
from tidings.sources.file_stream import file_stream_reader
from tidings.storage.folder import escape_glob

# Explicit schemas avoid reading file footers for schema inference in every job.
SCHEMAS: dict[str, StructType | str] = {
    "event_lines": "line_id bigint, file_name string, line string",
    "daily_lines": "line_id bigint, file_name string, arrived_at timestamp, line string",
    "event_archives": "archive_id bigint, archive_name string, content binary",
    "event_json": "line_id bigint, line string",
    "outlet_lines": "line_id bigint, line string",
    "world_events": FLAT_SCHEMA,
    "event_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("received_at", TimestampType()),
            *FLAT_SCHEMA,
        ]
    ),
    "nested_events": nested_schema(id_type=LongType()),
    "query_runs": "run_id bigint, query_text string, iteration int, started_at timestamp, elapsed_secs double",
    "event_codes": "eventcode string, parent_code string, code_label string",
    "country_codes": (
        "actor_country string, geo_country string, country_name string, region_name string,"
        " capital_lat double, capital_long double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory, whether stored as a single file or a directory of files."""
    return (
        apply_tuning_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(escape_glob(f"{data_dir}/{name}.parquet"))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once as it arrives."""
    reader = file_stream_reader(apply_tuning_defaults(spark), files_per_batch).schema(
        SCHEMAS[name]
    )
    # The streaming file source rejects a path to a single file but accepts a glob that matches one.
    return reader.parquet(f"{escape_glob(str(data_dir))}/{{{name}.parquet}}")
