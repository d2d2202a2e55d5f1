"""Load, store and analyse archives of world events with Apache Spark."""

from tidings.ingest.export import export_events
from tidings.ingest.load import (
    convert_to_parquet,
    load_archives,
    load_delimited_table,
    load_json_table,
    load_matching_files,
    load_new_files,
    load_year_table,
    store_json_table,
)
from tidings.ingest.screening import screen_json_lines, screen_lines
from tidings.ingest.sync import sync_folder
from tidings.ingest.unpack import bad_archives, unpack_archives
from tidings.schema import FLAT_SCHEMA, JSON_SCHEMA, nested_schema
from tidings.session import build_session
from tidings.sinks.jsonl import to_json_lines, write_json_lines
from tidings.sources.archives import scan_archives
from tidings.sources.delimited import parse_delimited
from tidings.sources.events import parse_flat, parse_nested
from tidings.sources.json_records import profile_keys, record_value
from tidings.sources.raw_files import scan_folder, scan_patterns, scan_years
from tidings.storage.compaction import compact
from tidings.storage.lookup import lookup_events
from tidings.storage.saved_table import SavedTable
from tidings.storage.scratch import scratch_space
from tidings.streaming.refresh import refresh_events
from tidings.tables.catalog import (
    append_tables,
    append_to_table,
    cache_columns,
    list_tables,
    register_table,
    release_cache,
    run_sql,
)
from tidings.tables.timing import benchmark_statements

__all__ = [
    "FLAT_SCHEMA",
    "JSON_SCHEMA",
    "SavedTable",
    "append_tables",
    "append_to_table",
    "bad_archives",
    "benchmark_statements",
    "build_session",
    "cache_columns",
    "compact",
    "convert_to_parquet",
    "export_events",
    "list_tables",
    "load_archives",
    "load_delimited_table",
    "load_json_table",
    "load_matching_files",
    "load_new_files",
    "load_year_table",
    "lookup_events",
    "nested_schema",
    "parse_delimited",
    "parse_flat",
    "parse_nested",
    "profile_keys",
    "record_value",
    "refresh_events",
    "register_table",
    "release_cache",
    "run_sql",
    "scan_archives",
    "scan_folder",
    "scan_patterns",
    "scan_years",
    "scratch_space",
    "screen_json_lines",
    "screen_lines",
    "store_json_table",
    "sync_folder",
    "to_json_lines",
    "unpack_archives",
    "write_json_lines",
]
