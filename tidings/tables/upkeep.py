"""Event table maintenance: upserts, year reloads and deduplication."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    max_by,
    struct,
)

from tidings.functions.values import null_if_not_finite, mean_tone
from tidings.operators.history import build_change_history
from tidings.operators.ranking import top_per_group
from tidings.operators.skew import skew_join
from tidings.schema import ARCHIVE_COLUMN_NAMES, EVENT_COLUMNS
from tidings.session import apply_tuning_defaults
from tidings.sinks.parquet import save_parquet, save_with_quarantine
from tidings.sources.events import parse_flat
from tidings.sources.raw_files import scan_years
from tidings.storage.saved_table import SavedTable
from tidings.storage.scratch import materialize

MEASURE_COLUMNS = ["nummentions", "numsources", "numarticles", "avgtone"]
REPORT_DEDUPE_KEYS = [
    "eventday",
    "actor1code",
    "actor2code",
    "eventcode",
    "actiongeo_fullname",
]


@dataclass(frozen=True)
class JobResult:
    """A job's accepted and rejected rows, both backed by saved tables."""

    accepted: DataFrame
    set_aside: DataFrame


def align_column_names(table: SavedTable, events: DataFrame) -> DataFrame:
    """Rename event columns to match the archive schema if the table uses it."""
    return (
        events.withColumnsRenamed(ARCHIVE_COLUMN_NAMES)
        if table.partition_by == ARCHIVE_COLUMN_NAMES["eventyear"]
        else events
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each event ID, breaking ties by highest ``update_id``."""
    latest_first = [desc("received_at"), desc("update_id")]
    return top_per_group(
        updates.filter(col("eventid").isNotNull()), ["eventid"], latest_first, 1, "rank"
    ).drop("rank")


def preview_merge(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the stored values a merge would change or set to null, per column except ``eventid``.

    If the updates null out most values in a column, the batch is likely faulty and should not be merged.
    """
    value_columns = [name for name in EVENT_COLUMNS if name != "eventid"]
    latest_updates = materialize(
        get_latest_updates(updates).select(
            "eventid", struct(value_columns).alias("new")
        ),
        "corrections",
    )
    # Pre-aggregate identical rows before the shuffle, and salt skewed IDs with many distinct rows.
    matched_events = events.join(
        latest_updates.select("eventid"), "eventid", "left_semi"
    )
    versions = materialize(
        matched_events.groupBy("eventid", struct(value_columns).alias("old")).count(),
        "versions",
    )
    joined = skew_join(versions, latest_updates, ["eventid"])
    counts_sql = ", ".join(
        f"named_struct('column_name', '{name}', 'corrected_rows', sum(count),"
        f" 'changed_rows', sum(if(old.{name} <=> new.{name}, 0, count)),"
        f" 'erased_rows', sum(if(old.{name} IS NOT NULL AND new.{name} IS NULL, count, 0)))"
        for name in value_columns
    )
    return (
        joined.selectExpr(f"array({counts_sql}) AS counts")
        .select(inline("counts"))
        .filter("corrected_rows > 0")
    )


def merge_updates(table: SavedTable, updates: DataFrame, log_dir: str) -> JobResult:
    """Upsert corrections and new events into a table partitioned by year.

    The latest update per ID (see ``get_latest_updates``) replaces all stored rows with that ID and
    is logged with a ``merge_action`` of 'updated' or 'inserted'. Updates with a null ID are
    quarantined. Only affected partitions are rewritten, and the previous table version stays
    readable until the merge completes. The merge is idempotent.
    """
    has_id = col("eventid").isNotNull()
    key_locations = materialize(
        table.locate(updates.select("eventid").distinct(), ["eventid"]), "located"
    )
    existing_ids = key_locations.select(
        "eventid", lit("updated").alias("merge_action")
    ).distinct()
    labeled_updates = get_latest_updates(updates).join(existing_ids, "eventid", "left")

    result = JobResult(
        save_parquet(
            labeled_updates.fillna({"merge_action": "inserted"}), f"{log_dir}/merged"
        ),
        save_parquet(updates.filter(~has_id), f"{log_dir}/without_id"),
    )
    table.upsert(
        align_column_names(table, result.accepted.select(EVENT_COLUMNS)),
        ["eventid"],
        located=key_locations,
    )
    return result


def reload_year(table: SavedTable, raw_dir: str, year: int, log_dir: str) -> JobResult:
    """Overwrite one year partition with the records from that year's raw files.

    Records that belong to a different year are quarantined. Files for other years are left
    untouched. If ``raw_dir`` has no records for the year, the partition is emptied.
    """
    lines = scan_years(table.spark, raw_dir, year, year, allow_missing_years=True)
    events = parse_flat(lines.withColumn("raw_line", col("line")))
    validated = save_with_quarantine(
        events,
        col("eventyear") == year,
        log_dir,
        EVENT_COLUMNS,
        ["file_name", "raw_line"],
    )
    table.replace_partitions(
        align_column_names(table, validated.clean),
        lambda partition_year: partition_year == year,
        grouped=True,
    )
    return JobResult(validated.clean, validated.quarantine)


def dedupe_events(events: DataFrame, output_dir: str) -> JobResult:
    """Write events deduplicated by ``select_best_per_event`` and quarantine rows with a null ID."""
    return JobResult(
        save_parquet(select_best_per_event(events), f"{output_dir}/events"),
        save_parquet(
            events.filter(col("eventid").isNull()), f"{output_dir}/without_id"
        ),
    )


def select_best_per_event(events: DataFrame) -> DataFrame:
    """Return the row with the most mentions for each event ID, breaking ties by highest finite tone.

    Adds ``copy_count`` (total rows for the ID) and ``version_count`` (distinct rows for the ID).

    A first pass over the ID column finds duplicate IDs, so only their rows are compared. Both
    steps use partial aggregation before the shuffle, so heavily duplicated IDs do not cause skew.
    """
    apply_tuning_defaults(events.sparkSession)
    events_with_id = events.filter(col("eventid").isNotNull()).select(EVENT_COLUMNS)
    duplicate_ids = materialize(
        events_with_id.groupBy("eventid").count().filter("count > 1").select("eventid"),
        "repeated_ids",
    )
    unique_events = events_with_id.join(duplicate_ids, "eventid", "left_anti")
    duplicate_events = events_with_id.join(duplicate_ids, "eventid", "left_semi")

    versions = duplicate_events.groupBy(EVENT_COLUMNS).agg(count("*").alias("copies"))
    deduplicated = versions.groupBy("eventid").agg(
        max_by(
            struct(EVENT_COLUMNS), struct("nummentions", null_if_not_finite("avgtone"))
        ).alias("kept"),
        F.sum("copies").alias("copy_count"),
        count("*").alias("version_count"),
    )
    return deduplicated.select("kept.*", "copy_count", "version_count").union(
        unique_events.selectExpr("*", "1L", "1L")
    )


def build_measure_history(updates: DataFrame) -> DataFrame:
    """Build the change history of coverage and tone for each updated event, with validity intervals."""
    return build_change_history(
        updates, "eventid", "received_at", "update_id", MEASURE_COLUMNS
    )


def collapse_reports(events: DataFrame) -> DataFrame:
    """Aggregate reports into one row per day, actor pair, event code and location, regardless of event ID."""
    return (
        events.filter(col("eventday").isNotNull())
        .groupBy(REPORT_DEDUPE_KEYS)
        .agg(
            count("*").alias("report_count"),
            count_distinct("eventid").alias("id_count"),
            F.min("eventid").alias("first_eventid"),
            F.max("nummentions").alias("max_mentions"),
            mean_tone(),
        )
    )
