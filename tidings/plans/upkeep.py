"""Plans for saving and maintaining the event table."""

from __future__ import annotations

import sys
from collections.abc import Callable
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    struct,
)

from tidings.analytics.overview import totals_by
from tidings.functions.values import (
    event_count,
    null_if_not_finite,
    is_material_conflict,
    mention_sum,
)
from tidings.ingest.load import convert_to_parquet
from tidings.ingest.sync import sync_folder
from tidings.operators.ordering import save_sorted
from tidings.plans.common import resolve_output_folder, raw_folder, world_events
from tidings.schema import EVENT_COLUMNS, FLAT_SCHEMA
from tidings.sinks.parquet import is_clustered_by, save_parquet
from tidings.sinks.raw_files import write_single_files
from tidings.sources.data_folder import read_table
from tidings.sources.events import parse_flat
from tidings.sources.raw_files import list_raw_files
from tidings.storage.compaction import compact, file_counts
from tidings.storage.folder import Folder, escape_glob
from tidings.storage.lookup import lookup_events
from tidings.storage.saved_table import SavedTable
from tidings.storage.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)
from tidings.streaming.refresh import refresh_events
from tidings.tables import upkeep


def scan_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the events partitioned by year, and read back 2010-2012 material conflict with at least 10 mentions.

    Partition and column pruning limit the scan to those years and the required columns.
    """
    events = _save_partitioned_by_year(
        spark, data_dir, resolve_output_folder(spark, output, "events")
    ).read()
    predicate = (
        col("eventyear").between(2010, 2012)
        & is_material_conflict()
        & (col("nummentions") >= 10)
    )
    return events.filter(predicate).select(
        "eventid",
        "eventyear",
        "eventday",
        "actor1name",
        "actor2name",
        "actiongeo_fullname",
        "nummentions",
    )


def lookup_events_by_id(
    spark: SparkSession, data_dir: str, output: str | None = None, latest: int = 50
) -> DataFrame:
    """Save the events for point lookups, and use data skipping to fetch those referenced by the ``latest`` updates."""
    table = SavedTable(
        spark,
        resolve_output_folder(spark, output, "events"),
        "eventyear",
        lookup_key="eventid",
    )
    table.replace(world_events(spark, data_dir))
    updates = (
        read_table(spark, data_dir, "event_updates")
        .orderBy(desc("update_id"))
        .limit(latest)
    )
    return lookup_events(
        spark, table.path, [row.eventid for row in updates.select("eventid").collect()]
    )


def preview_event_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored values that the updates would change or clear in each column, without merging them."""
    return upkeep.preview_merge(
        world_events(spark, data_dir), read_table(spark, data_dir, "event_updates")
    )


def upsert_event_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the updates into a saved copy of the events by id, and return every row with its merge action."""
    folder = resolve_output_folder(spark, output, "merge")
    table = _save_partitioned_by_year(spark, data_dir, f"{folder}/events")
    merge_result = upkeep.merge_updates(
        table, read_table(spark, data_dir, "event_updates"), f"{folder}/log"
    )
    return (
        table.read()
        .join(
            merge_result.accepted.select("eventid", "merge_action", "update_id"),
            "eventid",
            "left",
        )
        .select(
            *EVENT_COLUMNS,
            coalesce("merge_action", lit("kept")).alias("merge_action"),
            "update_id",
        )
    )


def reload_one_year(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = 2005
) -> DataFrame:
    """Reload one year's partition in a saved copy of the events from its raw files, and return totals per year."""
    folder = resolve_output_folder(spark, output, "reload")
    table = _save_partitioned_by_year(spark, data_dir, f"{folder}/events")
    upkeep.reload_year(table, raw_folder(spark, data_dir), year, f"{folder}/log")
    return totals_by(table.read(), ["eventyear"])


def publish_open_table(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = 2005
) -> DataFrame:
    """Convert, replace, merge and reload one table, reporting totals from a direct Parquet read after each step."""
    folder = resolve_output_folder(spark, output, "open")
    raw_dir = raw_folder(spark, data_dir)
    table = convert_to_parquet(spark, raw_dir, f"{folder}/events", archive_names=True)
    reports = []

    def record_totals() -> None:
        snapshot = spark.read.parquet(escape_glob(table.path))
        totals = snapshot.groupBy(col("Year").cast("bigint").alias("eventyear")).agg(
            event_count(), mention_sum()
        )
        stage = lit(len(reports) + 1)
        columns = lit(",".join(sorted(snapshot.columns)))
        reports.append(
            materialize(
                totals.select(
                    stage.alias("stage_number"), "*", columns.alias("column_names")
                )
            )
        )

    record_totals()
    events = upkeep.align_column_names(table, world_events(spark, data_dir))
    table.replace(events, grouped=is_clustered_by(events, table.partition_by))
    record_totals()
    upkeep.merge_updates(
        table,
        read_table(spark, data_dir, "event_updates"),
        new_scratch_path(spark, "merge_log"),
    )
    record_totals()
    upkeep.reload_year(table, raw_dir, year, new_scratch_path(spark, "reload_log"))
    record_totals()
    return reduce(DataFrame.union, reports)


def restore_table_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a recovery drill: interrupt, retry, roll back and restore a load, reading totals directly from Parquet."""
    table = SavedTable(
        spark,
        f"{new_scratch_path(spark, 'drill')}/events",
        "eventyear",
        keep_versions=True,
    )
    feed = parse_flat(read_table(spark, data_dir, "daily_lines").select("line"))

    def inject_failure(source: str, target: str) -> None:
        if target == "events":
            raise InterruptedError(
                "the old rows are out of the way, and the new ones are not yet in place"
            )

    def simulate_failed_load() -> None:
        with suppress(InterruptedError):
            table.replace(feed, before_rename=inject_failure)

    stages = [
        lambda: table.replace(world_events(spark, data_dir)),
        simulate_failed_load,
        lambda: table.replace(feed),
    ]
    reports = []
    for stage_number, stage in enumerate(
        [*stages, lambda: table.restore(1), lambda: table.restore(2)], 1
    ):
        stage()
        snapshot = spark.read.parquet(escape_glob(table.path))
        group_keys = lit(stage_number).alias("stage_number"), col("eventyear").cast(
            "bigint"
        ).alias("eventyear")
        by_year = snapshot.groupBy(
            *group_keys, lit(table.version()).alias("version_number")
        )
        reports.append(materialize(by_year.agg(event_count(), mention_sum())))
    return reduce(DataFrame.union, reports)


def sync_raw_folder(
    spark: SparkSession,
    data_dir: str,
    first_run: str = "2014-02-14T12:00:00Z",
    withdrawn_before: str = "20140108",
    compressed_before: str = "20140201",
) -> DataFrame:
    """Replay the feed over four syncs with new, extended, compressed and removed files, and report each file per run."""
    folder = new_scratch_path(spark, "sync")
    lines = read_table(spark, data_dir, "daily_lines")
    feed = Folder(spark, f"{folder}/feed")
    file_name_col = col("file_name")
    is_late = col("arrived_at") >= lit(first_run).cast("timestamp")
    reports = []

    def sync_and_report() -> None:
        result = sync_folder(spark, feed.path, f"{folder}/events")
        totals = (
            result.table.read().groupBy("file_name").agg(event_count(), mention_sum())
        )
        file_report = (
            result.changes.drop("line_count")
            .join(totals, "file_name", "full")
            .fillna({"event_count": 0})
        )
        reports.append(
            materialize(
                file_report.select(lit(len(reports) + 1).alias("run_number"), "*")
            )
        )

    write_single_files(lines.filter(~is_late), feed.path)
    sync_and_report()
    _add_feed_files(
        lines.join(
            lines.filter(is_late).select("file_name").distinct(),
            "file_name",
            "left_semi",
        ),
        feed,
    )
    sync_and_report()
    _remove_feed_files(
        feed, lambda file_name: file_name < max(withdrawn_before, compressed_before)
    )
    lines_to_compress = lines.filter(
        (file_name_col >= withdrawn_before) & (file_name_col < compressed_before)
    )
    _add_feed_files(
        lines_to_compress.withColumn("file_name", concat(file_name_col, lit(".gz"))),
        feed,
    )
    sync_and_report()
    sync_and_report()
    return reduce(DataFrame.union, reports)


def refresh_from_feed(
    spark: SparkSession, data_dir: str, cutoff: str = "20140215"
) -> DataFrame:
    """Run the daily job on the feed files before ``cutoff``, then on all files, and return each run's summary."""
    folder = new_scratch_path(spark, "refresh")
    table = _save_partitioned_by_year(spark, data_dir, f"{folder}/events")
    lines = read_table(spark, data_dir, "daily_lines")
    is_before_cutoff = col("file_name") < cutoff
    summaries = []
    for run_number, batch_filter in enumerate([is_before_cutoff, ~is_before_cutoff], 1):
        write_single_files(
            lines.filter(batch_filter),
            f"{folder}/feed/delivery-{run_number}",
            order="line_id",
        )
        summary = refresh_events(spark, f"{folder}/feed", table, f"{folder}/job")
        summaries.append(
            materialize(summary.select(lit(run_number).alias("run_number"), "*"))
        )
    return reduce(DataFrame.union, summaries)


def compact_saved_table(
    spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Simulate daily loads with one file per day and year partition, compact them, and report file counts per year."""
    events = parse_flat(
        read_table(spark, data_dir, "daily_lines").select("file_name", "line")
    )
    table = SavedTable(
        spark, new_scratch_path(spark, "daily_events"), "eventyear"
    ).create(FLAT_SCHEMA)
    file_names = (
        read_table(spark, data_dir, "daily_lines").select("file_name").distinct()
    )
    # The unpartitioned window is safe because it only processes one row per file.
    days, metrics = materialize_and_measure(
        file_names.withColumn("day", row_number().over(Window.orderBy("file_name")))
    )
    by_day = (
        events.join(days, "file_name")
        .repartitionById(max(metrics["rows"], 1), "day")
        .drop("file_name", "day")
    )
    table.replace_partitions(by_day, lambda year: True, rows_per_file=sys.maxsize)

    # Wrap the join key in a struct so that null years match.
    year_key = struct("eventyear").alias("year")
    before = materialize(
        file_counts(table).select(year_key, col("file_count").alias("files_before"))
    )
    compact(table, rows_per_file)
    after = file_counts(table).select(
        year_key, col("file_count").alias("files_after"), "max_file_rows"
    )
    totals = table.read().groupBy(year_key).agg(event_count(), mention_sum())
    return (
        totals.join(before, "year")
        .join(after, "year")
        .select("year.eventyear", "*")
        .drop("year")
    )


def dedupe_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the events deduplicated by id, and report how many copies and versions each id had."""
    deduped = upkeep.dedupe_events(
        world_events(spark, data_dir), resolve_output_folder(spark, output, "deduped")
    ).accepted
    return deduped.select(
        "eventid",
        "copy_count",
        "version_count",
        "nummentions",
        null_if_not_finite("avgtone").alias("avgtone"),
    )


def event_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the history of each corrected event's measures, with a validity interval for each version."""
    history = upkeep.build_measure_history(read_table(spark, data_dir, "event_updates"))
    return save_parquet(history, resolve_output_folder(spark, output, "history"))


def collapse_duplicate_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one record per real-world event, deduplicating reports that have different event ids."""
    deduped = upkeep.collapse_reports(world_events(spark, data_dir))
    return save_parquet(deduped, resolve_output_folder(spark, output, "happenings"))


def sort_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save all events sorted by date, then by descending mention count, and return each row's sort position."""
    sort_keys = [
        asc_nulls_last("eventday"),
        desc_nulls_last("nummentions"),
        asc_nulls_last("eventid"),
    ]
    sorted_events = save_sorted(
        world_events(spark, data_dir),
        sort_keys,
        resolve_output_folder(spark, output, "sorted"),
        "sort_position",
    )
    return sorted_events.select("sort_position", "eventday", "nummentions", "eventid")


def _save_partitioned_by_year(
    spark: SparkSession, data_dir: str, path: str
) -> SavedTable:
    table = SavedTable(spark, path, partition_by="eventyear")
    table.replace(world_events(spark, data_dir))
    return table


def _add_feed_files(lines: DataFrame, feed: Folder) -> None:
    """Add complete files to a replayed feed, replacing existing files with the same names."""
    staging = Folder(
        feed.spark, write_single_files(lines, new_scratch_path(feed.spark, "parcel"))
    )
    _remove_feed_files(
        feed,
        {file.name for file in list_raw_files(feed.spark, staging.path)}.__contains__,
    )
    for entry in staging.names():
        staging.move(entry, entry, into=feed)


def _remove_feed_files(feed: Folder, should_remove: Callable[[str], bool]) -> None:
    """Move files whose names satisfy ``should_remove`` from a replayed feed to a scratch folder."""
    scratch_folder = Folder(feed.spark, new_scratch_path(feed.spark, "withdrawn"))
    scratch_folder.create()
    files_to_remove = [
        file
        for file in list_raw_files(feed.spark, feed.path)
        if should_remove(file.name)
    ]
    for entry in {file.entry.partition("/")[0] for file in files_to_remove}:
        feed.move(entry, entry, into=scratch_folder)
