"""Daily incremental load: validate new feed files, upsert them into the events table and aggregate by country."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id, struct

from tidings.functions.values import event_count, mean_tone, mention_sum
from tidings.ingest.screening import validate_lines
from tidings.operators.ranking import top_per_group
from tidings.schema import ARCHIVE_COLUMN_NAMES, EVENT_COLUMNS, FLAT_SCHEMA
from tidings.session import apply_tuning_defaults
from tidings.sources.raw_files import stream_folder
from tidings.storage.folder import Folder, escape_glob
from tidings.storage.saved_table import SavedTable, isin_null_safe
from tidings.storage.scratch import materialize, scratch_space
from tidings.streaming.job import start
from tidings.tables.upkeep import align_column_names

_LINEAGE_COLUMNS = ["file_name", "position"]


def refresh_events(
    spark: SparkSession, feed_folder: str, events: SavedTable, folder: str
) -> DataFrame:
    """Upsert unprocessed feed files into ``events`` and return the refreshed summary.

    The feed is a raw folder of plain and gzip text. For each event id, the latest valid line, ordered by file name
    and position in the file, replaces all stored rows, so a late-arriving file cannot overwrite newer data. The tables
    ``accepted``, ``quarantine`` (rejected lines, verbatim) and ``summary`` (by year and country) go in ``folder``.

    Only changed years are rewritten and re-aggregated, and a run without new files reads no events. Every step
    is idempotent, so restarting an interrupted run neither loses nor duplicates data.
    """
    job_folder = Folder(apply_tuning_defaults(spark), folder)
    summary = SavedTable(spark, f"{folder}/summary")
    events.create(FLAT_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark):
            latest_df = _log_and_get_latest_events(batch_df, batch_id, job_folder)
            if latest_df is not None:
                summary_was_current = summary.last_batch() == events.version()
                changed_years = events.upsert(
                    align_column_names(events, latest_df), ["eventid"]
                )
                if summary_was_current:
                    _refresh_summary(events, summary, changed_years)

    feed = stream_folder(spark, feed_folder, with_blocks=True)
    start(
        spark, feed.writeStream.foreachBatch(upsert_batch), folder, None
    ).awaitTermination()
    # The summary is stale on the first run, after a stop between the two writes, or if another job changed the events.
    if summary.last_batch() != events.version():
        _refresh_summary(events, summary)
    return summary.read()


def _log_and_get_latest_events(
    batch_df: DataFrame, batch_id: int, job_folder: Folder
) -> DataFrame | None:
    """Validate and log a batch, then return the latest event for each of its ids, or None if no line is valid."""
    # A task reads a block from its start, so the monotonically increasing id orders the lines within the block.
    position = struct("block.*", monotonically_increasing_id().alias("number"))
    lines_with_position = batch_df.select(
        "file_name", position.alias("position"), "line"
    ).hint("rebalance")
    validated_df = materialize(validate_lines(lines_with_position))
    valid_df = validated_df.filter("verdict = 'ok'").select(
        *_LINEAGE_COLUMNS, *EVENT_COLUMNS
    )
    _write_batch_log_once(valid_df, job_folder, "accepted", batch_id)
    _write_batch_log_once(
        validated_df.filter("verdict != 'ok'").select(
            *_LINEAGE_COLUMNS, "verdict", "line"
        ),
        job_folder,
        "quarantine",
        batch_id,
    )

    if (first_file := valid_df.agg(F.min("file_name")).first()[0]) is None:
        return None
    # Only later files can supersede this batch. Unless a file is late, predicate pushdown skips all earlier batches.
    accepted_df = batch_df.sparkSession.read.schema(valid_df.schema).parquet(
        escape_glob(job_folder / "accepted")
    )
    event_ids = valid_df.select("eventid").distinct()
    candidates_df = accepted_df.filter(col("file_name") >= first_file).join(
        event_ids, "eventid", "left_semi"
    )
    latest_df = top_per_group(
        candidates_df, ["eventid"], [desc(name) for name in _LINEAGE_COLUMNS], 1, "rank"
    )
    return materialize(latest_df.select(EVENT_COLUMNS))


def _write_batch_log_once(
    df: DataFrame, job_folder: Folder, log_name: str, batch_id: int
) -> None:
    if not job_folder.has(f"{log_name}/batch={batch_id}"):
        staging_path = f"{log_name}/_draft-{uuid.uuid4().hex}"
        df.write.parquet(job_folder / staging_path)
        job_folder.move(staging_path, f"{log_name}/batch={batch_id}")


def _refresh_summary(
    events: SavedTable, summary: SavedTable, years: set[int | None] | None = None
) -> None:
    """Recompute the summary for ``years`` (all by default) and record the events table version it reflects."""
    is_stale = lit(True) if years is None else isin_null_safe("eventyear", years)
    events_df = (
        events.read()
        .withColumnRenamed(ARCHIVE_COLUMN_NAMES["eventyear"], "eventyear")
        .filter(is_stale)
    )
    summary_df = events_df.groupBy("eventyear", "actiongeo_countrycode").agg(
        event_count(), mention_sum(), mean_tone()
    )
    if years is not None:
        summary_df = summary_df.union(summary.read().filter(~is_stale.eqNullSafe(True)))
    summary.replace(summary_df.hint("rebalance"), batch=events.version())
