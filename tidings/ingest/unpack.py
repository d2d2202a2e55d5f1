"""Unpack downloaded zip archives into a raw folder of gzip text, partitioned by period.

Archives are processed in batches ("waves") of one or more periods. A batch stages its lines in
``<raw folder>/_waves/<id>`` and writes a receipt (status record) for every archive. Only then are the valid archives
committed, each with a single rename. A later run first completes any pending commits, then unpacks the archives that
have no receipt. As a result, an interruption at any point neither loses nor duplicates lines, lines from a corrupt
archive are never visible, and late-arriving volumes are appended to their period.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when

from tidings.functions.text import extract_period
from tidings.functions.values import total
from tidings.ingest.audit import count_lines_by_file
from tidings.session import apply_tuning_defaults
from tidings.sinks.archive_parts import commit_archives, stage_archives
from tidings.sinks.raw_files import period_file_name
from tidings.sources.archives import list_archives
from tidings.sources.raw_files import scan_folder
from tidings.storage.folder import SUCCESS_MARKER, Folder, escape_glob
from tidings.storage.scratch import materialize, scratch_space

log = logging.getLogger(__name__)

MAX_BATCH_BYTES = 64 << 30
_WAVES = "_waves"
_STAGED = "staged"
_RECEIPTS = "receipts"
_COMMITTED = "committed"
_RECEIPT_SCHEMA = "archive_name string, period string, length long, modified long, line_count long, error string"
_DOWNLOAD_KEY = ["archive_name", "length", "modified"]


def unpack_archives(
    spark: SparkSession,
    archive_folder: str,
    raw_folder: str,
    wave_bytes: int = MAX_BATCH_BYTES,
) -> str:
    """Unpack every archive that has not been unpacked yet, and return the raw folder's path.

    An interruption loses at most one batch of work; a batch holds whole periods, up to ``wave_bytes`` of archives.
    A valid archive is identified by its file name and unpacked once. A corrupt one is retried when its file changes.
    An archive that cannot be fetched fails the run and gets no receipt, so the next run retries it.
    """
    target = Folder(apply_tuning_defaults(spark), raw_folder)
    target.create()
    previous_batches = _list_committed_batches(target)
    for batch in previous_batches:
        _commit_batch(batch, target)

    pending_df = list_archives(spark, archive_folder)
    if previous_batches:
        receipts_df = _read_receipts(spark, previous_batches)
        pending_df = pending_df.join(
            receipts_df.filter("error IS NULL"), "archive_name", "left_anti"
        )
        pending_df = pending_df.join(
            receipts_df.filter("error IS NOT NULL"), _DOWNLOAD_KEY, "left_anti"
        )
    with scratch_space(spark):
        pending_df = materialize(pending_df, "downloads")
        for sizes in _plan_batches(pending_df, wave_bytes):
            _run_batch(
                pending_df.filter(col("period").between(min(sizes), max(sizes))),
                sum(sizes.values()),
                target,
            )
            log.info("unpacked the periods %s to %s", min(sizes), max(sizes))
    return target / ""


def read_receipts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return ``(archive_name, period, error)`` per processed archive. ``error`` is null if any attempt succeeded."""
    attempts_df = _read_receipts(
        spark, _list_committed_batches(Folder(spark, raw_folder))
    )
    error = when(count("error") == count("*"), max_by("error", "modified"))
    return attempts_df.groupBy("archive_name", "period").agg(error.alias("error"))


def bad_archives(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the archives that no attempt could read completely, each with its latest error."""
    return read_receipts(spark, raw_folder).filter(col("error").isNotNull())


def unpack_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return the number of archives, corrupt archives, unpacked lines and unpacked bytes per period."""
    archives_df = read_receipts(spark, raw_folder).select(
        "period",
        lit(1).alias("archives"),
        col("error").isNotNull().cast("int").alias("bad"),
    )
    counts_df = count_lines_by_file(scan_folder(spark, raw_folder)).withColumn(
        "period", extract_period("file_name")
    )
    return (
        archives_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total("archives").alias("archive_count"),
            total("bad").alias("bad_archives"),
            total("line_count").alias("line_count"),
            total("byte_count").alias("byte_count"),
        )
    )


def _plan_batches(pending_df: DataFrame, wave_bytes: int) -> list[dict[str, int]]:
    """Group consecutive periods into batches, each mapping its periods to their total archive size."""
    batches: list[dict[str, int]] = []
    for period, size in sorted(
        pending_df.groupBy("period").agg(F.sum("length")).collect()
    ):
        if not batches or sum(batches[-1].values()) + size > wave_bytes:
            batches.append({})
        batches[-1][period] = size
    return batches


def _run_batch(archives: DataFrame, total_bytes: int, target: Folder) -> None:
    batch = Folder(target.spark, target / f"{_WAVES}/{uuid.uuid4().hex}")
    results_df = stage_archives(
        archives, total_bytes, Folder(batch.spark, batch / _STAGED)
    )
    try:
        archives.drop("path").join(results_df, "archive_name").write.json(
            batch / _RECEIPTS
        )
    except Exception:
        # Delete the receipts first so that they never refer to staged data that no longer exists.
        batch.remove(_RECEIPTS)
        batch.remove()
        raise
    _commit_batch(batch, target)
    # Anything still staged is partial output from corrupt archives.
    batch.remove(_STAGED)


def _commit_batch(batch: Folder, target: Folder) -> None:
    if batch.has(_COMMITTED):
        return
    receipts_df = _read_receipts(batch.spark, [batch]).withColumn(
        "file_name", period_file_name("period")
    )
    commit_archives(
        receipts_df.filter("error IS NULL AND line_count > 0"),
        Folder(batch.spark, batch / _STAGED),
        target,
    )
    batch.publish_text(_COMMITTED, "")


def _list_committed_batches(target: Folder) -> list[Folder]:
    batch_root = Folder(target.spark, target / _WAVES)
    batch_names = (
        name
        for name in batch_root.names()
        if batch_root.has(f"{name}/{_RECEIPTS}/{SUCCESS_MARKER}")
    )
    return [Folder(target.spark, batch_root / name) for name in batch_names]


def _read_receipts(spark: SparkSession, waves: list[Folder]) -> DataFrame:
    if not waves:
        return spark.createDataFrame([], _RECEIPT_SCHEMA)
    return spark.read.schema(_RECEIPT_SCHEMA).json(
        [escape_glob(batch / _RECEIPTS) for batch in waves]
    )
