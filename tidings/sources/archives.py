"""Read lines from zip archives. Spark has no zip reader, so tasks decompress each member separately in Python.

Corruption and transient I/O failures are handled differently. Zip format and decoder errors count as corruption and are
reported in a status row. I/O failures are retried and then fail the task; they never mark an archive as corrupt.
"""

from __future__ import annotations

import functools
import io
import itertools
import lzma
import math
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode_outer,
    lit,
    sequence,
    substring_index,
    when,
)

from tidings.functions.text import extract_period
from tidings.sources.listing import list_files
from tidings.storage.scratch import materialize, materialize_and_measure
from tidings.storage.task_files import iter_line_chunks, open_resumable

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ZIP_BYTES_PER_TASK = 64 << 20
_UNZIP_SCHEMA = pa.schema(
    {
        "archive_name": pa.string(),
        "line": pa.string(),
        "line_count": pa.int64(),
        "error": pa.string(),
    }
)
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)

# Called with the archive name, the member index, and that member's text in chunks of complete lines.
LineSink = Callable[[str, int, Iterator[str]], None]


class _CorruptArchiveError(Exception):
    """Wraps an archive read error to distinguish it from errors of the same type raised while writing the lines."""


class _UnzipTask(NamedTuple):
    """An archive member to extract. ``source`` is the archive's path or content; ``member=None`` selects all members."""

    archive_name: str
    source: str | bytes
    length: int
    member: int | None


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(archive_name, period, length, modified, path)`` for each file in a download directory, regardless of name."""
    period = extract_period(substring_index("entry", "/", -1)).alias("period")
    return list_files(spark, folder).select(
        col("entry").alias("archive_name"), period, "length", "modified", "path"
    )


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(archive_name, line)`` for the '.csv' members of every fully readable archive in a directory."""
    archives, metrics = materialize_and_measure(
        list_archives(spark, folder), F.sum("length").alias("bytes")
    )
    # Corruption may only surface in the last member, so materialize the lines to disk before filtering.
    unzipped_df = materialize(unzip(archives, metrics["bytes"] or 0), "inflated")
    lines = unzipped_df.filter("line IS NOT NULL")
    corrupt_df = unzipped_df.filter("error IS NOT NULL").select("archive_name")
    return lines.join(corrupt_df, "archive_name", "left_anti").select(
        "archive_name", "line"
    )


def unzip(
    archives: DataFrame, total_bytes: int = 0, sink: LineSink | None = None
) -> DataFrame:
    """Return ``(archive_name, line, line_count, error)``: the lines of all '.csv' members, plus status rows with a null line.

    Archives with a ``path`` are planned from their central directories: members are distributed across a number of tasks
    based on ``total_bytes``, and each yields a status row. An archive in a ``content`` column is read without a shuffle and
    yields one status row. If any status row has an ``error``, that archive's lines are incomplete and must not be used.
    If a ``sink`` is given, it receives the lines and only status rows are returned.
    """
    if "path" in archives.columns:
        tasks_df = _plan_members(archives, total_bytes)
    else:
        tasks_df = archives.selectExpr(
            "archive_name",
            "content",
            "length(content) AS length",
            "int(null) AS member",
        )
    schema = "archive_name string, line string, line_count long, error string"
    return tasks_df.mapInArrow(functools.partial(_unzip_batches, sink), schema)


def discard_lines(archive_name: str, member: int, runs: Iterator[str]) -> None:
    """Consume and discard the lines. Use this sink to validate archives without writing output."""
    for _ in runs:
        pass


def _plan_members(archives: DataFrame, total_bytes: int) -> DataFrame:
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    files_df = archives.select("archive_name", "path", "length").repartition(
        parallelism
    )
    member_counts_df = files_df.mapInArrow(
        _add_member_counts, "archive_name string, path string, length long, members int"
    )
    # An archive with an unreadable central directory gets one whole-archive task, which reports the error.
    member_index = explode_outer(
        when(col("members") > 0, sequence(lit(0), col("members") - 1))
    )
    tasks_df = member_counts_df.select(
        "archive_name", "path", "length", member_index.alias("member")
    )
    num_partitions = max(parallelism, math.ceil(total_bytes / _ZIP_BYTES_PER_TASK))
    return tasks_df.repartition(num_partitions).sortWithinPartitions("path", "member")


def _add_member_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_members(path: str) -> int:
        with open_resumable(path) as stream:
            try:
                return len(zipfile.ZipFile(stream).infolist())
            except _CORRUPT_ARCHIVE_ERRORS:
                return 0

    for batch in batches:
        yield batch.append_column(
            "members",
            pa.array(map(count_members, batch["path"].to_pylist()), pa.int32()),
        )


def _unzip_batches(
    sink: LineSink | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tasks = (
        _UnzipTask(*(value.as_py() for value in row))
        for batch in batches
        for row in zip(*batch.columns)
    )
    for source, archive_tasks in itertools.groupby(tasks, lambda task: task.source):
        with (
            io.BytesIO(source) if isinstance(source, bytes) else open_resumable(source)
        ) as stream:
            length, open_archive = stream.seek(0, io.SEEK_END), functools.cache(
                functools.partial(zipfile.ZipFile, stream)
            )
            for task in archive_tasks:
                try:
                    if length != task.length:
                        raise _CorruptArchiveError(
                            "the file has changed since it was listed"
                        )
                    with _wrap_archive_errors():
                        archive = open_archive()
                    yield from _unzip_members(archive, task, sink)
                except _CorruptArchiveError as error:
                    yield _rows(
                        [None], task.archive_name, line_count=0, error=str(error)
                    )


def _unzip_members(
    archive: zipfile.ZipFile, task: _UnzipTask, sink: LineSink | None
) -> Iterator[pa.RecordBatch]:
    members, line_count = archive.infolist(), 0

    def iter_member_chunks(member: zipfile.ZipInfo) -> Iterator[str]:
        """Yield line chunks from a '.csv' member. Other members are still read, as their checksums may reveal corruption."""
        nonlocal line_count
        with _wrap_archive_errors():
            for chunk in iter_line_chunks(archive.open(member), "utf-8"):
                if member.filename.endswith(".csv"):
                    line_count += chunk.count("\n")
                    yield chunk

    for member_index in range(len(members)) if task.member is None else [task.member]:
        chunks = iter_member_chunks(members[member_index])
        if sink:
            sink(task.archive_name, member_index, chunks)
        else:
            yield from (
                _rows(chunk[:-1].split("\n"), task.archive_name) for chunk in chunks
            )
    yield _rows([None], task.archive_name, line_count=line_count)


@contextmanager
def _wrap_archive_errors() -> Iterator[None]:
    try:
        yield
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise _CorruptArchiveError(f"{type(error).__name__}: {error}") from error


def _rows(
    lines: list[str | None], archive_name: str, **status_fields
) -> pa.RecordBatch:
    constants = {"archive_name": archive_name, **status_fields}
    columns = {
        field.name: pa.repeat(
            pa.scalar(constants.get(field.name), field.type), len(lines)
        )
        for field in _UNZIP_SCHEMA
    }
    return pa.record_batch(
        columns | {"line": pa.array(lines, pa.string())}, schema=_UNZIP_SCHEMA
    )
