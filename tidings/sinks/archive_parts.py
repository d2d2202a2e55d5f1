"""Write zip archives as gzip part files, committing per archive.

Spark commits output per task or per job, but an archive is read by many tasks and is only known to be valid once all of
them finish. Tasks therefore write their lines once, already gzipped, to a staging directory per archive, and each valid
archive is committed by renaming its directory. Part files are named by their position in the archive, so task retries
are idempotent.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from tidings.sources.archives import unzip
from tidings.sources.raw_files import PARTS_PREFIX
from tidings.storage.folder import Folder
from tidings.storage.task_files import create_whole, open_file_system

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps every gzip part small enough for one task to read.
_CHARACTERS_PER_PART = 128 << 20
_BYTE_ORDER_MARK = "\ufeff"
_DIR_RENAME_FILESYSTEMS = ("local", "hdfs")


def stage_archives(archives: DataFrame, total_bytes: int, staging: Folder) -> DataFrame:
    """Return ``(archive_name, line_count, error)`` per archive. Evaluating the result writes the lines to ``staging``."""
    status_df = unzip(
        archives, total_bytes, partial(_write_member, staging.qualified())
    )
    line_count = when(count("error") == 0, F.sum("line_count")).otherwise(0)
    return status_df.groupBy("archive_name").agg(
        line_count.alias("line_count"), F.min("error").alias("error")
    )


def commit_archives(
    valid_archives: DataFrame, staging: Folder, raw_folder: Folder
) -> int:
    """Move each staged archive into its ``file_name`` partition and return the number of newly committed archives."""
    commit = partial(
        _commit_staged_archives, staging.qualified(), raw_folder.qualified()
    )
    repartitioned_df = valid_archives.select("archive_name", "file_name").repartition(
        valid_archives.sparkSession.sparkContext.defaultParallelism
    )
    return (
        repartitioned_df.mapInArrow(commit, "archives long")
        .agg(F.sum("archives"))
        .first()[0]
        or 0
    )


def _staging_folder_name(archive_name: str) -> str:
    return f"archive-{hashlib.sha256(archive_name.encode()).hexdigest()[:32]}"


def _write_member(
    staging_uri: str, archive_name: str, member: int, runs: Iterator[str]
) -> None:
    for part_index, first_chunk in enumerate(runs):
        path = f"{staging_uri}/{_staging_folder_name(archive_name)}/part-{member:06d}-{part_index:06d}.txt.gz"
        with create_whole(path) as file, gzip.GzipFile(
            "", "wb", 6, file, mtime=0
        ) as stream:
            if first_chunk.startswith(_BYTE_ORDER_MARK):
                # Spark strips one BOM from the start of a file, so write an extra one to preserve the original line.
                stream.write(_BYTE_ORDER_MARK.encode())
            remaining_chars = _CHARACTERS_PER_PART
            for chunk in itertools.chain([first_chunk], runs):
                stream.write(chunk.encode())
                if (remaining_chars := remaining_chars - len(chunk)) <= 0:
                    break


def _commit_staged_archives(
    staging_uri: str, raw_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (files, staging), (_, raw_folder) = open_file_system(staging_uri), open_file_system(
        raw_uri
    )
    for batch in batches:
        moves = (
            (
                f"{staging}/{_staging_folder_name(row['archive_name'])}",
                f"{raw_folder}/{PARTS_PREFIX}{row['file_name']}",
            )
            for row in batch.to_pylist()
        )
        yield pa.record_batch(
            {"archives": [sum(_move_into(files, *move) for move in moves)]}
        )


def _move_into(files: fs.FileSystem, folder: str, parent: str) -> bool:
    if files.get_file_info(folder).type == fs.FileType.NotFound:
        return False
    target = f"{parent}/{folder.rpartition('/')[2]}"
    if (
        files.type_name in _DIR_RENAME_FILESYSTEMS
        and files.get_file_info(target).type == fs.FileType.NotFound
    ):
        files.create_dir(parent)
        files.move(folder, target)
        return True
    # Object stores move one file at a time. If the move is interrupted, the next attempt moves the remaining files.
    files.create_dir(target)
    for part in files.get_file_info(fs.FileSelector(folder)):
        files.move(part.path, f"{target}/{part.base_name}")
    return True
