"""Write lines and archives as raw files."""

from __future__ import annotations

import gzip
import itertools
import re
import sys
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, split_part

from tidings.sources.listing import METADATA_FILE_PATTERN
from tidings.sources.raw_files import PARTS_PREFIX
from tidings.storage.folder import Folder, escape_glob
from tidings.storage.task_files import create_whole, open_file_system

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps every gzip part small enough for one task to read.
LINES_PER_PART = 500_000
_SAFE_FILE_NAME_PATTERN = re.compile(r"[ \w.-]{1,200}\.csv(\.gz)?", re.ASCII)


def period_file_name(period: Column | str) -> Column:
    """Return the file name for a period's lines, in a form that can be selected by year."""
    return concat(period, lit(".csv.gz"))


def write_parts(
    lines: DataFrame, folder: str, compression: str, mode: str = "errorifexists"
) -> None:
    """Write ``(file_name, line)`` rows as part files partitioned by ``file_name``, all with the same compression.

    Lines are rebalanced by file name, so a small file has one part and a large file has many.
    """
    rebalanced_df = lines.select("file_name", "line").hint("rebalance", "file_name")
    writer = (
        rebalanced_df.write.mode(mode)
        .partitionBy("file_name")
        .option("maxRecordsPerFile", LINES_PER_PART)
    )
    writer.text(folder, compression=compression)


def write_raw_folder(lines: DataFrame, folder: str) -> str:
    """Append ``(file_name, line)`` rows to a raw directory, using gzip for names that end in '.gz'.

    Returns the directory path in the form the year loaders expect.
    """
    is_gzip = col("file_name").endswith(".gz")
    write_parts(lines.filter(is_gzip), folder, "gzip", mode="append")
    write_parts(lines.filter(~is_gzip), folder, "none", mode="append")
    return folder.rstrip("/") + "/"


def write_single_files(lines: DataFrame, folder: str, order: str | None = None) -> str:
    """Like ``write_raw_folder``, but write a single file per name, such as ``2005.csv.gz``, to an empty directory.

    Gzip streams can be concatenated, so chunks of a large file are compressed in parallel and only the final byte copy
    runs in one task. Each file's lines are sorted by the integer column ``order``, if given. Names that are unsafe
    as file names fall back to the partitioned part-file layout.
    """
    target = Folder(lines.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    df = lines.select(
        "file_name",
        (col(order) if order else lit(0)).cast("long").alias("place"),
        "line",
    )
    df = (
        df.repartitionByRange("file_name", "place")
        if order
        else df.hint("rebalance", "file_name")
    )
    schema = "file_name string, place long, data binary"
    chunks_df = df.sortWithinPartitions("file_name", "place").mapInArrow(
        _encode_file_chunks, schema
    )
    sorted_chunks_df = (
        chunks_df.repartition("file_name")
        .sortWithinPartitions("file_name", "place")
        .drop("place")
    )
    sorted_chunks_df.mapInArrow(
        partial(_concat_file_chunks, target.qualified()), "files long"
    ).agg(F.sum("files")).first()
    return target / ""


def write_round_robin_chunks(
    lines: DataFrame, folder: str, chunk_count: int
) -> DataFrame:
    """Write the lines round-robin to ``chunk_count`` gzip files and read them back as ``(chunk_number, line)``."""
    if chunk_count < 1:
        raise ValueError(f"the chunk count must be positive, not {chunk_count}")
    lines.select("line").repartition(chunk_count).write.text(folder, compression="gzip")
    chunk_number = split_part("_metadata.file_name", lit("-"), lit(2)).cast("int")
    saved_df = lines.sparkSession.read.text(escape_glob(folder))
    return saved_df.select(
        chunk_number.alias("chunk_number"), col("value").alias("line")
    )


def write_archive_files(archives: DataFrame, folder: str) -> str:
    """Write ``(archive_id, archive_name, content)`` rows as files in a download directory.

    Archive names are not unique, so the id is inserted before the extension, as in ``1979_1~17.zip``.
    Task retries are idempotent.
    """
    target = Folder(archives.sparkSession, folder)
    df = archives.select("archive_id", "archive_name", "content")
    target.create()
    df.mapInArrow(partial(_write_files, target.qualified()), "files long").agg(
        F.sum("files")
    ).first()
    return folder


def _write_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = open_file_system(folder_uri)
    for batch in batches:
        for archive_id, name, content in zip(*batch.columns):
            file_name = (
                f"{quote(name.as_py().removesuffix('.zip'), safe='')}~{archive_id}.zip"
            )
            visible_name = (
                "-" + file_name
                if METADATA_FILE_PATTERN.fullmatch(file_name)
                else file_name
            )
            with filesystem.open_output_stream(
                f"{folder}/{visible_name}", compression=None
            ) as stream:
                stream.write(content.as_buffer())
        yield pa.record_batch({"files": [batch.num_rows]})


def _encode_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        name_runs = pc.run_end_encode(batch["file_name"])
        offsets = pa.array([0, *name_runs.run_ends.to_pylist()], pa.int32())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, batch["line"].fill_null("").cast(pa.binary())
            ),
            b"\n",
        )
        chunks = [
            (
                gzip.compress(text + b"\n", 6, mtime=0)
                if name.endswith(".gz")
                else text + b"\n"
            )
            for name, text in zip(name_runs.values.to_pylist(), texts.to_pylist())
        ]
        sort_keys = batch["place"].take(offsets[:-1])
        yield pa.record_batch(
            {
                "file_name": name_runs.values,
                "place": sort_keys,
                "data": pa.array(chunks, pa.binary()),
            }
        )


def _concat_file_chunks(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["file_name"].to_pylist(), batch["data"])
    )
    file_count = 0
    for name, file_chunks in itertools.groupby(chunks, lambda chunk: chunk[0]):
        part_path = f"{PARTS_PREFIX}{quote(name, safe='')}/part-0.txt{'.gz' if name.endswith('.gz') else ''}"
        relative_path = (
            name
            if _SAFE_FILE_NAME_PATTERN.fullmatch(name)
            and not METADATA_FILE_PATTERN.fullmatch(name)
            else part_path
        )
        with create_whole(f"{folder_uri}/{relative_path}") as file:
            for _, data in file_chunks:
                file.write(data.as_buffer())
        file_count += 1
    yield pa.record_batch({"files": [file_count]})
