"""Readers for raw folders of headerless text files, plain or compressed, with names prefixed by time period.

A folder can contain regular files such as ``2005.csv.gz`` and multi-part files written by Spark:
``file_name=2005.csv.gz/part-...``. Both produce the same rows, but part files can be read in parallel.
Any other subfolder, such as ``2005/``, is matched by its own name, which selects all the files in it.
"""

from __future__ import annotations

import codecs
import math
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    raise_error,
    replace,
    struct,
    substring_index,
    when,
)

from tidings.functions.text import percent_decode
from tidings.schema import FIRST_YEAR
from tidings.session import session_settings
from tidings.sources.file_stream import file_stream_reader
from tidings.sources.listing import list_files
from tidings.storage.folder import Folder, escape_glob
from tidings.storage.task_files import iter_line_chunks, open_resumable

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTS_PREFIX = "file_name="
LINES_SCHEMA = "file_name string, line string"

# Gzip is not splittable, so a single task would parse the entire file. Files above this size are
# repartitioned to one task per this many compressed bytes (about 200 MB of text).
GZIP_BYTES_PER_TASK = 32 << 20

# Override the session config so that an unreadable file fails the job instead of silently losing rows.
_READER_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": False,
    "ignoreMissingFiles": False,
}
# By default, Spark lists part folders on the driver and launches a job for each one with many subfolders.
_PARALLEL_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"}
_PART_PATH_PATTERN = re.compile(rf"((?:.*/)?{PARTS_PREFIX}[^/]*)/(.*)", re.DOTALL)
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}


@dataclass(frozen=True)
class RawFile:
    """A regular file or part file. ``entry`` is relative to the raw folder, and ``modified`` is in nanoseconds."""

    entry: str
    length: int
    modified: int
    path: str

    @property
    def name(self) -> str:
        """The name used for matching: the file's own name, or that of its top-level subfolder."""
        top_level, is_folder, _ = self.entry.partition("/")
        return (
            _decode_parts_folder_name(top_level)
            if is_folder and top_level.startswith(PARTS_PREFIX)
            else top_level
        )

    @property
    def file_name(self) -> str:
        """The value of the ``file_name`` column for this file's rows."""
        match = _PART_PATH_PATTERN.fullmatch(self.entry)
        return (
            _decode_parts_folder_name(match[1].rpartition("/")[2])
            if match
            else self.entry.rpartition("/")[2]
        )

    @property
    def is_zip(self) -> bool:
        return self.entry.lower().endswith(".zip")

    @property
    def path_for_spark(self) -> str | None:
        """The path of the file or its part folder, or None if Spark would skip the name or Hadoop would reject it."""
        match = _PART_PATH_PATTERN.fullmatch(self.entry)
        subpath = match[2] if match else self.entry.rpartition("/")[2]
        if ":" in self.entry or any(
            name.startswith(("_", ".")) for name in subpath.split("/")
        ):
            return None
        return self.path.removesuffix(f"/{subpath}") if match else self.path


def list_raw_files(spark: SparkSession, folder: str) -> list[RawFile]:
    """Recursively list the files in a raw folder, excluding known metadata files."""
    return _collect_files(list_files(spark, folder))


def scan_files(
    spark: SparkSession,
    files: Sequence[RawFile],
    gzip_bytes_per_task: int | None = None,
) -> DataFrame:
    """Read the files into one ``(file_name, line)`` row per line, including blank lines.

    Uses Spark's reader where possible. Files with names that Spark skips, such as ``_x.csv``, are read by Python
    tasks with the same result. Pass ``gzip_bytes_per_task`` when downstream processing is expensive: larger
    non-splittable files are then repartitioned across tasks. Only rows from those files are shuffled.
    """
    _reject_zip_archives(files)
    groups: dict[tuple[bool, bool], list[RawFile]] = {}
    for file in files:
        groups.setdefault(
            (bool(file.path_for_spark), _is_oversized(file, gzip_bytes_per_task)), []
        ).append(file)
    scans = []
    for (is_spark_readable, is_oversized), group in groups.items():
        lines = (
            _scan_with_spark(spark, group)
            if is_spark_readable
            else _scan_with_python(spark, group)
        )
        if is_oversized:
            lines = lines.repartition(
                math.ceil(sum(file.length for file in group) / gzip_bytes_per_task)
            )
        scans.append(lines)
    return (
        reduce(DataFrame.union, scans)
        if scans
        else spark.createDataFrame([], LINES_SCHEMA)
    )


def scan_folder(
    spark: SparkSession, folder: str, gzip_bytes_per_task: int | None = None
) -> DataFrame:
    """Read all lines in a raw folder, regardless of file name.

    A glob such as ``/raw/2006*`` is resolved by ``scan_patterns``, unless that literal path exists.
    """
    parent, _, pattern = str(folder).rpartition("/")
    if re.search(r"[*?\[{]", pattern) and not Folder(spark, folder).has(""):
        return scan_patterns(
            spark, parent or ".", [pattern], gzip_bytes_per_task=gzip_bytes_per_task
        )
    return scan_files(spark, _list_for_scan(spark, folder), gzip_bytes_per_task)


def scan_patterns(
    spark: SparkSession,
    folder: str,
    patterns: Sequence[str],
    allow_unmatched: bool = False,
    gzip_bytes_per_task: int | None = None,
) -> DataFrame:
    """Read the files whose entire name matches any glob pattern, once each. Other files are never opened.

    ``*`` matches any sequence of characters, ``?`` a single character, ``[0-4]`` a character in a range and ``{a,b}``
    either alternative. Matching is case-sensitive. A pattern with no matches is usually a mistake, so it raises
    an error unless ``allow_unmatched`` is set.
    """
    files = _list_for_scan(spark, folder)
    matches = {
        pattern: {
            file
            for glob in _expand_glob_alternatives(pattern)
            for file in files
            if fnmatchcase(file.name, glob)
        }
        for pattern in patterns
    }
    if (
        unmatched := [pattern for pattern, matched in matches.items() if not matched]
    ) and not allow_unmatched:
        raise FileNotFoundError(f"{folder} has no files for {', '.join(unmatched)}")
    selected_files = set().union(*matches.values())
    return scan_files(
        spark, [file for file in files if file in selected_files], gzip_bytes_per_task
    )


def _expand_glob_alternatives(pattern: str) -> list[str]:
    match = re.search(r"\{([^{}]*)\}", pattern)
    if not match:
        return [pattern]
    variants = (
        pattern[: match.start()] + option + pattern[match.end() :]
        for option in match[1].split(",")
    )
    return [
        expanded
        for variant in variants
        for expanded in _expand_glob_alternatives(variant)
    ]


def scan_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Union several raw folders without deduplicating. The ``source`` column holds each row's key in ``folders``."""
    scans = [
        scan_folder(spark, folder, GZIP_BYTES_PER_TASK).withColumn(
            "source", lit(source)
        )
        for source, folder in folders.items()
    ]
    return reduce(DataFrame.union, scans)


def scan_years(
    spark: SparkSession,
    folder: str,
    start_year: int,
    end_year: int,
    allow_missing_years: bool = False,
) -> DataFrame:
    """Read the files whose names start with a year in the inclusive range.

    Files for other years are never opened, and the year within each record is not checked. A year with no
    files usually indicates a failed download, so it raises an error unless ``allow_missing_years`` is set.
    """
    if not folder.endswith("/"):
        raise ValueError(f"the folder path must end in '/': {folder}")
    if end_year < start_year:
        raise ValueError(
            f"the end year {end_year} lies before the start year {start_year}"
        )
    if start_year < FIRST_YEAR:
        raise ValueError(f"the archive begins in {FIRST_YEAR}, not in {start_year}")

    years = tuple(str(year) for year in range(start_year, end_year + 1))
    files = [
        file for file in _list_for_scan(spark, folder) if file.name.startswith(years)
    ]
    missing = [
        year for year in years if not any(file.name.startswith(year) for file in files)
    ]
    if missing and not allow_missing_years:
        raise FileNotFoundError(
            f"{folder} has no files for {', '.join(missing)}; allow missing years to load the rest"
        )
    return scan_files(spark, files, GZIP_BYTES_PER_TASK)


def stream_folder(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    gzip_bytes_per_task: int | None = None,
    with_blocks: bool = False,
) -> DataFrame:
    """Read a raw folder as a stream of ``(file_name, line)`` rows, processing each file once.

    Names that start with '_' or '.' are rejected because Structured Streaming cannot read them. A zip archive that
    arrives later fails the query before its batch is committed. If the folder contains a gzip file larger than
    ``gzip_bytes_per_task``, each micro-batch is repartitioned. ``with_blocks`` adds a ``block`` column for
    ordering a file's splits.
    """
    files = _list_for_scan(spark, folder)
    _reject_zip_archives(files)
    if hidden := [file.path for file in files if not file.path_for_spark]:
        raise ValueError(
            f"a stream would skip these files; rename them, or use sync_folder: {', '.join(hidden)}"
        )
    reader = file_stream_reader(spark, files_per_batch).options(**_READER_OPTIONS)
    zip_error = raise_error(
        concat(lit("unpack this zip archive first: "), "_metadata.file_path")
    )
    line = when(col("_metadata.file_name").ilike("%.zip"), zip_error).otherwise(
        col("value")
    )
    block = (
        [struct("_metadata.file_path", "_metadata.file_block_start").alias("block")]
        if with_blocks
        else []
    )
    lines = reader.text(escape_glob(folder)).select(
        _file_name_column(), line.alias("line"), *block
    )
    oversized_bytes = sum(
        file.length for file in files if _is_oversized(file, gzip_bytes_per_task)
    )
    return (
        lines.repartition(math.ceil(oversized_bytes / gzip_bytes_per_task))
        if oversized_bytes
        else lines
    )


def _list_for_scan(spark: SparkSession, folder: str) -> list[RawFile]:
    """Like ``list_raw_files``, but keep one representative of the part files that Spark reads by folder path."""
    files_df = list_files(spark, folder)
    return _collect_files(files_df.mapInArrow(_keep_first_parts, files_df.schema))


def _keep_first_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen_paths = set()
    for batch in batches:
        mask = []
        for file in (RawFile(**row) for row in batch.to_pylist()):
            # Keep zip archives found among part files so that they can be rejected later.
            path = file.path if file.is_zip else file.path_for_spark or file.path
            mask.append(path not in seen_paths)
            seen_paths.add(path)
        yield batch.filter(pa.array(mask, pa.bool_()))


def _collect_files(files_df: DataFrame) -> list[RawFile]:
    return [RawFile(**row) for row in files_df.toArrow().sort_by("entry").to_pylist()]


def _reject_zip_archives(files: Sequence[RawFile]) -> None:
    if zip_paths := [file.path for file in files if file.is_zip]:
        raise ValueError(
            f"Spark would read zip archives as garbage; unpack them first: {', '.join(zip_paths)}"
        )


def _is_oversized(file: RawFile, bytes_per_task: int | None) -> bool:
    if not bytes_per_task or file.length <= bytes_per_task:
        return False
    return file.path_for_spark is None or (
        file.path_for_spark == file.path and file.entry.endswith(".gz")
    )


def _decode_parts_folder_name(folder_name: str) -> str:
    return unquote(
        folder_name.removeprefix(PARTS_PREFIX).replace(_HIVE_DEFAULT_PARTITION, "")
    )


def _file_name_column() -> Column:
    """Build the column equivalent of ``RawFile.file_name``. Scan paths have an extra layer of percent-encoding."""
    path = col("_metadata.file_path")
    marker = f"/{PARTS_PREFIX}"
    value = replace(
        substring_index(substring_index(path, marker, -1), "/", 1),
        lit(_HIVE_DEFAULT_PARTITION),
    )
    name = when(path.contains(marker), percent_decode(value)).otherwise(
        col("_metadata.file_name")
    )
    return percent_decode(name).alias("file_name")


def _scan_with_spark(spark: SparkSession, files: Sequence[RawFile]) -> DataFrame:
    # Pass the paths as a single string, because PySpark sends lists to the JVM one element at a time.
    joined_paths = "\0".join(
        dict.fromkeys(escape_glob(file.path_for_spark) for file in files)
    )
    paths = spark._jvm.java.util.regex.Pattern.compile("\0").split(joined_paths)
    has_parts = any(file.path_for_spark != file.path for file in files)
    with session_settings(spark, _PARALLEL_LISTING_CONF if has_parts else {}):
        lines = DataFrame(
            spark.read.options(**_READER_OPTIONS)._jreader.text(paths), spark
        )
    return lines.select(_file_name_column(), col("value").alias("line"))


def _scan_with_python(spark: SparkSession, files: Sequence[RawFile]) -> DataFrame:
    listing = pa.table(
        {
            "file_name": [file.file_name for file in files],
            "path": [file.path for file in files],
        }
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        sum(file.length for file in files) // GZIP_BYTES_PER_TASK,
    )
    files_df = spark.createDataFrame(listing).repartition(min(num_tasks, len(files)))
    return files_df.mapInArrow(_read_lines, "file_name string, line binary").withColumn(
        "line", expr("string(line)")
    )


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read lines the way Spark does: preserve the raw bytes, even if invalid UTF-8, and strip a leading BOM."""
    for file in (row for batch in batches for row in batch.to_pylist()):
        data = open_resumable(file["path"])
        codec = _CODECS.get(file["path"].rpartition(".")[2])
        for i, chunk in enumerate(
            iter_line_chunks(
                pa.CompressedInputStream(data, codec) if codec else data, "latin-1"
            )
        ):
            lines = (
                chunk.encode("latin-1")
                .removeprefix(b"" if i else codecs.BOM_UTF8)[:-1]
                .split(b"\n")
            )
            yield pa.record_batch(
                {"file_name": pa.repeat(file["file_name"], len(lines)), "line": lines}
            )
