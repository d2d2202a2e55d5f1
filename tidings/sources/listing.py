"""Distributed recursive file listing. Spark's built-in listing skips names that start with '_' or '.'."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tidings.storage.folder import Folder
from tidings.storage.task_files import open_file_system

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Metadata and temporary files created by Spark, Hadoop, desktop operating systems and this library.
METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_waves|_spark_metadata|_(started|committed)_[0-9]+|\.spark-staging-.*|\..*\.crc"
    r"|.*\._COPYING_|\.DS_Store|\._.*"
)
# Folders have a null length.
_LISTING_SCHEMA = pa.schema(
    {"entry": pa.string(), "length": pa.int64(), "modified": pa.int64()}
)
_LISTING_DDL = "entry string, length long, modified long"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list data files as ``(entry, length, modified, path)`` rows, without opening them.

    Known metadata files are excluded. ``entry`` is relative to the folder, and ``modified`` is in nanoseconds.
    One task lists the top level, then its subfolders are distributed across tasks. Falls back to listing on the
    driver if PyArrow cannot access the file system. If the path is a single file, only that file is returned.
    """
    location = Folder(spark, folder)
    if not location.has(""):
        raise FileNotFoundError(f"there is no folder {folder}")
    is_file = location.is_file()
    root = location.qualified().rpartition("/")[0] if is_file else location.qualified()
    if not is_file and _is_accessible_from_executors(root):
        seed = spark.range(0, 1, 1, 1).selectExpr(
            "'' AS entry", "bigint(null) AS length", "bigint(null) AS modified"
        )
        top_level = seed.mapInArrow(partial(_expand_folders, root, False), _LISTING_DDL)
        repartitioned = top_level.repartition(
            spark.sparkContext.defaultParallelism, "entry"
        )
        files_df = repartitioned.mapInArrow(
            partial(_expand_folders, root, True), _LISTING_DDL
        )
    else:
        files_df = spark.createDataFrame(
            pa.Table.from_pylist(list(_walk(location, "")), _LISTING_SCHEMA)
        )
    return files_df.withColumn("path", concat(lit(f"{root}/"), "entry"))


def _is_accessible_from_executors(uri: str) -> bool:
    try:
        file_system, path = open_file_system(uri)
        return file_system.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _expand_folders(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_file_system(root_uri)
    for batch in batches:
        yield batch.filter(batch["length"].is_valid()).cast(_LISTING_SCHEMA)
        for folder in batch["entry"].filter(batch["length"].is_null()).to_pylist():
            selector = fs.FileSelector(
                f"{root}/{folder}".removesuffix("/"), recursive=recursive
            )
            rows = (
                {
                    "entry": info.path[len(root) + 1 :],
                    "length": info.size,
                    "modified": info.mtime_ns,
                }
                for info in file_system.get_file_info(selector)
                if info.is_file
                or (info.type == fs.FileType.Directory and not recursive)
            )
            yield pa.RecordBatch.from_pylist(
                [row for row in rows if _is_data_path(row["entry"])], _LISTING_SCHEMA
            )


def _is_data_path(relative_path: str) -> bool:
    return not any(map(METADATA_FILE_PATTERN.fullmatch, relative_path.split("/")))


def _walk(root: Folder, prefix: str) -> Iterator[dict]:
    for entry in root.entries(prefix):
        if entry.is_folder and _is_data_path(entry.name):
            yield from _walk(root, f"{prefix}{entry.name}/")
        elif _is_data_path(entry.name):
            yield {
                "entry": prefix + entry.name,
                "length": entry.size,
                "modified": entry.modified_millis * 1_000_000,
            }
