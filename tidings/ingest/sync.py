"""Incrementally sync a saved table with a raw folder as files are added, appended to, compressed or deleted.

The table is partitioned by the month in each file name, so a change rewrites only that month's partition. A ledger
with one entry per file is committed atomically with the data, so an interrupted run leaves the table unchanged.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Container
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidings.schema import FLAT_SCHEMA, as_schema
from tidings.session import apply_tuning_defaults
from tidings.sources.events import parse_flat
from tidings.sources.raw_files import (
    GZIP_BYTES_PER_TASK,
    RawFile,
    list_raw_files,
    scan_files,
)
from tidings.storage.saved_table import SavedTable, isin_null_safe
from tidings.storage.scratch import materialize, scratch_space

log = logging.getLogger(__name__)

_PERIOD_COLUMN = "file_period"
_TABLE_SCHEMA = (
    StructType([*FLAT_SCHEMA]).add("file_name", "string").add(_PERIOD_COLUMN, "long")
)
_LEDGER_SCHEMA = "file_name string, stamp string, line_count long, checksum string"


class _LedgerEntry(NamedTuple):
    """The ledger entry for one file. ``stamp`` detects metadata changes; the other fields detect content changes."""

    stamp: str
    line_count: int = 0
    checksum: str = ""


@dataclass(frozen=True)
class SyncResult:
    """``changes`` has a ``(file_name, file_change, line_count)`` row for each file in this run or the previous one."""

    table: SavedTable
    changes: DataFrame


def sync_folder(
    spark: SparkSession, raw_folder: str, table_path: str, attempts: int = 3
) -> SyncResult:
    """Sync the table to contain exactly the folder's lines, parsed as flat events with their ``file_name``.

    Each file is reported as 'added', 'removed', 'changed' or 'same'. A file is read only if its name, size or
    modification time has changed, and its rows are replaced only if its lines differ, ignoring order. A file that
    gains a '.gz' suffix keeps its original name in the table. On a read error the folder is listed and read again, up
    to ``attempts`` times in total; the error is then raised, and the file is recorded as neither loaded nor removed.
    """
    table = SavedTable(apply_tuning_defaults(spark), table_path, _PERIOD_COLUMN)
    if table.exists() and table.partition_by != _PERIOD_COLUMN:
        raise ValueError(f"{table_path} holds a table that does not follow a folder")
    for _ in range(attempts - 1):
        try:
            return SyncResult(table, _sync_table(raw_folder, table))
        except (PySparkException, Py4JJavaError) as error:
            log.warning(
                "trying %s again after: %s", raw_folder, str(error).partition("\n")[0]
            )
    return SyncResult(table, _sync_table(raw_folder, table))


def _sync_table(raw_folder: str, table: SavedTable) -> DataFrame:
    spark = table.spark
    previous = {
        name: _LedgerEntry(*fields)
        for name, *fields in table.notes(_LEDGER_SCHEMA).collect()
    }
    files = _group_by_stored_name(list_raw_files(spark, raw_folder), previous)
    stamps = {name: _metadata_fingerprint(parts) for name, parts in files.items()}
    to_read = [
        name
        for name in files
        if name not in previous or previous[name].stamp != stamps[name]
    ]
    current = {name: previous[name] for name in files.keys() - to_read}
    table.create(_TABLE_SCHEMA)

    with scratch_space(spark):
        lines_df = scan_files(
            spark,
            [part for name in to_read for part in files[name]],
            GZIP_BYTES_PER_TASK,
        )
        if to_read:
            # A file may grow while it is being read, so compute checksums and rows from the same snapshot.
            lines_df = materialize(lines_df, "lines")
            stats = {
                name: file_stats
                for name, *file_stats in _compute_checksums(lines_df).collect()
            }
            current |= {
                name: _LedgerEntry(
                    stamps[name], *stats.get(files[name][0].file_name, ())
                )
                for name in to_read
            }
        changes = {
            name: _classify_change(previous.get(name), current.get(name))
            for name in previous | current
        }
        if current != previous:
            changed_names = [
                name for name, change in changes.items() if change != "same"
            ]
            sources = {
                name: files[name][0].file_name if name in files else None
                for name in changed_names
            }
            ledger_df = _create_df(
                spark,
                [(name, *entry) for name, entry in current.items()],
                _LEDGER_SCHEMA,
            )
            _replace_files(table, sources, lines_df, ledger_df.coalesce(1))

    report = [
        (name, change, current[name].line_count if name in current else 0)
        for name, change in changes.items()
    ]
    return _create_df(
        spark, sorted(report), "file_name string, file_change string, line_count long"
    )


def _group_by_stored_name(
    files: list[RawFile], loaded_names: Container[str]
) -> dict[str, list[RawFile]]:
    parts_by_name = defaultdict(list)
    for file in files:
        parts_by_name[file.file_name].append(file)

    def resolve_stored_name(name: str) -> str:
        base = name.removesuffix(".gz")
        return (
            base
            if name not in loaded_names
            and base in loaded_names
            and base not in parts_by_name
            else name
        )

    return {resolve_stored_name(name): parts for name, parts in parts_by_name.items()}


def _metadata_fingerprint(parts: list[RawFile]) -> str:
    return hashlib.sha256(
        repr([(part.entry, part.length, part.modified) for part in parts]).encode()
    ).hexdigest()


def _compute_checksums(lines_df: DataFrame) -> DataFrame:
    """Return each file's line count and checksum. Summing line hashes makes it independent of partitioning."""
    checksum = F.sum(xxhash64("line").cast("decimal(28, 0)")).cast("string")
    return lines_df.groupBy("file_name").agg(count("*"), checksum)


def _classify_change(
    previous: _LedgerEntry | None, current: _LedgerEntry | None
) -> str:
    if previous is None or current is None:
        return "removed" if previous else "added"
    return (
        "same"
        if (previous.line_count, previous.checksum)
        == (current.line_count, current.checksum)
        else "changed"
    )


def _replace_files(
    table: SavedTable,
    sources: dict[str, str | None],
    lines: DataFrame,
    ledger: DataFrame,
) -> None:
    """Replace each stored file's rows with the ``lines`` of its source file, or delete them if the source is None."""
    rows = [(name, source, _parse_period(name)) for name, source in sources.items()]
    changed_df = _create_df(
        table.spark, rows, f"file_name string, source string, {_PERIOD_COLUMN} long"
    )
    periods = set(map(_parse_period, sources))
    retained_df = (
        table.read()
        .where(isin_null_safe(_PERIOD_COLUMN, periods))
        .join(changed_df, "file_name", "left_anti")
    )
    new_df = parse_flat(
        lines.withColumnRenamed("file_name", "source")
        .join(changed_df, "source")
        .drop("source")
    )
    table.replace_partitions(
        retained_df.unionByName(new_df), periods.__contains__, notes=ledger
    )


def _parse_period(file_name: str) -> int | None:
    digits = re.match("[0-9]{1,6}", file_name)
    return digits and int(digits[0])


def _create_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so that the query planner knows its size."""
    schema = as_schema(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
