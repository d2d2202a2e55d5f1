"""A plain Parquet table with atomic writes and version rollback."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import IntegralType, StructType

from tidings.functions.fields import quoted
from tidings.sinks.parquet import MAX_OPEN_FILES, write_table
from tidings.storage.folder import Folder, escape_glob
from tidings.storage.versioned_folder import RenameHook, VersionedFolder

_METADATA_NAME = "_notes"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BLOCK_COLUMN = "_block"
_ROWS_PER_BLOCK = 100_000


class SavedTable:
    """A folder of standard Parquet files, optionally partitioned by an integer column.

    Spark's overwrite mode deletes the old table before writing the new one, so a failure mid-write loses both.
    This class commits each write as a new ``VersionedFolder`` version: readers never see a partial write, failed
    writes are rolled back, and ``restore`` reverts unwanted ones. With a ``lookup_key``, files are laid out so
    that ``lookup_rows`` can skip most of the data. DataFrames read before a write must be re-read afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        lookup_key: str | None = None,
        keep_versions: bool = False,
    ):
        self.spark = spark
        self._folder = VersionedFolder(spark, path, keep_versions)
        self.path = self._folder.live.path
        self._chosen = {"partition_by": partition_by, "lookup_key": lookup_key}

    @property
    def partition_by(self) -> str:
        if not (column := self._existing()["partition_by"]):
            raise ValueError(f"the table in {self.path} is not partitioned")
        return column

    def exists(self) -> bool:
        return bool(self._properties() or _list_data_entries(self._folder.live))

    def create(self, schema: StructType) -> SavedTable:
        """Create an empty table if it doesn't already exist."""
        if not self.exists():
            self.replace(self.spark.createDataFrame([], schema).limit(0))
        return self

    def version(self) -> int | None:
        return current.number if (current := self._folder.current()) else None

    def versions(self) -> list[int]:
        return self._folder.versions()

    def restore(self, version: int) -> None:
        """Restore one of the ``versions`` without reading or writing any rows. Raises if the version is unknown."""
        self._folder.restore(version)

    def last_batch(self) -> int | None:
        """Return the ``batch`` id of the latest commit, which streams use to detect already applied batches."""
        return self._properties().get("batch")

    def read(self) -> DataFrame:
        """Read the current version, preserving the column order and types it was written with."""
        return self._read(self.path, StructType.fromJson(self._existing()["schema"]))

    def notes(self, schema: str) -> DataFrame:
        """Read the metadata table last saved as ``notes``. It is committed and restored together with the data."""
        if not self.exists() or not self._folder.live.has(_METADATA_NAME):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).json(
            f"{escape_glob(self.path)}/{_METADATA_NAME}/part-*"
        )

    def replace(
        self,
        rows: DataFrame,
        batch: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
        before_rename: RenameHook | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``. Set ``grouped`` to skip the shuffle if each task spans few partitions.

        ``check`` is called with the staged rows, and ``before_rename`` before each step of the commit.
        Either can raise to abort the write.
        """
        layout = {
            key: value or self._properties().get(key)
            for key, value in self._chosen.items()
        }
        if (column := layout["partition_by"]) and not isinstance(
            rows.schema[column].dataType, IntegralType
        ):
            raise ValueError(
                f"a table can only be stored by a whole-number column, which {column} is not"
            )
        with self._folder.draft() as staging:
            write_table(rows, staging.path, **layout, grouped=grouped)
            if check:
                check(self._read(staging.path, rows.schema))
            properties = layout | {
                "schema": rows.schema.toNullable().jsonValue(),
                "batch": batch,
            }
            self._publish(staging, properties, [], before_rename)

    def replace_partitions(
        self,
        rows: DataFrame,
        predicate: Callable[[int | None], bool],
        batch: int | None = None,
        rows_per_file: int | None = None,
        notes: DataFrame | None = None,
        grouped: bool = False,
    ) -> None:
        """Overwrite the partitions whose values match ``predicate``, leaving other partitions' files untouched.

        A matching partition with no input rows is emptied. Rows in non-matching partitions raise an error.
        With ``rows_per_file``, the input is written without repartitioning, with at most that many rows per file.
        See ``replace`` for ``grouped``.
        """
        properties = self._existing()
        live = self._folder.live
        existing_partitions = [] if properties["is_empty"] else _list_data_entries(live)
        retained_entries = [
            name
            for name in existing_partitions
            if not predicate(_parse_partition_value(name))
        ]
        with self._folder.draft() as staging:
            conformed = rows.to(StructType.fromJson(properties["schema"]))
            write_table(
                conformed,
                staging.path,
                self.partition_by,
                properties["lookup_key"],
                rows_per_file,
                grouped,
            )
            if invalid := [
                name
                for name in _list_data_entries(staging)
                if not predicate(_parse_partition_value(name))
            ]:
                raise ValueError(
                    f"the rows of {invalid} lie outside the partitions to replace"
                )
            if notes is not None:
                notes.write.json(staging / _METADATA_NAME)
            elif live.has(_METADATA_NAME):
                retained_entries.append(_METADATA_NAME)
            self._publish(staging, properties | {"batch": batch}, retained_entries)

    def locate(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys in ``rows`` that exist in the table, with each partition and file block containing them."""
        existing = self.read().select(
            *dict.fromkeys([*keys, self.partition_by]), _block()
        )
        return existing.join(rows.select(*keys), list(keys), "left_semi").distinct()

    def upsert(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        batch: int | None = None,
        located: DataFrame | None = None,
    ) -> set[int | None]:
        """Upsert ``updates``, replacing all existing rows with the same keys. Null keys never match.

        Rewrites only the affected partitions and returns their values. ``updates`` is evaluated several times, so it
        should be materialized or cached. Passing ``located``, the result of ``locate`` for exactly these keys on the
        current version, avoids a scan and a shuffle of the unchanged rows.
        """
        if not self.exists() or self._existing()["is_empty"]:
            self.replace(updates, batch)
            return {
                _parse_partition_value(name)
                for name in _list_data_entries(self._folder.live)
                if "=" in name
            }
        partition_by = self.partition_by
        affected = updates.select(partition_by)
        if partition_by not in keys:
            affected = affected.union(
                (located or self.locate(updates, keys)).select(partition_by)
            )
        partition_values = {row[0] for row in affected.distinct().collect()}
        existing = self.read().filter(isin_null_safe(partition_by, partition_values))
        if (
            located
            and len(partition_values) <= MAX_OPEN_FILES
            and not self._existing()["lookup_key"]
        ):
            merged = _exclude_rows(existing, located, keys).unionByName(
                updates.hint("rebalance", partition_by)
            )
            self.replace_partitions(
                merged, partition_values.__contains__, batch, grouped=True
            )
        else:
            unchanged = existing.join(updates.select(*keys), list(keys), "left_anti")
            self.replace_partitions(
                unchanged.unionByName(updates), partition_values.__contains__, batch
            )
        return partition_values

    def _read(self, path: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(escape_glob(path))
            .selectExpr(*map(quoted, schema.names))
        )

    def _publish(
        self,
        staging: Folder,
        properties: dict,
        kept: list[str],
        hook: RenameHook | None = None,
    ) -> None:
        is_empty = not _list_data_entries(staging) and kept in ([], [_METADATA_NAME])
        column = properties["partition_by"]
        if is_empty and column:
            # Other readers infer the schema from a data file, so write one even for an empty table.
            empty_df = (
                self.spark.createDataFrame(
                    [], StructType.fromJson(properties["schema"])
                )
                .limit(0)
                .drop(column)
            )
            empty_df.write.parquet(staging / f"{column}={_NULL_PARTITION}")
        self._folder.publish(staging, properties | {"is_empty": is_empty}, kept, hook)

    def _properties(self) -> dict:
        return current.properties if (current := self._folder.current()) else {}

    def _existing(self) -> dict:
        """Return the saved table properties, or infer them from the files if another tool wrote the table."""
        if properties := self._properties():
            return properties
        if not _list_data_entries(self._folder.live):
            raise FileNotFoundError(f"no table has been saved in {self.path}")
        df = self.spark.read.parquet(escape_glob(self.path))
        if column := self._chosen["partition_by"]:
            df = df.withColumn(column, col(column).cast("bigint"))
        return self._chosen | {"schema": df.schema.jsonValue(), "is_empty": False}


def isin_null_safe(column: str, values: Collection[int | None]) -> Column:
    """Like ``isin``, but also matches nulls when ``values`` contains None."""
    matches_non_null = col(column).isin(
        [value for value in values if value is not None]
    )
    return (
        matches_non_null | col(column).isNull() if None in values else matches_non_null
    )


def _block() -> Column:
    """Return a block id for each fixed-size row range in a file. A block spans one partition and avoids key skew."""
    return F.hash(
        "_metadata.file_path", expr(f"_metadata.row_index div {_ROWS_PER_BLOCK}")
    ).alias(_BLOCK_COLUMN)


def _exclude_rows(
    existing: DataFrame, located: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the ``located`` rows from ``existing``, keeping the result clustered by table partition."""
    if _is_broadcastable(outdated_keys := located.select(*keys)):
        return existing.join(outdated_keys, list(keys), "left_anti")
    # Shuffling by key would mix all table partitions in every task and require a second shuffle to regroup them.
    tasks = max(
        existing.rdd.getNumPartitions(),
        int(existing.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    blocks = existing.select("*", _block()).repartitionById(tasks, _BLOCK_COLUMN)
    deletes = located.select(
        _BLOCK_COLUMN, *keys, lit(True).alias("_outdated")
    ).repartitionById(tasks, _BLOCK_COLUMN)
    # Use a left join because Spark would push an anti join below the repartition, adding another shuffle.
    joined = blocks.join(deletes.hint("shuffle_hash"), [_BLOCK_COLUMN, *keys], "left")
    return joined.filter("_outdated IS NULL").drop(_BLOCK_COLUMN, "_outdated")


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's auto-broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _list_data_entries(folder: Folder) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]


def _parse_partition_value(entry: str) -> int | None:
    value = entry.partition("=")[2]
    return None if value == _NULL_PARTITION else int(value)
