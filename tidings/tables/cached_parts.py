"""Track the caches each registered table references, and release each cache once it is no longer referenced.

Spark keys caches by logical plan and drops a cache along with the view that has that plan. Every view therefore gets
a unique plan, and a hidden view holds any cache that is anonymous or outlives its table name.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidings.functions.fields import quoted
from tidings.session import session_settings
from tidings.sinks.parquet import save_parquet
from tidings.storage.scratch import new_persistent_path

PART_VIEW_PREFIX = "_tidings_part_"
# Both the compaction threshold and the size ratio between tiers, so each row is copied once per tier.
_PARTS_PER_TIER = 4


@dataclass(eq=False)
class TablePart:
    """A subset of a table's rows. If it was cached, ``view`` names the view that holds the cache."""

    rows: DataFrame
    view: str | None = None
    row_count: int = 0

    @property
    def is_cached(self) -> bool:
        return self.view is not None and (
            self.rows.storageLevel.useMemory or self.rows.storageLevel.useDisk
        )


class CachedPartRegistry:
    """Per-session registry of table parts. Tables with no cached parts are not tracked."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, tuple[DataFrame, Sequence[TablePart]]] = {}
        self._unions: WeakKeyDictionary[DataFrame, Sequence[TablePart]] = (
            WeakKeyDictionary()
        )
        self._hidden: set[TablePart] = set()

    def of(self, df: DataFrame) -> Sequence[TablePart]:
        """Return the parts of a tracked table or ``union`` result. Any other DataFrame is a single part."""
        if df in self._unions:
            return self._unions[df]
        for table, parts in self._tables.values():
            if df.sameSemantics(table) and df.columns == table.columns:
                return parts
        return [TablePart(df)]

    def union(self, tables: Sequence[DataFrame]) -> DataFrame:
        union_df = union_by_name(tables)
        if len(tables) > 1:
            self._unions[union_df] = [
                part for table in tables for part in self.of(table)
            ]
        return union_df

    def fill(self, view: str, compressed: bool) -> TablePart:
        """Cache a view eagerly rather than on its first query."""
        conf = {"spark.sql.inMemoryColumnarStorage.compressed": str(compressed).lower()}
        with session_settings(self._spark, conf):
            self._spark.catalog.cacheTable(view)
            row_count = self._spark.table(view).count()
        part = self._held_by(view)
        part.row_count = row_count
        return part

    def add(self, df: DataFrame, compressed: bool) -> TablePart:
        """Cache an unregistered DataFrame under a hidden view."""
        view = PART_VIEW_PREFIX + uuid.uuid4().hex
        with_unique_plan(df).createTempView(view)
        try:
            part = self.fill(view, compressed)
        except Exception:
            self._spark.catalog.dropTempView(view)
            raise
        self._hidden.add(part)
        return part

    def merge_tiers(
        self, parts: Sequence[TablePart], compressed: bool
    ) -> Sequence[TablePart]:
        """Run size-tiered compaction until the number of cached parts is logarithmic in the row count.

        Compacted parts are read from memory and written to the shared folder. This truncates the lineage to a single
        scan, so recovering from executor loss does not recompute every original batch.
        """
        tiers = defaultdict(list)
        for part in parts:
            if part.is_cached:
                tiers[
                    part.row_count.bit_length() // (_PARTS_PER_TIER.bit_length() - 1)
                ].append(part)
        if not (
            full_tier := next(
                (tier for tier in tiers.values() if len(tier) >= _PARTS_PER_TIER), None
            )
        ):
            return parts
        compacted_df = save_parquet(
            union_by_name([part.rows for part in full_tier]),
            new_persistent_path(self._spark, "merged"),
        )
        remaining_parts = [part for part in parts if part not in full_tier]
        return self.merge_tiers(
            [*remaining_parts, self.add(compacted_df, compressed)], compressed
        )

    def vacate(self, name: str) -> None:
        """Free a view name for reuse. Its cache is retained until ``assign`` finds it unreferenced."""
        catalog = self._spark.catalog
        if not (
            catalog.tableExists(name)
            and catalog.isCached(name)
            and catalog.getTable(name).isTemporary
        ):
            # Replacing the view in one step would also drop every cache ever materialized under this name.
            catalog.dropTempView(name)
            return
        part = self._held_by(name)
        part.view = PART_VIEW_PREFIX + uuid.uuid4().hex
        self._spark.sql(f"ALTER VIEW {quoted(name)} RENAME TO {part.view}")
        self._hidden.add(part)

    def assign(self, name: str, parts: Sequence[TablePart]) -> None:
        """Record the parts a table now references, and release any unreferenced hidden caches."""
        self._tables.pop(name.lower(), None)
        # Views and caches may also have been dropped directly through Spark.
        self._tables = {
            key: entry
            for key, entry in self._tables.items()
            if self._is_intact(key, *entry)
        }
        if any(part.is_cached for part in parts):
            self._tables[name.lower()] = self._spark.table(name), parts
        referenced_parts = {
            part for _, table_parts in self._tables.values() for part in table_parts
        }
        for part in self._hidden - referenced_parts:
            self._spark.catalog.dropTempView(part.view)
        self._hidden &= referenced_parts

    def _held_by(self, view: str) -> TablePart:
        df = self._spark.table(view)
        matching_parts = (part for part in self.of(df) if part.view == view.lower())
        return next(matching_parts, None) or TablePart(df, view.lower())

    def _is_intact(self, name: str, df: DataFrame, parts: Sequence[TablePart]) -> bool:
        exists_with_cache = any(
            part.is_cached for part in parts
        ) and self._spark.catalog.tableExists(name)
        return exists_with_cache and self._spark.table(name).sameSemantics(df)


@cache
def cached_parts(spark: SparkSession) -> CachedPartRegistry:
    return CachedPartRegistry(spark)


def with_unique_plan(df: DataFrame) -> DataFrame:
    """Make the logical plan unique by adding a no-op filter that the optimizer removes."""
    return df.filter(lit(uuid.uuid4().hex).isNotNull())


def union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
