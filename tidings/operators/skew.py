"""Salted joins for skewed join keys.

Adaptive query execution only splits a skewed join if both sides come directly from a shuffle. This module
covers cases where they do not: one side is aggregated on the join key, or is cached with its partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tidings.storage.scratch import materialize_and_measure

ROWS_PER_KEY = 1_000_000


class KeySalter:
    """Splits each hot key of ``rows`` into salt buckets based on its row count. Other keys are not split.

    ``rows`` must be distinct, since the salt is a hash of the row. ``max_key_rows`` is an optional upper
    bound on the rows per key, such as the table's row count; hot key detection is skipped if it is at most
    ``ROWS_PER_KEY``. There is at most one hot key per ``ROWS_PER_KEY`` rows. Hot keys are materialized so
    the planner knows their size when deciding whether to broadcast them.

    ``broadcast=False`` forces a sort-merge join. Use it in iterative jobs, where a table small enough
    to broadcast would otherwise be collected to the driver on every iteration.
    """

    def __init__(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        max_key_rows: int | None = None,
        broadcast: bool = True,
    ):
        self._keys = list(join_keys)
        self._broadcast = broadcast
        self._hot = None
        if max_key_rows is None or max_key_rows > ROWS_PER_KEY:
            salt_count = ceil(count("*") / ROWS_PER_KEY).alias("_salts")
            hot_keys_df, metrics = materialize_and_measure(
                rows.groupBy(*join_keys).agg(salt_count).filter("_salts > 1"),
                label="hot",
            )
            self._hot = hot_keys_df if metrics["rows"] else None

    @property
    def join_keys(self) -> list[str]:
        return self._keys if self._hot is None else [*self._keys, "_salt"]

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row of the skewed side to one of its key's salt buckets."""
        return self._with_salt(
            rows, pmod(xxhash64(*rows.columns), coalesce("_salts", lit(1)))
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row across all of its key's salt buckets."""
        replicated_df = self._with_salt(
            lookup_df, explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
        )
        return replicated_df if self._broadcast else replicated_df.hint("merge")

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the skewed side to ``lookup_df``. Supports inner and left joins."""
        return (
            self.scatter(rows)
            .join(self.replicate(lookup_df), self.join_keys, how)
            .drop("_salt")
        )

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self._hot is None:
            return rows
        return (
            rows.join(self._hot, self._keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_key_rows: int | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Join distinct ``rows`` to a ``lookup_df`` of any size, salting hot keys. Supports inner and left joins."""
    return KeySalter(rows, join_keys, max_key_rows, broadcast).join(
        rows, lookup_df, how
    )
