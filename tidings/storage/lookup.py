"""Point lookups by id on a saved table, using predicate pushdown to avoid a full scan."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidings.functions.fields import quoted
from tidings.storage.saved_table import SavedTable

# Parquet prunes pages using only the min and max of an IN list, but evaluates range predicates individually.
_MAX_ID_RANGES = 64


def lookup_events(
    spark: SparkSession, table_path: str, ids: Iterable[int | None]
) -> DataFrame:
    """Look up events by id across all years. See ``lookup_rows``."""
    return lookup_rows(SavedTable(spark, table_path).read(), "eventid", ids)


def lookup_rows(df: DataFrame, key: str, ids: Iterable[int | None]) -> DataFrame:
    """Return ``requested_id``, ``is_found`` and the input columns for each row whose key is in ``ids``.

    An unmatched id produces one row with null input columns. Requested ids are deduplicated, and None is ignored.
    """
    unique_ids = sorted({int(value) for value in ids if value is not None})
    matched = filter_by_ids(df, key, unique_ids)
    matched = matched.selectExpr(
        f"bigint({quoted(key)}) AS requested_id", "true AS is_found", "*"
    )
    requested = df.sparkSession.createDataFrame(
        pa.table({"requested_id": pa.array(unique_ids, pa.int64())})
    )
    unmatched = requested.join(
        matched.select("requested_id").distinct(), "requested_id", "left_anti"
    )
    return matched.unionByName(
        unmatched.withColumn("is_found", lit(False)), allowMissingColumns=True
    )


def filter_by_ids(df: DataFrame, key: str, ids: list[int]) -> DataFrame:
    """Filter to rows whose key is in ``ids`` (sorted ascending), with a predicate that can be pushed down to Parquet.

    Correct for any table, and fast for one saved with that ``lookup_key``: row groups are pruned by min/max
    statistics and Bloom filters, and only the pages around each id are read.
    """
    if not ids:
        return df.limit(0)
    # Cover all ids with ranges, splitting at the largest gaps.
    split_points = sorted(
        heapq.nlargest(
            _MAX_ID_RANGES - 1, range(1, len(ids)), key=lambda i: ids[i] - ids[i - 1]
        )
    )
    column = quoted(key)
    range_predicates = (
        f"{column} >= {ids[start]} AND {column} <= {ids[end - 1]}"
        for start, end in itertools.pairwise([0, *split_points, len(ids)])
    )
    return df.filter(
        f"{column} IN ({', '.join(map(str, ids))}) AND ({' OR '.join(range_predicates)})"
    )
