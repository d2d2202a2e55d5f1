"""Streaming deduplication of re-sent feed lines."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import sha2, unhex

from tidings.sources.events import parse_flat
from tidings.streaming.job import FeedJob, start

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Deduplication state grows with the feed, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def dedupe_feed_lines(
    feed: DataFrame, folder: str, interval: str | None = None
) -> FeedJob:
    """Append each distinct line to ``<folder>/table`` as a flat row, dropping duplicates however late they arrive.

    Lines are deduplicated by their SHA-256 digest before they are parsed.
    """
    spark = feed.sparkSession
    # Spark's streaming dedupe has no map-side step, so a line sent a billion times would go to one task.
    locally_deduped = feed.select("line").mapInArrow(_distinct_per_batch, "line string")
    deduped = locally_deduped.withColumn(
        "digest", unhex(sha2("line", 256))
    ).dropDuplicates(["digest"])
    events = parse_flat(deduped.select("line"))
    writer = events.writeStream.format("parquet").option("path", f"{folder}/table")
    query = start(spark, writer, folder, interval, _ROCKSDB_STATE_CONF)
    return FeedJob(
        query, lambda: spark.read.schema(events.schema).parquet(f"{folder}/table")
    )


def _distinct_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"line": batch["line"].unique()})
