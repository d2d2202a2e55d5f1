"""Shared helpers for starting streaming jobs and writing their micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidings.session import session_settings
from tidings.storage.saved_table import SavedTable


@dataclass(frozen=True)
class FeedJob:
    """A running streaming query. ``read`` returns its output table as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None,
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start or resume a query that triggers every ``interval``. Without one, process the available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(spark, conf or {}):
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )


def small_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the Spark config for state that grows with the date range rather than with feed volume.

    Every state partition writes files in every batch, so the partition count should not exceed the core count.
    """
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        64,
    )
    return {"spark.sql.shuffle.partitions": str(num_partitions)}


def upsert_streaming_aggregate(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    folder: str,
    interval: str | None,
) -> FeedJob:
    """Upsert a streaming aggregate into ``<folder>/table``, rewriting only the partitions that change.

    Each batch contains updated totals for its keys rather than increments, so the write is idempotent.
    """
    spark = aggregated_df.sparkSession
    table = SavedTable(spark, f"{folder}/table", partition_by).create(
        aggregated_df.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            table.upsert(batch_df, [partition_by, *keys], batch_id)
        finally:
            batch_df.unpersist()

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return FeedJob(
        start(spark, writer, folder, interval, small_state_conf(spark)),
        lambda: table.read().drop(partition_by),
    )


def apply_batches_exactly_once(
    stream_df: DataFrame,
    table: SavedTable,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` exactly once per batch, for a stream whose only state is ``table``.

    Spark may replay the last batch after a restart. ``process_batch`` must record the batch id in the
    table's next version so that an already applied batch can be detected and skipped.
    """

    def process_if_new(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_batch() != batch_id:
            process_batch(batch_df, batch_id)

    return start(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_if_new),
        folder,
        interval,
    )
