"""Streaming file source that processes each file once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Large backlogs are split into micro-batches of this size, so a restart reprocesses at most one batch.
BYTES_PER_BATCH = 256 << 30


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that limits micro-batches to ``files_per_batch`` files if given, or by size otherwise."""
    # By default Spark ignores files more than a week older than the newest one, which would skip backfills.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
