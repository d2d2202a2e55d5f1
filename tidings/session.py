"""Spark session helpers and tuning defaults for wide event tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings do not affect query results, so they are safe to apply to a caller-owned session.
_TUNING_CONF = {
    # The JVM does not JIT-compile methods over 8,000 bytes. Whole-stage codegen exceeds that for a
    # 58-column stage, which then runs interpreted; with this limit Spark splits it instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A folder holds about 100 periods, which the driver can list faster than it can start a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # A listing job would otherwise start a task per subfolder, each of which sends kilobytes to the driver.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Per-country sketches would otherwise fall back to sort-based aggregation after 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Otherwise a skewed key stays in one task whenever the join is followed by an aggregation on the same key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Event rows compress so well that 1 MB of shuffle data is enough work for several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Spark's default file open cost is 4 MB, but compressed text parses so slowly that 64 kB is more
    # accurate. With the default, a folder's largest files would all be packed into the first task.
    "spark.sql.files.openCostInBytes": "64k",
}


def build_session(
    app_name: str = "tidings",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # By default Spark caches only 100 generated classes, so repeated queries would soon be recompiled.
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_tuning_defaults(builder.getOrCreate())


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's tuning defaults without overriding values already set on the session."""
    for key, value in _TUNING_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
