"""Helpers for collecting task metrics from Spark's event log."""

import json
from contextlib import contextmanager


@contextmanager
def logged_events(spark, folder):
    """Yield a list that is populated with the Spark events of the ``with`` block when it exits."""
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_text().splitlines())


def get_task_metrics(events):
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def total_shuffle_written(events, unit):
    """Sum shuffle writes across all tasks. ``unit`` is 'Records' or 'Bytes'."""
    return sum(
        metrics["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for metrics in get_task_metrics(events)
    )


def total_result_bytes(events):
    return sum(metrics["Result Size"] for metrics in get_task_metrics(events))
