"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tidings.sinks.parquet import save_parquet
from tidings.storage.folder import Folder

_active_scratch_space: ContextVar[str | None] = ContextVar("open_space", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session can do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidings-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active ``scratch_space``, or in the checkpoint directory if none is active."""
    scratch_dir = _active_scratch_space.get()
    return (
        f"{scratch_dir}/{label}-{uuid.uuid4().hex}"
        if scratch_dir
        else new_persistent_path(spark, label)
    )


def new_persistent_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint directory that is exempt from ``scratch_space`` cleanup."""
    return f"{get_checkpoint_dir(spark)}/tidings/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all intermediate results created inside the ``with`` block on exit.

    DataFrames that depend on them cannot be used afterwards. Yields a function that materializes a
    DataFrame outside this scratch space. Scratch spaces can be nested.
    """
    scratch_dir = Folder(spark, new_scratch_path(spark, "space"))
    output_path = new_scratch_path(spark, "kept")
    token = _active_scratch_space.set(scratch_dir.path)
    try:
        yield lambda df: save_parquet(df, f"{output_path}/{uuid.uuid4().hex}")
    finally:
        _active_scratch_space.reset(token)
        scratch_dir.remove()


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    Writes Parquet instead of calling ``checkpoint()`` to get accurate size statistics. A checkpoint inherits
    the optimizer's estimate, which grows with every join in a loop and prevents broadcast joins.
    """
    return save_parquet(df, new_scratch_path(df.sparkSession, label))


def materialize_and_measure(
    df: DataFrame, *metrics: Column, label: str = "step"
) -> tuple[DataFrame, dict]:
    """Run ``materialize`` and collect the row count (``rows``) and any additional metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, count("*").alias("rows"), *metrics), label
    )
    return materialized, observation.get
