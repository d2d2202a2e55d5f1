"""Shared helpers for the corpus operators: Spark settings, text handling and Python UDFs over size-bounded blocks."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    transform,
)

from tidings.session import session_settings, apply_tuning_defaults
from tidings.storage.folder import escape_glob
from tidings.storage.scratch import scratch_space

WHITE_SPACE = " \t\n\x0b\x0c\r"
_TEXT_SPARK_CONF = {
    # Use Arrow batches of a few megabytes instead of 64 to keep Python worker memory low.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_ROW_OVERHEAD_BYTES = 64
_ROWS_PER_BATCH = 10_000


def tune_for_text(spark: SparkSession) -> SparkSession:
    """Apply default settings for Python UDFs on text, without overriding those already set on the session."""
    for key, value in _TEXT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return apply_tuning_defaults(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return tune_for_text(spark).read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@contextmanager
def working_space(
    spark: SparkSession, codec: str = "zstd"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_space`` for jobs that materialize many steps, cleaning up shuffle files after each step."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": codec,
    }
    with session_settings(tune_for_text(spark), settings), scratch_space(
        spark
    ) as persist_result:
        yield persist_result


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every array element when a lambda references it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def iter_blocks(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[list]:
    """Regroup strings, bytes or structs of them into lists of about ``max_bytes``. Larger values are never split."""
    block, size = [], 0
    for batch in batches:
        for value in batch.to_pylist():
            block.append(value)
            fields = value.values() if isinstance(value, dict) else [value]
            size += sum(map(len, filter(None, fields))) + _ROW_OVERHEAD_BYTES
            if size >= max_bytes:
                yield block
                block, size = [], 0
    if block:
        yield block


def map_blocks(
    values: Column,
    func: Callable[[list], pa.Array],
    return_type: str,
    max_bytes: int = 1 << 20,
) -> Column:
    """Apply ``func`` to one block of ``values`` at a time, returning a column of type ``return_type``."""

    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_blocks(batches, max_bytes))

    # Mark the UDF as nondeterministic so the optimizer does not copy it into filters and evaluate it twice.
    return arrow_udf(process_blocks, return_type).asNondeterministic()(values)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples, converting one record batch at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches. Batches are sized by row count, so the rows should be narrow."""
    while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
