"""On-disk storage for token ids, compressed with a single corpus-wide Huffman code.

A store is a directory of three Parquet tables, so Spark can commit it safely on any file system:

- ``code``: ``(id, bits)``, the code length of each id in use, which defines the canonical Huffman code.
- ``records``: ``(doc_id, n_tokens, checkpoints, bits)`` sorted by ascending ``doc_id``, within and across files.
  ``bits`` is the bitstream, most significant bit first; ``checkpoints`` holds the bit offset of every 256th id.
- ``index``: ``(record, doc_id, start, n_tokens)``, where ``start`` is the total token count of all earlier records.
  It is written last, so its presence marks the store as complete.

Null ``ids`` are treated as empty. Rows with a duplicate ``doc_id`` are all retained, in an order determined by their
ids, and rows with a null ``doc_id`` sort last. An empty table produces an empty store. Other columns are not stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    xxhash64,
)

from tidings.llm.common import iter_blocks, map_blocks, tune_for_text, working_space
from tidings.llm.huffman import EncodedSequence, HuffmanCode, compute_code_lengths
from tidings.llm.tokens import ID_TYPE
from tidings.storage.folder import escape_glob
from tidings.storage.scratch import materialize, scratch_space

MAX_ID = (1 << 24) - 1
_RECORD_DDL = "n_tokens bigint, checkpoints array<bigint>, bits binary"
_RECORD_ARROW_TYPE = pa.struct(
    {"n_tokens": pa.int64(), "checkpoints": pa.list_(pa.int64()), "bits": pa.binary()}
)


class TokenStore:
    """A Huffman-coded token store in the directory ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = tune_for_text(spark)
        self.path = str(path)

    def write(self, docs: DataFrame, max_bits: int = 18) -> TokenStore:
        """Write ``(doc_id, ids)`` to a new directory, with code lengths limited to ``max_bits``.

        Decoding needs a lookup table of ``2 ** max_bits`` entries. Ids are encoded before sorting, which cuts the
        single shuffle to a third of their raw size. Only their counts are collected, one per id up to ``MAX_ID``.
        """
        with working_space(self.spark, codec="snappy"):
            with scratch_space(self.spark) as materialize_result:
                ids_df = materialize(
                    docs.select("doc_id", coalesce("ids", lit(b"")).alias("ids")), "ids"
                )
                encoded_df = ids_df.select(
                    "doc_id",
                    _huffman_encode(col("ids"), self._fit_code(ids_df, max_bits)).alias(
                        "coded"
                    ),
                )
                # Materialize first so the sort's sampling pass does not encode everything a second time.
                records = materialize_result(encoded_df.select("doc_id", "coded.*"))
            self._save(
                records.orderBy(asc_nulls_last("doc_id"), xxhash64("bits")), "records"
            )
            self._save(
                _with_start_offsets(
                    self._records().select("record", "doc_id", "n_tokens")
                ),
                "index",
            )
        return self

    def index(self) -> DataFrame:
        """Return each record's global start offset and token count."""
        return self._table("index")

    def read(self) -> DataFrame:
        """Decode ``(record, doc_id, ids)`` using only the stored files. ``record`` is the join key for ``index``."""
        code_lengths = self._table("code").toArrow()
        code = HuffmanCode(
            code_lengths["id"].to_numpy(), code_lengths["bits"].to_numpy()
        )

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                checkpoints = (
                    offsets.values.to_numpy() for offsets in batch["checkpoints"]
                )
                records = list(
                    map(
                        EncodedSequence,
                        batch["n_tokens"].to_pylist(),
                        checkpoints,
                        batch["bits"].to_pylist(),
                    )
                )
                ids = pa.array(
                    [record_ids.tobytes() for record_ids in code.decode(records)],
                    pa.binary(),
                )
                yield batch.select(["record", "doc_id"]).append_column("ids", ids)

        records = self._records()
        return records.mapInArrow(
            decode_partition,
            records.select("record", "doc_id", col("bits").alias("ids")).schema,
        )

    def _fit_code(self, docs: DataFrame, max_bits: int) -> HuffmanCode:
        partial_counts_df = docs.select("ids").mapInArrow(
            _count_ids, "id bigint, uses bigint"
        )
        frequencies = (
            partial_counts_df.groupBy("id")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
            .sort_by("id")
        )
        ids = frequencies["id"].to_numpy()
        code_lengths = compute_code_lengths(frequencies["uses"].to_numpy(), max_bits)
        self._save(
            self.spark.createDataFrame(pa.table({"id": ids, "bits": code_lengths})),
            "code",
        )
        return HuffmanCode(ids, code_lengths)

    def _records(self) -> DataFrame:
        file_name = col("_metadata.file_name")
        task_id, file_index = (
            regexp_extract(file_name, r"\Apart-(\d+)-.*[-.]c(\d+)\.", group).cast("int")
            for group in (1, 2)
        )
        record_key = struct(
            task_id.alias("task"),
            file_index.alias("file"),
            col("_metadata.row_index").alias("row"),
        )
        return self._table("records").select(record_key.alias("record"), "*")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(f"{self.path}/{name}"))

    def _save(self, df: DataFrame, name: str) -> None:
        df.write.parquet(f"{self.path}/{name}")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for block in iter_blocks((batch["ids"] for batch in batches), 1 << 20):
        ids = np.frombuffer(b"".join(block), ID_TYPE)
        if ids.max(initial=0) > MAX_ID:
            raise ValueError(f"token ids must not exceed {MAX_ID}")
        new_counts = np.bincount(ids, minlength=len(counts))
        new_counts[: len(counts)] += counts
        counts = new_counts
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _huffman_encode(ids: Column, code: HuffmanCode) -> Column:
    def encode_block(block: list[bytes]) -> pa.Array:
        return pa.array(
            [
                tuple(code.encode(np.frombuffer(packed_ids, ID_TYPE)))
                for packed_ids in block
            ],
            _RECORD_ARROW_TYPE,
        )

    return map_blocks(ids, encode_block, _RECORD_DDL)


def _with_start_offsets(records: DataFrame) -> DataFrame:
    """Add ``start`` from per-file running sums plus earlier files' totals, so no single task sums the whole corpus."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("n_tokens").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("n_tokens")

    keyed_df = records.select("*", "record.task", "record.file")
    file_totals_df = keyed_df.groupBy("task", "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    file_offsets_df = file_totals_df.select(
        "task",
        "file",
        exclusive_prefix_sum(Window.orderBy("task", "file")).alias("file_start"),
    )
    start = col("file_start") + exclusive_prefix_sum(
        Window.partitionBy("task", "file").orderBy("record.row")
    )
    return keyed_df.join(file_offsets_df, ["task", "file"]).select(
        "record", "doc_id", start.alias("start"), "n_tokens"
    )
