"""Hashed word-shingle sets for documents, and the compact summaries that a similarity join shuffles in their place."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, bit_count, least, lit, sequence

from tidings.llm.common import iter_blocks, map_blocks, text_or_empty

_SHORT_PARITY_WORDS = 8
_COUNTER_BITS, _COUNTER_CHUNKS = 22, 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C13)
_ARRAYS = ("prefix", "parity", "short_parity")
_LONGS = pa.list_(pa.int64())
_SUMMARY_DDL = "n_shingles bigint, fingerprint binary, " + ", ".join(
    f"{name} array<bigint>" for name in _ARRAYS
)
_SUMMARY_ARROW_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "fingerprint": pa.binary()}
    | dict.fromkeys(_ARRAYS, _LONGS)
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two documents are similar if the Jaccard similarity of their shingle sets is at least ``percent`` percent.

    A shingle is ``words`` consecutive words, after splitting on ASCII whitespace and lowercasing A to Z.
    A shorter text yields one shingle, and a text without words yields none. Shingles are compared by 64-bit hash.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must lie between 1 and 100"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        n_shingles = max(len(word_hashes) - self.words + 1, 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = (
                hashes * _HASH_MULTIPLIER + word_hashes[offset : offset + n_shingles]
            )
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def shingle_set(self) -> Column:
        def hash_block(texts: list[bytes]) -> pa.Array:
            return pa.array(
                [self.shingles(text).view(np.int64) for text in texts], _LONGS
            )

        return map_blocks(_text_bytes(), hash_block, "array<bigint>")

    def allows(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes with ``overlap`` shared shingles meet the similarity threshold."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * (
            size.cast("long") + other_size
        )


def _text_bytes() -> Column:
    return text_or_empty().cast("binary")


def _counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def count_shingles(docs: DataFrame, similarity: JaccardSimilarity) -> np.ndarray:
    """Estimate each shingle's document frequency over the full corpus, using a table of hashed counters.

    Colliding shingles share a counter, so the table is 16 MB for any corpus. The counts are only used to rank
    shingles by rarity, so an overestimate affects performance but not results.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << _COUNTER_BITS, np.uint32)
        for texts in iter_blocks((batch[0] for batch in batches), 1 << 20):
            np.add.at(
                counters,
                _counter_index(
                    np.concatenate([similarity.shingles(text) for text in texts])
                ),
                np.uint32(1),
            )
        yield _serialize_chunks(
            {
                i: chunk
                for i, chunk in enumerate(np.split(counters, _COUNTER_CHUNKS))
                if chunk.any()
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in _deserialize_chunks(batch):
                totals[i] = totals.get(i, 0) + counts.astype(np.int64)
        yield _serialize_chunks(
            {
                i: total.clip(max=(1 << 32) - 1).astype(np.uint32)
                for i, total in totals.items()
            }
        )

    schema = "chunk int, counts binary"
    partial_counts_df = docs.select(_text_bytes()).mapInArrow(count_partition, schema)
    counters = np.zeros(
        (_COUNTER_CHUNKS, (1 << _COUNTER_BITS) // _COUNTER_CHUNKS), np.uint32
    )
    for i, counts in _deserialize_chunks(
        partial_counts_df.repartition("chunk")
        .mapInArrow(merge_counts, schema)
        .toArrow()
    ):
        counters[i] = counts
    return counters.ravel()


def _serialize_chunks(chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    compressed = [
        pa.compress(counts.tobytes(), "zstd", asbytes=True)
        for counts in chunks.values()
    ]
    return pa.record_batch(
        {
            "chunk": pa.array(list(chunks), pa.int32()),
            "counts": pa.array(compressed, pa.binary()),
        }
    )


def _deserialize_chunks(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    chunk_bytes = 4 * (1 << _COUNTER_BITS) // _COUNTER_CHUNKS
    for i, compressed in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist()):
        yield i, np.frombuffer(
            pa.decompress(compressed, chunk_bytes, "zstd"), np.uint32
        )


def summary(similarity: JaccardSimilarity, counters: Broadcast) -> Column:
    """Return a struct summarizing a document's shingle set.

    - ``fingerprint`` is a 128-bit hash of the whole set.
    - ``prefix`` holds the rarest shingles, two more than a similar set can be missing, so the two rarest shingles
      shared by similar sets appear in both prefixes. A sentinel appended to every set guarantees that two exist.
    - ``parity`` is a bitmap with one or two bits per shingle; each shingle flips the bit it hashes to. The Hamming
      distance between bitmaps is a lower bound on the size of the sets' symmetric difference.
    - ``short_parity`` is ``parity`` XOR-folded to 512 bits.
    """

    def summarize(text: bytes) -> tuple:
        hashes = similarity.shingles(text)
        hashes_by_frequency = hashes[
            np.argsort(counters.value[_counter_index(hashes)], kind="stable")
        ].view(np.int64)
        prefix = np.append(hashes_by_frequency, 0)[
            : len(hashes) * (100 - similarity.percent) // 100 + 2
        ]
        n_bits = max(64 * _SHORT_PARITY_WORDS, 1 << len(hashes).bit_length())
        flip_counts = np.bincount(
            (hashes >> np.uint64(16)).view(np.int64) % n_bits, minlength=n_bits
        )
        parity = np.packbits(flip_counts & 1).view(np.int64)
        short_parity = np.bitwise_xor.reduce(parity.reshape(-1, _SHORT_PARITY_WORDS))
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            prefix,
            parity,
            short_parity,
        )

    return map_blocks(
        _text_bytes(),
        lambda texts: pa.array(list(map(summarize, texts)), _SUMMARY_ARROW_TYPE),
        _SUMMARY_DDL,
    )


def short_parity_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance as an expression that supports codegen and is cheap enough for a join condition."""
    return sum(
        bit_count(left[i].bitwiseXOR(right[i])) for i in range(_SHORT_PARITY_WORDS)
    )


def parity_distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance after XOR-folding the longer parity bitmap to the length of the shorter."""
    width = least(F.size(left), F.size(right))

    def xor_fold(parity: Column, i: Column) -> Column:
        indices = sequence(i, F.size(parity) - 1, width)
        return aggregate(
            indices,
            lit(0).cast("long"),
            lambda acc, index: acc.bitwiseXOR(parity[index]),
        )

    def add_word_distance(acc: Column, i: Column) -> Column:
        return acc + bit_count(xor_fold(left, i).bitwiseXOR(xor_fold(right, i)))

    return aggregate(sequence(lit(0), width - 1), lit(0), add_word_distance)
