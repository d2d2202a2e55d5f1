"""Pack examples into training sequences using vector bin packing with three capacity constraints.

Sequences are filled with the dot-product heuristic (Panigrahy et al., 2011): among the pieces that still fit, pick
the one whose demand best matches the remaining capacity, with tokens, segments and loss tokens each normalized
by their limit. This pairs long-prompt, short-answer examples with short-prompt, long-answer ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tidings.llm.common import tune_for_text
from tidings.llm.tokens import ID_BYTES, id_count, pack_ids

_PIECE_ARROW_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "start", "doc_tokens")}
    | {"ids": pa.binary(), "loss_mask": pa.binary()}
    | {name: pa.int64() for name in ("length", "loss_tokens", "sequence_id", "offset")}
)
_SEQUENCE_BITS = 32


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("all limits must be positive")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes | None

    @property
    def demand(self) -> tuple[int, int, int]:
        length = len(self.ids) // ID_BYTES
        return length, 1, length - (self.loss_mask or b"").count(0)

    def longest_head(self, max_tokens: int, max_loss_tokens: int) -> int:
        """Return the length of the longest prefix that fits within both token limits."""
        is_loss_token = (
            np.frombuffer(
                (self.loss_mask or b"").ljust(self.demand[0], b"\1"), np.uint8
            )
            != 0
        )
        return min(
            max_tokens,
            int(np.searchsorted(np.cumsum(is_loss_token), max_loss_tokens, "right")),
        )

    def cut(self, index: int) -> tuple[_Piece, _Piece]:
        mask = self.loss_mask
        head = self._replace(
            ids=self.ids[: index * ID_BYTES], loss_mask=mask and mask[:index]
        )
        return head, self._replace(
            start=self.start + index,
            ids=self.ids[index * ID_BYTES :],
            loss_mask=mask and mask[index:],
        )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    loss_mask: str | None = None,
    max_gap: int | None = None,
    window: int = 2048,
) -> DataFrame:
    """Split ``(doc_id, ids)`` examples into pieces and assign them to sequences, using each token exactly once.

    Returns ``(doc_id, start, doc_tokens, ids, loss_mask, length, loss_tokens, sequence_id, offset)`` per piece.
    ``loss_mask`` names a binary column with one byte per token, where 0 excludes the token from the loss; tokens past
    the end of the mask are included. An example is split if it exceeds a limit on its own. If ``max_gap`` is set,
    examples are also split to fill sequences with more than that many unused tokens, which suits plain documents. A
    sequence that hits the segment limit first is trimmed to a power-of-two length, which needs no padding.

    Pieces are hash-partitioned, which mixes the sources. Each task packs ``window`` pieces at a time in a
    deterministic order, so retries produce the same sequences. Sequence ids are unique but not consecutive.
    Examples with null or empty ``ids`` are skipped. Rows with a duplicate or null ``doc_id`` are packed normally.
    Other columns are ignored, and empty input produces empty output.
    """
    tune_for_text(examples.sparkSession)
    mask = col(loss_mask) if loss_mask else lit(None).cast("binary")
    with_counts = examples.select(
        col("doc_id").cast("long"),
        "ids",
        mask.alias("mask"),
        id_count("ids").alias("n"),
    )
    starts = when(col("n") > 0, F.sequence(lit(0), col("n") - 1, lit(limits.tokens)))
    start = col("start").cast("int")
    length = least(col("n").cast("int") - start, lit(limits.tokens))
    pieces = with_counts.withColumn("start", explode(starts)).select(
        "doc_id",
        "start",
        col("n").alias("doc_tokens"),
        substring("ids", start * ID_BYTES + 1, length * ID_BYTES).alias("ids"),
        substring("mask", start + 1, length).alias("loss_mask"),
    )
    shuffle_key = xxhash64("doc_id", "start", crc32("ids"))
    shuffled = (
        pieces.withColumn("turn", shuffle_key)
        .repartition("turn")
        .sortWithinPartitions("turn", *_Piece._fields)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (
            _Piece(*row)
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        sequence_ids = itertools.count(
            TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        for sequences in _pack_windows(stream, limits, max_gap, window):
            rows = [
                row
                for sequence in sequences
                for row in _to_placement_rows(sequence, next(sequence_ids))
            ]
            yield pa.record_batch(list(zip(*rows)), schema=_PIECE_ARROW_SCHEMA)

    schema = ", ".join(
        f"{field.name} {'binary' if field.type == pa.binary() else 'bigint'}"
        for field in _PIECE_ARROW_SCHEMA
    )
    return shuffled.drop("turn").mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``(sequence_id, ids, loss_mask, segment_lengths)`` per sequence, ready for a training data loader.

    Sequences are padded to ``length``, and padding is masked from the loss. Sequences with a power-of-two length
    are left unpadded, since they can be batched with others of the same length.
    """
    full_mask = rpad(
        coalesce("loss_mask", lit(b"")), col("length").cast("int"), lit(b"\1")
    )
    parts = sort_array(
        collect_list(struct("offset", "length", "ids", full_mask.alias("loss_mask")))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").cast("int").alias("used")
    )
    padded_length = when(bit_count("used") == 1, col("used")).otherwise(length)

    def concat_parts(field_name: str) -> Column:
        return aggregate(
            col("parts")[field_name], lit(b""), lambda acc, part: concat(acc, part)
        )

    return sequences.select(
        "sequence_id",
        rpad(
            concat_parts("ids"), padded_length * ID_BYTES, lit(pack_ids([pad_id]))
        ).alias("ids"),
        rpad(concat_parts("loss_mask"), padded_length, lit(b"\0")).alias("loss_mask"),
        col("parts.length").alias("segment_lengths"),
    )


def _pack_windows(
    stream: Iterator[_Piece], limits: SequenceLimits, max_gap: int | None, window: int
) -> Iterator[list[list[_Piece]]]:
    """Yield the packed sequences for each window, carrying its last sequence over to be repacked with the next."""
    carryover: list[_Piece] = []
    while new_pieces := list(itertools.islice(stream, window)):
        *completed, carryover = _pack_pieces(carryover + new_pieces, limits, max_gap)
        if completed:
            yield completed
    if carryover:
        yield [carryover]


def _pack_pieces(
    pieces: list[_Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[_Piece]]:
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand for piece in pieces], float).T.copy()
    num_pending = len(pieces)
    while num_pending:
        sequence, remaining = [], capacity.copy()
        while num_pending and remaining[0] and remaining[1]:
            demand = demands[:, :num_pending]
            scores = (remaining / capacity**2) @ demand
            fits = (demand[0] <= remaining[0]) & (demand[2] <= remaining[2])
            best = int(np.argmax(scores * fits))
            if fits[best]:
                num_pending -= 1
                piece, pieces[best], demands[:, best] = (
                    pieces[best],
                    pieces[num_pending],
                    demands[:, num_pending],
                )
            elif not sequence or (
                max_gap is not None and remaining[0] > max_gap and remaining[2]
            ):
                best = int(np.argmax(scores))
                piece, pieces[best] = pieces[best].cut(
                    pieces[best].longest_head(int(remaining[0]), int(remaining[2]))
                )
                demands[:, best] = pieces[best].demand
            else:
                break
            sequence.append(piece)
            remaining -= piece.demand
        if max_gap is not None and remaining[0] > max_gap and not remaining[1]:
            pieces[num_pending:] = requeued = _trim_to_power_of_two(
                sequence, int(capacity[0] - remaining[0])
            )
            demands = np.column_stack(
                [demands[:, :num_pending], *(piece.demand for piece in requeued)]
            )
            num_pending = len(pieces)
        yield sequence


def _trim_to_power_of_two(sequence: list[_Piece], length: int) -> list[_Piece]:
    """Trim the end of a sequence in place to a power-of-two length and return the removed pieces."""
    excess = length - (1 << (length.bit_length() - 1))
    removed = []
    while excess:
        piece = sequence.pop()
        if piece.demand[0] > excess:
            head, piece = piece.cut(piece.demand[0] - excess)
            sequence.append(head)
        removed.append(piece)
        excess -= piece.demand[0]
    return removed


def _to_placement_rows(sequence: list[_Piece], sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        length, _, loss_tokens = piece.demand
        yield *piece, length, loss_tokens, sequence_id, offset
        offset += length
