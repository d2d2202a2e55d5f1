"""A forest of Merkle trees, computed with time-forward processing (Chiang et al., 1995).

Leaves have consecutive ranks, and each tree covers ``size`` leaves starting at ``first``. A node's ``label`` encodes
its last leaf and its level, so parents sort after their children and a sweep in label order visits one subtree at a
time. No lookups are needed: each node sends its result through a priority queue to the label that depends on it.
Digests propagate forward to the parents, and proof suffixes propagate backward to the leaves.

The priority queue is external: most of it is Spark's shuffle, sorted by label and spilled as needed. Only task-local
messages, a few per level, are held in an in-memory heap. Each sweep covers a band of levels that splits into
independent subtrees of bounded size, so even a single large tree is distributed across all tasks. Messages that
cross a band boundary are shuffled to the next band.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnull
from pyspark.sql.types import StructType

from tidings.llm.common import to_record_batches, iter_rows
from tidings.storage.folder import escape_glob

# Marks the position of the digest being proved among its siblings in a proof step.
PROOF_PLACEHOLDER = "*"
NODE_POSITION_COLUMNS = ["label", "first", "size"]

_MAX_LEVELS = 64
_NODE_ARROW_SCHEMA = pa.schema(
    {name: pa.int64() for name in NODE_POSITION_COLUMNS}
    | {"digest": pa.string(), "is_root": pa.bool_()}
    | {"child_labels": pa.list_(pa.int64()), "child_digests": pa.list_(pa.string())}
)
_NODE_DDL = (
    "label bigint, first bigint, size bigint, digest string, is_root boolean,"
    " child_labels array<bigint>, child_digests array<string>"
)


def leaf_label(rank_column: str) -> Column:
    return (col(rank_column) * _MAX_LEVELS).alias("label")


def _node_level() -> Column:
    return col("label") % _MAX_LEVELS


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees over ``(label, first, size, digest)`` leaves, with internal nodes stored in ``folder``.

    A parent is the SHA-256 of up to ``arity`` hex child digests. ``largest`` is the maximum number of leaves per tree.
    """

    leaves: DataFrame
    largest: int
    folder: str
    arity: int
    band_levels: int

    def grow(self) -> None:
        """Compute and write all internal nodes in a forward sweep."""
        for band in self._bands():
            children = self._by_subtree(
                self._floor(band).select(*NODE_POSITION_COLUMNS, "digest"), band
            ).sortWithinPartitions("label")
            sweep = partial(
                _build_parent_nodes, self.arity, (band + 1) * self.band_levels
            )
            children.mapInArrow(sweep, _NODE_DDL).write.parquet(
                f"{self.folder}/band-{band}"
            )

    def roots(self) -> DataFrame:
        """Return ``(label, first, size, digest)`` for each tree's root. In a single-leaf tree, the leaf is the root."""
        root_dfs = [
            self.leaves.filter("size = 1"),
            *(self._nodes(band).filter("is_root") for band in self._bands()),
        ]
        return reduce(
            DataFrame.union,
            (nodes.select(*NODE_POSITION_COLUMNS, "digest") for nodes in root_dfs),
        )

    def deliver_proofs(
        self, suffixes: DataFrame, target_leaves: DataFrame
    ) -> DataFrame:
        """Run the backward sweep to add a ``proof`` to ``target_leaves``, which must have the node position columns.

        ``suffixes`` holds each root's position and, in its ``proof`` column, the proof steps above that root.
        """
        propagated = suffixes.limit(0)
        for band in reversed(self._bands()):
            min_level = band * self.band_levels + 1 if band else 0
            messages = propagated.unionByName(
                suffixes.filter(
                    _node_level().between(min_level, (band + 1) * self.band_levels)
                )
            )
            targets = (
                self._floor(band).select(NODE_POSITION_COLUMNS)
                if band
                else target_leaves
            )
            stream = targets.unionByName(
                messages, allowMissingColumns=True
            ).unionByName(
                self._nodes(band).drop("digest", "is_root"), allowMissingColumns=True
            )
            sorted_stream = self._by_subtree(stream, band).sortWithinPartitions(
                desc("label"), isnull("proof")
            )
            schema = StructType(
                [stream.schema[name] for name in (*targets.columns, "proof")]
            )
            propagated = sorted_stream.mapInArrow(
                partial(_propagate_proofs, targets.columns), schema
            )
        return propagated

    def _bands(self) -> range:
        num_bands = 1
        while self.arity ** (num_bands * self.band_levels) < self.largest:
            num_bands += 1
        return range(num_bands)

    def _nodes(self, band: int) -> DataFrame:
        return self.leaves.sparkSession.read.schema(_NODE_DDL).parquet(
            escape_glob(f"{self.folder}/band-{band}")
        )

    def _floor(self, band: int) -> DataFrame:
        """Return the nodes directly below a band whose parents are in that band."""
        if not band:
            return self.leaves.filter("size > 1")
        return self._nodes(band - 1).filter(
            (_node_level() == band * self.band_levels) & ~col("is_root")
        )

    def _by_subtree(self, df: DataFrame, band: int) -> DataFrame:
        subtree_size = min(
            self.arity ** ((band + 1) * self.band_levels), max(self.largest, 1)
        )
        return df.repartition(
            "first", expr(f"(label div {_MAX_LEVELS} - first) div {subtree_size}")
        )


class _MergingPriorityQueue:
    """Priority queue of ``(label, ...)`` tuples that merges a sorted input stream with a heap of pushed messages."""

    def __init__(self, stream: Iterator[tuple]):
        self._stream = stream
        self._next = next(stream, None)
        self._heap = []

    def push(self, message: tuple) -> None:
        heapq.heappush(self._heap, message)

    def pop_inbox(self) -> list[tuple]:
        """Pop all messages with the smallest label, in order. Return an empty list if the queue is empty."""
        while self._next and (not self._heap or self._next[0] <= self._heap[0][0]):
            self.push(self._next)
            self._next = next(self._stream, None)
        messages = []
        while self._heap and (not messages or self._heap[0][0] == messages[0][0]):
            messages.append(heapq.heappop(self._heap))
        return messages


def _build_parent_nodes(
    arity: int, top_level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_parent_message(label: int, first: int, size: int, digest: str) -> tuple:
        last, level = divmod(label, _MAX_LEVELS)
        subtree_size = arity ** (level + 1)
        parent_last = (
            first + min(((last - first) // subtree_size + 1) * subtree_size, size) - 1
        )
        return parent_last * _MAX_LEVELS + level + 1, first, size, label, digest

    def generate_nodes() -> Iterator[tuple]:
        queue = _MergingPriorityQueue(
            build_parent_message(*child) for child in iter_rows(batches)
        )
        while messages := queue.pop_inbox():
            label, first, size = messages[0][:3]
            *_, child_labels, child_digests = zip(*messages)
            digest = hashlib.sha256("".join(child_digests).encode()).hexdigest()
            is_root = arity ** (label % _MAX_LEVELS) >= size
            if not is_root and label % _MAX_LEVELS < top_level:
                queue.push(build_parent_message(label, first, size, digest))
            yield label, first, size, digest, is_root, child_labels, child_digests

    return to_record_batches(generate_nodes(), _NODE_ARROW_SCHEMA)


def _propagate_proofs(
    columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Propagate proofs downward. Rows with a proof are messages, rows with children are nodes, and the rest are targets."""
    queue: list[tuple[int, list[str]]] = []
    for batch in batches:
        target_indices, proofs = [], []
        rows = iter_rows(
            [batch.select(["label", "proof", "child_labels", "child_digests"])]
        )
        for index, (label, incoming_proof, child_labels, digests) in enumerate(rows):
            if incoming_proof is not None:
                heapq.heappush(queue, (-label, incoming_proof))
            while queue[0][0] < -label:
                heapq.heappop(queue)
            suffix = queue[0][1]
            for child_index, child_label in enumerate(child_labels or ()):
                step = "".join(
                    [
                        *digests[:child_index],
                        PROOF_PLACEHOLDER,
                        *digests[child_index + 1 :],
                    ]
                )
                heapq.heappush(queue, (-child_label, [step, *suffix]))
            if incoming_proof is None and child_labels is None:
                target_indices.append(index)
                proofs.append(suffix)
        targets = batch.select(columns).take(pa.array(target_indices, pa.int32()))
        yield targets.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
