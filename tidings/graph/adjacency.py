"""Pre-partitioned, cached edges for iterative message passing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, inline, struct

from tidings.operators.partitions import estimate_partition_count
from tidings.operators.skew import KeySalter
from tidings.storage.scratch import materialize_and_measure


def symmetrize_links(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving any other columns."""
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    endpoints = inline(array(struct("source", "target"), reversed_edge))
    return edges.select(
        endpoints, *(name for name in edges.columns if name not in ("source", "target"))
    )


class Adjacency:
    """Distinct edges, partitioned by source and cached so that iterations shuffle node states but never edges.

    High-degree nodes are salted: their edges are spread across partitions and their state is replicated to each.
    Neither edges nor states are broadcast, so driver load does not grow with the graph.
    ``links`` is the materialized copy used to recompute lost partitions. Use this class as a context manager.
    """

    def __init__(self, edges: DataFrame):
        self.links, metrics = materialize_and_measure(edges, label="links")
        self.link_count = metrics["rows"]
        self._salting = KeySalter(
            self.links, ["source"], self.link_count, broadcast=False
        )
        join_keys = self._salting.join_keys
        num_partitions = estimate_partition_count(edges.sparkSession, self.link_count)
        self._cached = (
            self._salting.scatter(self.links)
            .repartition(num_partitions, *join_keys)
            .sortWithinPartitions(*join_keys)
        )

    def __enter__(self) -> Adjacency:
        self._cached.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._cached.unpersist()

    def degrees(self) -> DataFrame:
        """Return the out-degree as ``(node, degree)`` for each node with an outgoing edge."""
        return self.links.groupBy(col("source").alias("node")).agg(
            count("*").alias("degree")
        )

    def send(self, states: DataFrame) -> DataFrame:
        """Join each ``node`` in ``states`` to its outgoing edges, returning one row per matched edge."""
        replicated_states = self._salting.replicate(
            states.withColumnRenamed("node", "source")
        )
        return self._cached.join(replicated_states, self._salting.join_keys).drop(
            "_salt"
        )

    def attach(self, df: DataFrame, states: DataFrame) -> DataFrame:
        """Join ``states`` to ``df`` on ``node``. Rows must be distinct, and no node may have more than its out-degree."""
        join_inputs = (
            side.withColumnRenamed("node", "source") for side in (df, states)
        )
        return self._salting.join(*join_inputs).withColumnRenamed("source", "node")
