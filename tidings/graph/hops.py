"""Breadth-first search in an undirected graph."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tidings.graph.adjacency import Adjacency, symmetrize_links
from tidings.storage.scratch import materialize, materialize_and_measure

_LEVELS_PER_TABLE = 32


def hops_from_hub(edges: DataFrame) -> DataFrame:
    """Return ``(node, hops, via)`` with each node's distance from the highest-degree node (smallest ID on a tie).

    ``via`` is the BFS parent: the smallest neighbour that is one hop closer. ``hops`` and ``via`` are
    null for unreachable nodes. Runs one iteration per hop, with no iteration limit.
    """
    with Adjacency(
        symmetrize_links(edges.select("source", "target")).distinct()
    ) as adjacency:
        nodes = adjacency.degrees()
        hub = nodes.orderBy(desc("degree"), "node").limit(1)
        null_parent = lit(None).cast(hub.schema["node"].dataType)
        frontier, metrics = materialize_and_measure(
            hub.select("node", null_parent.alias("via"))
        )
        prev_frontier, levels, hops = frontier, [], 0
        while True:
            levels.append(frontier.withColumn("hops", lit(hops)))
            if len(levels) == _LEVELS_PER_TABLE:
                levels = [materialize(reduce(DataFrame.union, levels))]
            neighbours = (
                adjacency.send(frontier.select("node"))
                .groupBy("target")
                .agg(F.min("source").alias("via"))
            )
            # Edges are undirected, so any visited neighbour must be in the current or previous frontier.
            unvisited = neighbours.withColumnRenamed("target", "node").join(
                frontier.union(prev_frontier), "node", "left_anti"
            )
            prev_frontier, hops = frontier, hops + 1
            frontier, metrics = materialize_and_measure(unvisited)
            if metrics["rows"] == 0:
                return nodes.join(
                    reduce(DataFrame.union, levels), "node", "left"
                ).select("node", "hops", "via")
