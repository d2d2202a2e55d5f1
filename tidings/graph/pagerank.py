"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tidings.graph.adjacency import Adjacency
from tidings.storage.scratch import materialize, materialize_and_measure


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after a fixed number of iterations over distinct ``(source, target, weight)`` edges.

    Scores start uniform and always sum to 1. Each node distributes its score across its outgoing edges
    in proportion to their weights. Dangling nodes (no outgoing edges) distribute theirs uniformly to all nodes.
    """
    edges = materialize(edges.select("source", "target", "weight"), "links")
    endpoints = edges.select(
        expr("stack(2, source, weight, target, NULL) AS (node, weight)")
    )
    nodes, metrics = materialize_and_measure(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    node_count = metrics["rows"]
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    # Rank not propagated along edges, due to damping or dangling nodes, is redistributed uniformly. Each
    # score is therefore the sum of the node's incoming contributions plus a base score shared by all nodes.
    states = nodes.withColumn("received", lit(0.0))
    base_score = 1 / node_count
    with Adjacency(edges) as adjacency:
        for _ in range(iterations):
            score_per_weight = (
                damping * (col("received") + base_score) / col("out_weight")
            )
            messages = adjacency.send(
                states.select("node", score_per_weight.alias("per_weight"))
            )
            contributions = messages.selectExpr(
                "target AS node", "per_weight * weight AS received"
            )
            next_states = (
                contributions.unionByName(
                    nodes.withColumn("received", lit(0.0)), allowMissingColumns=True
                )
                .groupBy("node")
                .agg(
                    F.max("out_weight").alias("out_weight"),
                    F.sum("received").alias("received"),
                )
            )
            states, metrics = materialize_and_measure(
                next_states, F.sum("received").alias("passed")
            )
            base_score = (1 - metrics["passed"]) / node_count
    return states.select("node", (col("received") + base_score).alias("score"))
