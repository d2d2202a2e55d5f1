"""K-core decomposition using the h-index iteration of Montresor et al. (2013)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    inline,
    least,
    struct,
)

from tidings.graph.adjacency import Adjacency, symmetrize_links
from tidings.storage.scratch import materialize_and_measure, scratch_space


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, core)``, where ``core`` is the largest k such that the node belongs to a k-core.

    A node's estimate starts at its degree and decreases to the largest k for which k of its neighbours
    have an estimate of at least k. Once no estimate decreases, all estimates are exact.

    Each node stores a histogram of its neighbours' estimates, so updates are incremental: only nodes
    whose estimate just decreased send messages, and only their neighbours are recomputed.
    """
    distinct_edges = symmetrize_links(edges.select("source", "target")).distinct()
    with scratch_space(edges.sparkSession) as keep_result, Adjacency(
        distinct_edges
    ) as adjacency:
        null_histogram = "CAST(NULL AS array<struct<vote: bigint, n: bigint>>) AS tally"
        states = adjacency.degrees().selectExpr(
            "*", "degree AS core", "bigint(NULL) AS before", null_histogram
        )
        decreased_count = count_if(col("core") < col("before")).alias("fallen")
        while True:
            states, metrics = materialize_and_measure(
                _update_core_estimates(adjacency, states), decreased_count
            )
            if not metrics["fallen"]:
                return keep_result(
                    states.select("node", "degree", col("core").cast("int"))
                )


def _update_core_estimates(adjacency: Adjacency, states: DataFrame) -> DataFrame:
    changed_states = states.filter("NOT core <=> before").select(
        "node", "core", "before"
    )
    deltas = adjacency.send(changed_states).selectExpr(
        "target AS node", "stack(2, core, 1L, before, -1L) AS (vote, n)"
    )
    deltas = (
        deltas.filter("vote IS NOT NULL")
        .groupBy("node", "vote")
        .agg(F.sum("n").alias("n"))
    )
    affected_nodes = deltas.select("node").distinct()

    histograms = (
        states.join(affected_nodes, "node", "left_semi")
        .select("node", inline("tally"))
        .union(deltas)
    )
    histograms = (
        histograms.groupBy("node", "vote").agg(F.sum("n").alias("n")).filter("n > 0")
    )
    # A graph with m edges has only about sqrt(m) distinct estimates, which bounds the histogram size for any node.
    cumulative_count = F.sum("n").over(Window.partitionBy("node").orderBy(desc("vote")))
    updates = (
        histograms.withColumn("supported", least("vote", cumulative_count))
        .groupBy("node")
        .agg(
            F.max("supported").alias("lowered"),
            collect_list(struct("vote", "n")).alias("recount"),
        )
    )
    return states.join(updates, "node", "left").selectExpr(
        "node",
        "degree",
        "coalesce(lowered, core) AS core",
        "core AS before",
        "coalesce(recount, tally) AS tally",
    )
