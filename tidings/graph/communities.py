"""Modularity-based community detection, based on the Louvain method of Blondel et al. (2008)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from tidings.graph.adjacency import Adjacency, symmetrize_links
from tidings.operators.skew import skew_join
from tidings.storage.scratch import materialize, materialize_and_measure


@dataclass(frozen=True)
class Communities:
    """Detected communities. ``members`` has one ``(node, community)`` row per node; community IDs are node IDs."""

    members: DataFrame
    modularity: float


def find_communities(
    edges: DataFrame, seed: int = 0, min_gain: float = 0.01
) -> Communities:
    """Detect communities in an undirected graph of ``(source, target, weight)`` edges.

    Nodes move to the neighbouring community with the highest modularity gain. When an iteration gains
    less than ``min_gain``, each community is contracted to a single node and the process repeats,
    until a whole level gains less than ``min_gain``. The result is deterministic for a given seed and input.
    """
    graph = (
        symmetrize_links(edges)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    members, modularity, node_count = None, None, None
    while True:
        with Adjacency(graph) as adjacency:
            if adjacency.link_count == 0:
                return Communities(
                    adjacency.links.selectExpr("source AS node", "source AS community"),
                    0.0,
                )
            level_members, level_node_count, level_modularity = _move_nodes(
                adjacency, seed, min_gain
            )
        if members is None:
            members = level_members
            node_count = level_node_count
        else:
            community_mapping = level_members.selectExpr(
                "node AS community", "community AS merged"
            )
            remapped = skew_join(
                members,
                community_mapping,
                ["community"],
                max_key_rows=node_count,
                broadcast=False,
            )
            members = materialize(remapped.selectExpr("node", "merged AS community"))
        if modularity is not None and level_modularity - modularity < min_gain:
            return Communities(members, level_modularity)
        modularity = level_modularity
        graph = _contract_graph(adjacency, level_members)


def _move_nodes(
    adjacency: Adjacency, seed: int, min_gain: float
) -> tuple[DataFrame, int, float]:
    """Run the local moving phase and return the best community assignment, its node count and its modularity."""
    strengths = adjacency.links.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    states, metrics = materialize_and_measure(
        strengths.withColumn("community", col("node")),
        F.sum("strength").alias("strength"),
    )
    node_count = metrics["rows"]
    total_strength = metrics["strength"]
    best_states = states
    best_modularity = None
    iteration = 0
    while True:
        priority = xxhash64("community", lit(seed + iteration))
        next_states = _find_best_moves(
            adjacency, states, node_count, total_strength, priority
        )
        # This modularity is for the assignment before the moves, the only one that has been fully evaluated.
        next_states, metrics = materialize_and_measure(
            next_states, F.sum("modularity").alias("modularity")
        )
        gain = (
            1.0
            if best_modularity is None
            else round(metrics["modularity"] - best_modularity, 12)
        )
        if gain > 0:
            best_states = states
            best_modularity = metrics["modularity"]
        if gain < min_gain and iteration > 1:
            return best_states.select("node", "community"), node_count, best_modularity
        states = next_states.drop("modularity")
        iteration = iteration + 1


def _find_best_moves(
    adjacency: Adjacency,
    states: DataFrame,
    node_count: int,
    total_strength: int,
    priority: Column,
) -> DataFrame:
    volumes = states.groupBy("community").agg(F.sum("strength").alias("volume"))
    enriched_states = skew_join(
        states, volumes, ["community"], max_key_rows=node_count, broadcast=False
    ).withColumn("lot", priority)
    messages = adjacency.send(
        enriched_states.select("node", "community", "volume", "lot")
    )
    candidates = (
        messages.selectExpr(
            "target AS node",
            "community AS offer",
            "volume AS offer_volume",
            "lot AS offer_lot",
            "CASE WHEN source != target THEN weight ELSE 0 END AS pull",
            "CASE WHEN source = target THEN weight ELSE 0 END AS loop",
        )
        .groupBy("node", "offer", "offer_volume", "offer_lot")
        .agg(F.sum("pull").alias("pull"), F.sum("loop").alias("loop"))
    )
    candidates_with_state = adjacency.attach(candidates, enriched_states)

    strength_fraction = col("strength") / total_strength
    is_current_community = col("offer") == col("community")
    # All nodes move simultaneously. Allowing moves only to a community with a lower random priority
    # (`lot`, rehashed each iteration) prevents two neighbours from swapping communities indefinitely.
    move_gain = when(
        col("offer_lot") < col("lot"),
        col("pull") - strength_fraction * col("offer_volume"),
    )
    node_stats = candidates_with_state.groupBy(
        "node", "strength", "community", "volume"
    ).agg(
        F.max(
            when(move_gain.isNotNull(), struct(move_gain.alias("appeal"), "offer"))
        ).alias("best"),
        F.sum(when(is_current_community, col("pull")).otherwise(0)).alias("home_pull"),
        F.sum("loop").alias("loop"),
    )
    stay_gain = col("home_pull") - strength_fraction * (col("volume") - col("strength"))
    new_community = when(col("best.appeal") > stay_gain, col("best.offer")).otherwise(
        col("community")
    )
    return node_stats.select(
        "node",
        "strength",
        new_community.alias("community"),
        (
            (col("home_pull") + col("loop") - strength_fraction * col("volume"))
            / total_strength
        ).alias("modularity"),
    )


def _contract_graph(adjacency: Adjacency, members: DataFrame) -> DataFrame:
    """Contract each community to a single node, turning its internal edges into a self-loop."""
    grouped_messages = adjacency.send(members).groupBy(
        col("target").alias("node"), col("community").alias("sender")
    )
    edges = adjacency.attach(
        grouped_messages.agg(F.sum("weight").alias("weight")), members
    )
    endpoints = (col("sender").alias("source"), col("community").alias("target"))
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))
