"""Graph analytics plans for the actor network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.analytics import network
from tidings.plans.common import world_events


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank over 20 iterations, with edges weighted by event count."""
    return network.influence(world_events(spark, data_dir))


def actor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the actor graph."""
    return network.components(world_events(spark, data_dir))


def actor_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's distance in hops from the most connected actor."""
    return network.hops(world_events(spark, data_dir))


def actor_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's k-core number."""
    return network.cores(world_events(spark, data_dir))


def actor_communities(
    spark: SparkSession, data_dir: str, min_gain: float = 0.01
) -> DataFrame:
    """Detect communities of actors that cooperate much more with each other than with outsiders."""
    return network.detect_blocs(world_events(spark, data_dir), min_gain=min_gain)
