"""Actor graph analytics. An event links its two actor names if they are non-empty and different."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tidings.functions.values import are_non_empty_and_different, is_cooperation
from tidings.graph.communities import find_communities
from tidings.graph.components import connected_components
from tidings.graph.cores import core_numbers
from tidings.graph.hops import hops_from_hub
from tidings.graph.pagerank import pagerank
from tidings.operators.skew import skew_join
from tidings.storage.scratch import materialize_and_measure

log = logging.getLogger(__name__)


def actor_links(events: DataFrame) -> DataFrame:
    """Return one ``(source, target)`` row per event that links two actors."""
    actor_pair_events = events.filter(
        are_non_empty_and_different("actor1name", "actor2name")
    )
    return actor_pair_events.selectExpr("actor1name AS source", "actor2name AS target")


def weighted_links(events: DataFrame) -> DataFrame:
    """Return one ``(source, target, weight)`` row per directed actor pair, weighted by event count."""
    return (
        actor_links(events).groupBy("source", "target").agg(count("*").alias("weight"))
    )


def influence(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each actor's PageRank in the weighted actor graph."""
    return pagerank(weighted_links(events), iterations, damping).toDF(
        "actor_name", "influence"
    )


def components(events: DataFrame) -> DataFrame:
    """Assign each actor to its connected component, labelled by the component's smallest actor name."""
    return connected_components(actor_links(events)).toDF(
        "actor_name", "component_name", "component_size"
    )


def hops(events: DataFrame) -> DataFrame:
    """Compute each actor's hop count from the highest-degree actor, and its predecessor on that path."""
    return hops_from_hub(actor_links(events)).toDF(
        "actor_name", "hop_count", "via_actor"
    )


def cores(events: DataFrame) -> DataFrame:
    """Compute each actor's degree and k-core number, which is high in dense subgraphs and 1 at the periphery."""
    return core_numbers(actor_links(events)).toDF(
        "actor_name", "partner_count", "core_number"
    )


def detect_blocs(events: DataFrame, seed: int = 0, min_gain: float = 0.01) -> DataFrame:
    """Detect blocs (communities) in the actor cooperation graph by modularity optimization.

    Returns one row per actor with a cooperative event. A bloc is named after its most cooperative member.
    ``inside_share`` is the share of the actor's ``cooperation_count`` that is within the bloc.
    The search stops when a full level improves modularity by less than ``min_gain``.
    """
    links, metrics = materialize_and_measure(
        weighted_links(events.filter(is_cooperation())), label="links"
    )
    link_count = metrics["rows"]
    communities = find_communities(links, seed, min_gain)
    log.info("the blocs have a modularity of %.3f", communities.modularity)

    for endpoint in ("source", "target"):
        bloc_lookup = communities.members.selectExpr(
            f"node AS {endpoint}", f"community AS {endpoint}_bloc"
        )
        links = skew_join(
            links, bloc_lookup, [endpoint], max_key_rows=link_count, broadcast=False
        )
    endpoint_weights = links.selectExpr(
        "stack(2, source, source_bloc, target, target_bloc) AS (actor_name, bloc)",
        "weight",
        "CASE WHEN source_bloc = target_bloc THEN weight ELSE 0 END AS inside",
    )
    members, metrics = materialize_and_measure(
        endpoint_weights.groupBy("actor_name", "bloc").agg(
            F.sum("weight").alias("cooperation_count"),
            (F.sum("inside") / F.sum("weight")).alias("inside_share"),
        )
    )
    bloc_summaries = members.groupBy("bloc").agg(
        F.min(struct(-col("cooperation_count"), "actor_name"))["actor_name"].alias(
            "bloc_name"
        ),
        count("*").alias("bloc_size"),
    )
    return skew_join(
        members, bloc_summaries, ["bloc"], max_key_rows=metrics["rows"], broadcast=False
    ).select(
        "actor_name", "bloc_name", "bloc_size", "cooperation_count", "inside_share"
    )
