"""Tests for the graph algorithms, checked against in-memory reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.builders import make_events_df, make_df
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    read_records,
    collect_rows,
)
from tests.event_log import logged_events
from tidings.analytics import network, places
from tidings.graph.adjacency import Adjacency
from tidings.graph.communities import find_communities
from tidings.operators import skew
from tidings.plans import network as plans
from tidings.plans import reports


def count_links(events):
    pairs = ((row.get("actor1name"), row.get("actor2name")) for row in events)
    return Counter(
        (source, target)
        for source, target in pairs
        if source and target and source != target
    )


def build_neighbour_map(links):
    neighbours = defaultdict(set)
    for source, target in links:
        neighbours[source].add(target)
        neighbours[target].add(source)
    return neighbours


def shortest_distances(start, neighbours):
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def plain_influence(links):
    nodes = list(build_neighbour_map(links))
    out_weight = Counter()
    for (source, _), weight in links.items():
        out_weight[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weight[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in links.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weight[source]
        scores = next_scores
    return scores.items()


def plain_components(links):
    neighbours = build_neighbour_map(links)
    components = {}
    for node in sorted(neighbours):
        if node not in components:
            members = shortest_distances(node, neighbours)
            components |= {member: (member, node, len(members)) for member in members}
    return components.values()


def plain_hops(links):
    neighbours = build_neighbour_map(links)
    hops = shortest_distances(
        min(neighbours, key=lambda node: (-len(neighbours[node]), node)), neighbours
    )
    return [
        (
            node,
            hops.get(node),
            (
                min(neighbour for neighbour in adjacent if hops[neighbour] < hops[node])
                if hops.get(node)
                else None
            ),
        )
        for node, adjacent in neighbours.items()
    ]


def plain_cores(links):
    neighbours, cores, k = build_neighbour_map(links), {}, 0
    remaining = set(neighbours)
    while remaining:
        low_degree_nodes = {
            node for node in remaining if len(neighbours[node] & remaining) <= k
        }
        cores |= dict.fromkeys(low_degree_nodes, k)
        remaining -= low_degree_nodes
        k += not low_degree_nodes
    return [(node, len(neighbours[node]), core) for node, core in cores.items()]


def modularity(links, community_by_node):
    total_weight = sum(links.values())
    internal_weight = 0
    volumes = Counter()
    for (source, target), weight in links.items():
        internal_weight += weight * (
            community_by_node[source] == community_by_node[target]
        )
        volumes[community_by_node[source]] += weight
        volumes[community_by_node[target]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def pairs_to_events(pairs):
    return [
        {"actor1name": source, "actor2name": target, "quadclass": 1}
        for source, target in pairs
    ]


def make_skewed_graph_events():
    """Build events for a hub with a third of all edges, a clique, a shuffled chain, a disconnected pair and invalid edges."""
    chain = [f"chain {i}" for i in random.Random(1).sample(range(100), 12)]
    pairs = [("hub", f"fan {i}") for i in range(20)] + [
        ("fan 1", "fan 2"),
        ("fan 2", "hub"),
    ] * 2
    pairs += [
        *combinations("abcdef", 2),
        ("a", "hub"),
        *pairwise(["fan 3", *chain]),
        ("\U0001f3f3", "￮"),
    ]
    return pairs_to_events([*pairs, ("alone", "alone"), ("", "x"), (None, "y")])


ALGORITHMS = {
    "influence": (plans.actor_influence, network.influence, plain_influence),
    "components": (plans.actor_components, network.components, plain_components),
    "hops": (plans.actor_hops, network.hops, plain_hops),
    "cores": (plans.actor_core_numbers, network.cores, plain_cores),
}


@pytest.mark.parametrize("name", ALGORITHMS)
def test_algorithm_matches_reference_on_sample_data(spark, data_dir, name):
    plan, _, reference = ALGORITHMS[name]
    assert_rows_equal(
        plan(spark, data_dir),
        reference(count_links(read_records(data_dir, "world_events"))),
    )


@pytest.mark.parametrize("name", ALGORITHMS)
def test_algorithm_matches_reference_with_salted_hub(spark, monkeypatch, name):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", 4)
    _, algorithm, reference = ALGORITHMS[name]
    events = make_skewed_graph_events()
    assert_rows_equal(
        algorithm(make_events_df(spark, events)), reference(count_links(events))
    )


def test_detects_planted_communities_with_and_without_salting(spark, monkeypatch):
    groups = [[f"{group}{member}" for member in range(6)] for group in "abcd"]
    pairs = [pair for group in groups for pair in combinations(group, 2)] * 2
    pairs += pairwise(group[0] for group in groups)
    conflict_events = [{"actor1name": "a1", "actor2name": "b1", "quadclass": 4}] * 50
    events_df = make_events_df(spark, pairs_to_events(pairs) + conflict_events)

    actual = collect_rows(network.detect_blocs(events_df))
    assert {(actor[0], bloc, size) for actor, bloc, size, _, _ in actual} == {
        (name, f"{name}0", 6) for name in "abcd"
    }
    assert ("b0", "b0", 6, 12, 10 / 12) in actual
    monkeypatch.setattr(skew, "ROWS_PER_KEY", 4)
    assert_rows_equal(network.detect_blocs(events_df), actual)


def test_sample_data_communities_have_high_modularity(spark, data_dir):
    links = count_links(
        row
        for row in read_records(data_dir, "world_events")
        if row["quadclass"] in (1, 2)
    )
    actual = collect_rows(plans.actor_communities(spark, data_dir))
    blocs = {actor: bloc for actor, bloc, *_ in actual}
    assert (
        len(actual) == len(blocs) and blocs.keys() == build_neighbour_map(links).keys()
    )
    assert modularity(links, blocs) > 0.5
    assert Counter(blocs.values()) == {bloc: size for _, bloc, size, *_ in actual}


def test_community_detection_does_not_broadcast(spark, tmp_path):
    groups = [[f"{group}{member}" for member in range(4)] for group in "ab"]
    pairs = [pair for group in groups for pair in combinations(group, 2)] + [
        ("a0", "b0")
    ]
    with logged_events(spark, tmp_path / "log") as spark_events:
        actual = collect_rows(
            network.detect_blocs(make_events_df(spark, pairs_to_events(pairs)))
        )
    assert {(actor[0], bloc) for actor, bloc, *_ in actual} == {
        ("a", "a0"),
        ("b", "b0"),
    }
    executed_plans = [
        event["physicalPlanDescription"]
        for event in spark_events
        if "physicalPlanDescription" in event
    ]
    assert executed_plans and not any(
        "BroadcastExchange" in plan for plan in executed_plans
    )


@pytest.mark.parametrize("rows_per_key", [1000, 4])
def test_node_states_join_edges_with_sort_merge_join(spark, monkeypatch, rows_per_key):
    monkeypatch.setattr(skew, "ROWS_PER_KEY", rows_per_key)
    with Adjacency(
        spark.range(1, 20).selectExpr("0L AS source", "id AS target")
    ) as adjacency:
        messages_df = adjacency.send(
            spark.range(20).selectExpr("id AS node", "id + 7 AS state")
        )
        assert_rows_equal(messages_df, [(0, target, 7) for target in range(1, 20)])
        # Only the list of hubs may be broadcast, and it uses a left join.
        assert "SortMergeJoin" in get_physical_plan(messages_df) and not re.search(
            "BroadcastHashJoin .*Inner", get_physical_plan(messages_df)
        )


def test_reported_modularity_matches_community_assignments(spark):
    links = count_links(make_skewed_graph_events())
    rows = [(*pair, weight) for pair, weight in links.items()]
    edges_df = make_df(spark, rows, "source string, target string, weight long")
    communities = find_communities(edges_df)
    assert communities.modularity == pytest.approx(
        modularity(links, dict(collect_rows(communities.members)))
    )


def reference_hotspots(events):
    points = [
        (row.get("actiongeo_lat"), row.get("actiongeo_long"))
        for row in events
        if row.get("quadclass") == 4
    ]
    cell_counts = Counter(
        (min(int(2 * lat // 1), 179), (int(2 * lon // 1) + 360) % 720 - 360)
        for lat, lon in points
        if lat is not None
        and lon is not None
        and -90 <= lat <= 90
        and -180 <= lon <= 180
    )
    dense_cells = {
        cell: count
        for cell, count in cell_counts.items()
        if count * len(cell_counts) >= cell_counts.total()
    }
    offsets = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    neighbours = {
        (y, x): dense_cells.keys()
        & {(y + dy, (x + dx + 360) % 720 - 360) for dy, dx in offsets}
        for y, x in dense_cells
    }
    hotspots = {cell: shortest_distances(cell, neighbours) for cell in dense_cells}
    return [
        (
            *cell,
            dense_cells[cell],
            *min(hotspot),
            len(hotspot),
            sum(map(dense_cells.get, hotspot)),
        )
        for cell, hotspot in hotspots.items()
    ]


def test_hotspots_match_reference(spark, any_dir):
    assert_rows_equal(
        reports.conflict_hotspots(spark, any_dir),
        reference_hotspots(read_records(any_dir, "world_events")),
    )


def test_hotspot_spans_antimeridian(spark):
    zigzag_points = [
        (10 + step % 2 * 0.5, (175 + step * 0.5 + 180) % 360 - 180)
        for step in range(30)
    ]
    points = zigzag_points * 2 + [
        (50.0, 50.0),
        (10.0, 174.5),
        (-30.0, 0.0),
        (-30.0, 0.0),
    ]
    events = [
        {"quadclass": 4, "actiongeo_lat": lat, "actiongeo_long": lon}
        for lat, lon in points
    ]
    expected = reference_hotspots(events)
    assert {row[5] for row in expected} == {1, 30}
    assert_rows_equal(places.conflict_hotspots(make_events_df(spark, events)), expected)
