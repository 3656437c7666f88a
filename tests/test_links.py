"""Tests for connected components and shortest paths against a reference breadth-first search (BFS)."""

import random
from collections import defaultdict
from unittest.mock import patch

import pytest

from logpulse.operators import graph
from logpulse.operators.components import connected_components
from logpulse.operators.links import abuse_link_distance, ip_device_clusters
from logpulse.plans import abuse
from tests.comparison import sorted_rows, sql_rows
from tests.samples import at, create_df

EDGE_SCHEMA = "node string, neighbour string"


def shortest_distances(edges, sources) -> dict:
    """Map each reachable node to (distance, nearest source), breaking ties by the smallest source."""
    neighbours = defaultdict(set)
    for node, neighbour in edges:
        neighbours[node].add(neighbour)
        neighbours[neighbour].add(node)
    visited = {source: (0, source) for source in sources}
    queue = sorted(sources)
    for node in queue:
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


@pytest.fixture(scope="module")
def edges() -> list[tuple[str, str]]:
    """Build a 3,000-edge chain with a hub at one end, a long ladder graph and some small random components."""
    rng = random.Random(2)
    chain = [f"c{i}" for i in rng.sample(range(3_001), 3_001)]
    edge_list = [
        *zip(chain, chain[1:]),
        ("start", chain[0]),
        *[("start", f"leaf{i}") for i in range(1_500)],
    ]
    edge_list += [
        (f"{side}{rung}", f"{side}{rung + 1}")
        for rung in range(150)
        for side in ("left", "right")
    ]
    edge_list += [(f"left{rung}", f"right{rung}") for rung in range(150)]
    edge_list += [
        (f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(160)
    ]
    rng.shuffle(edge_list)
    return edge_list


def test_component_id_is_minimum_node_id(spark, edges):
    components = dict(
        sorted_rows(connected_components(create_df(spark, EDGE_SCHEMA, edges)))
    )
    members = defaultdict(set)
    for node in {node for edge in edges for node in edge}:
        members[components.get(node, node)].add(node)
    for component, nodes in members.items():
        assert nodes == shortest_distances(
            edges, [component]
        ).keys() and component == min(nodes)


def test_nearest_sources_converges_in_few_iterations_on_hub_and_long_chain(
    spark, edges
):
    sources = ["leaf7", "leaf3", "left0", "right2", "r1", "r2", "r3", "alone"]
    sources_df = create_df(spark, "node string", [(source,) for source in sources])
    with patch.object(graph, "_shortcuts", wraps=graph._shortcuts) as shortcuts_spy:
        actual_df = graph.nearest_sources(
            create_df(spark, EDGE_SCHEMA, edges), sources_df
        )
    assert {
        node: (distance, source) for node, distance, source in sorted_rows(actual_df)
    } == shortest_distances(edges, sources)
    assert shortcuts_spy.call_count <= 25


@pytest.fixture(scope="module")
def requests(spark):
    pairs = [
        ("b", "d1"),
        ("a", "d1"),
        ("a", "d1"),
        ("b", "d2"),
        ("c", "d2"),
        ("c", "d3"),
        ("e", "d3"),
        ("f", "D1"),
    ]
    pairs += [("a", "-"), ("f", "-"), ("", "d1"), ("", "D1"), ("g", "")]
    pairs += [("gateway", device) for device in ["d1", "D1", *map(str, range(49))]]
    pairs += [("office", device) for device in ["-", *map(str, range(50))]]
    return create_df(spark, "ip string, device_id string", pairs)


def test_clusters_exclude_gateways_and_missing_ids(requests):
    assert sorted_rows(ip_device_clusters(requests)) == [
        *[(ip, "a", 4, 3) for ip in "abce"],
        ("f", "f", 1, 1),
        ("office", "office", 1, 50),
    ]


def test_abuse_link_distance_uses_only_latest_verdicts(spark, requests):
    labels = [
        ("f", True),
        ("f", None),
        ("c", True),
        ("a", False),
        ("a", True),
        ("b", False),
        ("gateway", True),
    ]
    verdicts_df = create_df(
        spark, "ip_verdicts", [(i, *verdict, at(0)) for i, verdict in enumerate(labels)]
    )
    distances_df = abuse_link_distance(requests, verdicts_df)
    assert sorted_rows(distances_df) == [
        ("a", 0, "a"),
        ("b", 1, "a"),
        ("c", 0, "c"),
        ("e", 1, "c"),
    ]


def test_distances_and_clusters_match_reference_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pairs_sql = """FROM (SELECT DISTINCT ip, device_id FROM history
                     WHERE ip NOT IN ('-', '') AND device_id NOT IN ('-', ''))
               QUALIFY count(*) OVER (PARTITION BY ip) <= 50"""
    abusive_ips_sql = "SELECT ip FROM ip_verdicts QUALIFY verdict_id = max(verdict_id) OVER (PARTITION BY ip) AND abusive"
    edge_list = [
        (ip, ("device", device))
        for ip, device in sql_rows(data_dir, "history", pairs_sql)
    ]
    all_ips = {ip for ip, _ in edge_list}

    reachable = shortest_distances(
        edge_list,
        all_ips & {ip for (ip,) in sql_rows(data_dir, "history", abusive_ips_sql)},
    )
    expected_distances = [
        (ip, hops // 2, source)
        for ip, (hops, source) in reachable.items()
        if ip in all_ips
    ]
    assert sorted_rows(abuse.abuse_link_distance(spark, data_dir)) == sorted(
        expected_distances
    )

    components = {node: {node} for edge in edge_list for node in edge}
    for ip, device in edge_list:
        merged = components[ip] | components[device]
        components.update(dict.fromkeys(merged, merged))
    cluster_ips = {ip: components[ip] & all_ips for ip in all_ips}
    expected_clusters = [
        (ip, min(ips), len(ips), len(components[ip] - ips))
        for ip, ips in cluster_ips.items()
    ]
    assert sorted_rows(abuse.ip_device_clusters(spark, data_dir)) == sorted(
        expected_clusters
    )
