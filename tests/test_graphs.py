"""Check the graph jobs against local NumPy reference implementations."""

from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from airledger.operators.communities import detect_communities
from airledger.operators.components import connected_components, strong_components
from airledger.operators.pagerank import pagerank
from airledger.reports.network import structure
from airledger.reports.network.journeys import earliest_arrival
from tests.comparing import run_sql, parallel_map, get_test_data_dir, to_sorted_tuples
from tests.making import NOON, flight, make_dataframe, table


def to_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    return nodes, weights


def exact_pagerank(edges):
    nodes, weights = to_adjacency_matrix(edges)
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return [
        (node, pytest.approx(score, rel=5e-9)) for node, score in zip(nodes, scores)
    ]


def exact_components(edges, directed):
    nodes, weights = to_adjacency_matrix(edges)
    reachable = (weights if directed else weights + weights.T) + np.eye(len(nodes)) > 0
    for _ in range(len(nodes).bit_length()):
        reachable = reachable @ reachable
    return {frozenset(np.array(nodes)[row].tolist()) for row in reachable & reachable.T}


def modularity_matrix(edges):
    nodes, weights = to_adjacency_matrix(edges)
    normalized = (weights + weights.T) / (2 * weights.sum())
    return nodes, normalized - np.outer(normalized.sum(axis=1), normalized.sum(axis=1))


def greedy_modularity(edges):
    _, gains = modularity_matrix(edges)
    while (merge_gains := np.triu(gains, 1)).max() > 0:
        i, j = np.unravel_index(merge_gains.argmax(), merge_gains.shape)
        gains[i] += gains[j]
        gains[:, i] += gains[:, j]
        gains[j] = gains[:, j] = 0
    return gains.trace()


def assert_near_greedy_modularity(rows, edges):
    nodes, gains = modularity_matrix(edges)
    assert [row[0] for row in rows] == nodes
    labels = np.array([row[1] for row in rows])
    modularity = gains[labels[:, None] == labels].sum()
    assert [row[-1] for row in rows] == pytest.approx(
        [modularity] * len(rows), abs=1e-12
    )
    assert modularity >= 0.85 * greedy_modularity(edges) - 1e-12


def generate_random_edges(seed, num_nodes, num_edges):
    rng = Random(seed)
    return [
        (*rng.sample(range(num_nodes), 2), rng.randint(1, 9)) for _ in range(num_edges)
    ]


def chain(nodes):
    return [(source, target, 1) for source, target in pairwise(nodes)]


def test_pagerank_converges_with_dangling_nodes_cycles_and_disconnected_components(
    spark,
):
    mixed = (
        generate_random_edges(0, 20, 40)
        + chain([0, 30, 31, 32, 30])
        + chain([40, 41, 40])
    )
    extrapolation_stall_graph = [(source, 0, 1) for source in range(100, 400)] + chain(
        range(10)
    )
    graphs = [chain([0, 1]), chain([0, 1, 0]), mixed, extrapolation_stall_graph]
    results = parallel_map(
        lambda edges: to_sorted_tuples(
            pagerank(make_dataframe(spark, "source target weight", edges))
        ),
        graphs,
    )
    assert results == [exact_pagerank(edges) for edges in graphs]


def test_components_handle_long_paths(spark):
    shuffled = Random(1).sample(range(100, 400), 300)
    edges = (
        generate_random_edges(1, 60, 75)
        + chain(shuffled[:150])
        + chain([*shuffled[150:], shuffled[150]])
    )
    edges_df = make_dataframe(spark, "source target weight", edges)
    nodes_df = make_dataframe(
        spark, "node", list(zip([*to_adjacency_matrix(edges)[0], 999]))
    )

    def collect_components(algorithm):
        rows = to_sorted_tuples(algorithm(nodes_df, edges_df))
        return {
            frozenset(node for node, label in rows if label == component)
            for _, component in rows
        }

    actual = parallel_map(collect_components, [connected_components, strong_components])
    assert actual == [
        exact_components(edges, directed) | {frozenset([999])}
        for directed in (False, True)
    ]


def test_modularity_is_near_greedy_baseline_without_community_structure(spark):
    star = [(0, leaf, 1) for leaf in range(1, 20)]
    clique = [(*pair, 1) for pair in combinations(range(6), 2)]
    graphs = [
        chain([0, 1]),
        star,
        clique,
        chain([*range(24), 0]),
        generate_random_edges(2, 30, 200),
        generate_random_edges(3, 60, 80),
    ]
    results = parallel_map(
        lambda edges: to_sorted_tuples(
            detect_communities(make_dataframe(spark, "source target weight", edges))
        ),
        graphs,
    )
    for rows, edges in zip(results, graphs):
        assert_near_greedy_modularity(rows, edges)


def test_modularity_is_near_greedy_baseline_with_skewed_weights_and_varied_sizes(spark):
    core = [
        (1, 0, 280),
        (2, 1, 250),
        (3, 0, 110),
        (3, 1, 250),
        (3, 2, 300),
        (4, 2, 130),
        (4, 3, 80),
    ]
    leaves = [
        (leaf, hub, 1)
        for leaf, hub in enumerate([2, 1, 0, 3, 2, 3, 2, 3, 4, 2, 4, 1], start=5)
    ]
    graphs = [
        core + leaves,
        *(generate_random_edges(n, n, 3 * n) for n in (3, 5, 8, 16, 17, 45, 60)),
    ]
    results = parallel_map(
        lambda edges: to_sorted_tuples(
            detect_communities(make_dataframe(spark, "source target weight", edges))
        ),
        graphs,
    )
    for rows, edges in zip(results, graphs):
        assert_near_greedy_modularity(rows, edges)


@pytest.mark.parametrize("supplied", [True, False])
def test_airport_pagerank_and_communities_agree_with_reference(
    spark, awkward_tables, supplied
):
    folder = get_test_data_dir("sf0.01") if supplied else awkward_tables
    edges_sql = """
        SELECT upper(origin), upper(destination), count(*) FROM flights
        WHERE origin <> '' AND destination <> '' AND upper(origin) <> upper(destination) GROUP BY ALL
    """
    edges = to_sorted_tuples(run_sql(edges_sql, folder))
    jobs = [structure.run_airport_pagerank, structure.run_airport_communities]
    pagerank_rows, community_rows = parallel_map(
        lambda job: to_sorted_tuples(job(spark, folder)), jobs
    )
    assert [(airport, score) for airport, _, score in pagerank_rows] == exact_pagerank(
        edges
    )
    assert [arrivals for _, arrivals, _ in pagerank_rows] == to_adjacency_matrix(edges)[
        1
    ].sum(axis=0).tolist()
    assert_near_greedy_modularity(community_rows, edges)
    for _, community, size, _ in community_rows:
        members = [row[0] for row in community_rows if row[1] == community]
        assert (community, size) == (min(members), len(members))


def test_network_reports_are_empty_for_empty_input(spark, empty_tables):
    assert structure.run_airport_pagerank(spark, empty_tables).isEmpty()
    assert structure.run_airport_communities(spark, empty_tables).isEmpty()


def test_earliest_arrival_and_fewest_legs_can_come_from_different_paths(spark):
    def make_leg(origin, destination, offset_minutes):
        start = NOON + timedelta(minutes=offset_minutes)
        return flight(
            origin=origin,
            destination=destination,
            firstseen=start,
            lastseen=start + timedelta(minutes=15),
        )

    legs = [
        make_leg("A", "B", 0),
        make_leg("B", "C", 60),
        make_leg("A", "C", 600),
        make_leg("B", "D", 59),
        make_leg("C", "A", 900),
    ]
    assert to_sorted_tuples(
        earliest_arrival(table(spark, "flights", legs), source="a")
    ) == [
        ("B", "A", NOON + timedelta(minutes=15), 1),
        ("C", "A", NOON + timedelta(minutes=75), 1),
    ]
