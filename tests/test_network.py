"""Test graph metrics against reference implementations, and disruptions against known results."""

import random
from collections import defaultdict
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest

from aerolake.operators import betweenness as betweenness_module
from aerolake.operators.betweenness import betweenness
from aerolake.operators.pagerank import pagerank
from aerolake.plans.network.disruption import delay_cascade_chains, hub_closure_exposure
from aerolake.plans.network.disruption_sql import build_closure_exposure_sql
from aerolake.plans.network.graph import (
    AIRPORT_METRICS,
    airport_graph_metrics,
    betweenness_by_frequency,
)
from aerolake.plans.network.graph_sql import ROUTE_EDGES_SQL
from tests.builders import airport, flight
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    query_duckdb,
)


def random_graph(seed):
    """Return weighted edges with many ties, a self-loop, a sink, a source and an isolated node."""
    rng = random.Random(seed)
    pairs = ((rng.choice("abcdef"), rng.choice("abcdef")) for _ in range(20))
    edges = {pair: rng.choice([1, 2, 3, 6]) for pair in pairs}
    return edges | {
        ("a", "a"): 4,
        ("b", "end"): 1,
        ("", "c"): 2,
        ("island", "island"): 1,
    }


def get_nodes(edges):
    return sorted({node for edge in edges for node in edge})


def brute_force_betweenness(lengths):
    paths = defaultdict(list)

    def enumerate_paths(path, length):
        paths[path[0], path[-1]].append((length, path))
        for (src, dst), edge_length in lengths.items():
            if src == path[-1] and dst not in path:
                enumerate_paths([*path, dst], length + edge_length)

    nodes = get_nodes(lengths)
    for node in nodes:
        enumerate_paths([node], 0)
    centrality = dict.fromkeys(nodes, 0.0)
    for candidates in paths.values():
        shortest = [path for length, path in candidates if length == min(candidates)[0]]
        for node in (node for path in shortest for node in path[1:-1]):
            centrality[node] += 1 / len(shortest) / (len(nodes) - 1) / (len(nodes) - 2)
    return centrality


def floyd_warshall_betweenness(lengths):
    """Compute betweenness by Floyd-Warshall path counting, for graphs too large to brute-force."""
    nodes = get_nodes(lengths)
    distance = np.array(
        [[lengths.get((src, dst), np.inf) for dst in nodes] for src in nodes]
    )
    np.fill_diagonal(distance, 0)
    path_counts = (np.isfinite(distance) & (distance > 0)).astype(float)

    def get_paths_via(node):
        distance_via = distance[:, node, None] + distance[node]
        is_tied = np.isclose(distance_via, distance, rtol=1e-12, atol=0)
        return distance_via, is_tied, np.outer(path_counts[:, node], path_counts[node])

    for node in range(len(nodes)):
        distance_via, is_tied, count = get_paths_via(node)
        is_shorter = (distance_via < distance) & ~is_tied
        path_counts = np.where(is_shorter, count, path_counts + is_tied * count)
        distance = np.where(is_shorter, distance_via, distance)
    num_pairs = (len(nodes) - 1) * (len(nodes) - 2)
    return {
        name: (is_tied * count / np.maximum(path_counts, 1)).sum() / num_pairs
        for name, (_, is_tied, count) in zip(
            nodes, map(get_paths_via, range(len(nodes)))
        )
    }


def solve_exact_pagerank(weights, damping=0.85):
    nodes = get_nodes(weights)
    transition = np.array(
        [[weights.get((src, dst), 0.0) for dst in nodes] for src in nodes]
    )
    transition[transition.sum(axis=1) == 0] = 1
    transition /= transition.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transition.T, teleport),
        )
    )


def make_edges_df(spark, edges, value_column):
    rows = [(*edge, value) for edge, value in edges.items()]
    return spark.createDataFrame(rows, f"src string, dst string, {value_column} long")


def make_route_flights(weights):
    return [
        flight(origin_airport=src, destination_airport=dst)
        for (src, dst), count in weights.items()
        for _ in range(count)
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_airport_metrics_match_reference_and_are_persisted(
    spark, tables, warehouse, seed
):
    weights = random_graph(seed)
    invalid_flights = [flight(origin_airport=None), flight(air_time_mins=-1)]
    data_dir = tables(flights_raw=make_route_flights(weights) + invalid_flights)
    centrality = brute_force_betweenness(weights)
    ranks = solve_exact_pagerank(weights)
    expected = []
    for node in get_nodes(weights):
        inbound = sum(count for (_, dst), count in weights.items() if dst == node)
        outbound = sum(count for (src, _), count in weights.items() if src == node)
        metrics = round(centrality[node], 6), round(ranks[node], 6)
        expected.append((node, *metrics, inbound, outbound, inbound + outbound))
    assert_same_rows(
        airport_graph_metrics(spark, data_dir, warehouse_dir=warehouse.root), expected
    )
    assert_same_rows(warehouse.read(AIRPORT_METRICS), expected)


def test_graph_metrics_match_reference_on_sample_data(spark, sample_dir):
    weights = {edge[:2]: edge[2] for edge in query_duckdb(ROUTE_EDGES_SQL, sample_dir)}
    centrality = floyd_warshall_betweenness(weights)
    ranks = solve_exact_pagerank(weights)
    assert_same_rows(
        [row[:3] for row in airport_graph_metrics(spark, sample_dir).collect()],
        [(node, round(centrality[node], 6), round(ranks[node], 6)) for node in ranks],
    )
    by_frequency = floyd_warshall_betweenness(
        {e: 1 / count for e, count in weights.items()}
    )
    assert_same_rows(betweenness_by_frequency(spark, sample_dir), by_frequency.items())


def test_join_based_betweenness_matches_reference_on_sample_data(
    spark, sample_dir, as_if_large
):
    lengths = {
        edge[:2]: 1 / edge[2] for edge in query_duckdb(ROUTE_EDGES_SQL, sample_dir)
    }
    expected = floyd_warshall_betweenness(lengths)
    assert_same_rows(betweenness_by_frequency(spark, sample_dir), expected.items())


def test_pagerank_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        pagerank(make_edges_df(spark, random_graph(4), "weight"), max_steps=1)


def test_hub_closure_pushes_down_month_filter(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    exposure = hub_closure_exposure(spark, odd_dir)
    assert "GreaterThanOrEqual(flight_date,2024-07-01)" in get_executed_plan(exposure)


def test_airport_metrics_handle_empty_and_single_node_graphs(spark, tables, empty_dir):
    assert airport_graph_metrics(spark, empty_dir).collect() == []
    self_loop_dir = tables(flights_raw=make_route_flights({("a", "a"): 2}))
    assert_same_rows(
        airport_graph_metrics(spark, self_loop_dir), [("a", 0.0, 1.0, 2, 2, 4)]
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_inverse_frequency_betweenness_detects_ties_despite_rounding(
    spark, tables, copies
):
    # In floating point, 1/10 + 1/15 is not 1/6.
    weights = random_graph(3) | {("x", "y"): 10, ("y", "z"): 15, ("x", "z"): 6}
    expected = brute_force_betweenness({e: Fraction(1, n) for e, n in weights.items()})
    assert expected["y"] > 0
    result = betweenness_by_frequency(
        spark, tables(flights_raw=make_route_flights(weights) * copies)
    )
    assert_same_rows(result, expected.items())


def test_pagerank_matches_reference_without_broadcasts(spark, as_if_large):
    weights = random_graph(4)
    ranks = pagerank(make_edges_df(spark, weights, "weight"))
    assert dict(ranks.collect()) == pytest.approx(
        solve_exact_pagerank(weights), abs=1e-9
    )


def test_join_based_betweenness_matches_reference_across_batches(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(betweenness_module, "_SOURCES_PER_BATCH", 5)
    lengths = random_graph(5)
    result = betweenness(make_edges_df(spark, lengths, "length"))
    assert_same_rows(result, brute_force_betweenness(lengths).items())


@pytest.mark.parametrize("month", ["07", "02"])
def test_hub_closure_counts_downstream_flights_at_other_airports(spark, tables, month):
    non_hub_route = {"origin_airport": "BBB", "destination_airport": None}
    flights = [
        flight(at=f"2024-{month}-01 13:59:59"),
        flight(at=f"2024-{month}-01 14:00:00", arr_delay_mins=30),
        flight(at=f"2024-{month}-01 17:59:59", tail_number=None, arr_delay_mins=-9),
        flight(at=f"2024-{month}-01 18:00:00", arr_delay_mins=7, **non_hub_route),
        flight(at=f"2024-{month}-01 21:00:00", arr_delay_mins=50),
        flight(at=f"2024-{month}-02 19:00:00", arr_delay_mins=90, **non_hub_route),
        flight(at=f"2024-{month}-01 19:00:00", tail_number="T2", **non_hub_route),
        flight(at=f"2024-{month}-01 19:00:00", tail_number=None, **non_hub_route),
    ]
    data_dir = tables(flights_raw=flights, airports=[airport("AAA"), airport("IDLE")])
    assert_same_rows(
        hub_closure_exposure(spark, data_dir),
        [("AAA", 2, 1, 1, 2, 3, 30, 7, 1.5), ("IDLE", 0, 0, 0, 0, 0, 0, 0, None)],
    )


def test_hub_closure_with_custom_hub_and_duration(spark, odd_dir):
    result = hub_closure_exposure(spark, odd_dir, hub="CCC", hours=2)
    assert_matches_sql(
        result, build_closure_exposure_sql("airport_code = 'CCC'", 2), odd_dir
    )


def test_delay_cascade_ends_at_on_time_leg_or_new_root_cause(spark, tables):
    delays = [(40, 9), (30, 25), (20, 15), (60, 0), (15, 10), (14, 14), (50, 50)]
    legs = [
        flight(
            at=f"2024-07-01 1{i}:00:00",
            arr_delay_mins=mins,
            late_aircraft_delay_mins=inherited,
        )
        for i, (mins, inherited) in enumerate(delays)
    ]
    assert_same_rows(
        delay_cascade_chains(spark, tables(flights_raw=legs + legs)),
        [
            ("T1", date(2024, 7, 1), datetime(2024, 7, 1, 10), "AAA", 40, 3, 40, 90),
            ("T1", date(2024, 7, 1), datetime(2024, 7, 1, 13), "AAA", 60, 2, 10, 75),
        ],
    )
