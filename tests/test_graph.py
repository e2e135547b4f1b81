"""Tests for the graph algorithms against hand-computed values and brute-force reference implementations."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pytest import approx

from hazeline.functions.timestamps import HOUR
from hazeline.graph import incidents
from hazeline.graph.components import connected_components
from hazeline.graph.network import Network
from hazeline.graph.paths import find_nearest_sources
from hazeline.plans import network as queries
from hazeline.plans.anomalies import EPISODES_SQL
from hazeline.plans.shared_sql import SCORED_CTE, VALID_EDGES_CTE
from hazeline.session import create_small_dataframe
from hazeline.sources import schemas
from tests.support import (
    make_timestamp,
    collect_by_station,
    run_sql,
    require_sample_dir,
    collect_sorted_tuples,
)

STAR_EDGES = ["01", "10", "21", "12", "31", "13", "19"]


def create_network(spark, stations, edges) -> Network:
    edge_rows = [(source, target, 1.0, None) for source, target in edges]
    stations_df = create_small_dataframe(
        spark, [(station,) for station in stations], "station_id string"
    )
    return Network(
        stations_df, create_small_dataframe(spark, edge_rows, schemas.EDGES_SCHEMA)
    )


def select(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(
            f"WITH {SCORED_CTE}, {VALID_EDGES_CTE} {sql}", data_dir
        ).to_pylist()
    ]


def reference_pagerank(stations: list[str], edges: list[tuple]) -> dict[str, float]:
    adjacency = np.zeros((len(stations), len(stations)))
    for source, target, *_ in edges:
        adjacency[stations.index(target), stations.index(source)] += 1
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    ranks = np.linalg.solve(
        np.eye(len(stations)) - 0.85 * transition_matrix, np.full(len(stations), 0.15)
    )
    return dict(zip(stations, ranks / ranks.mean()))


@pytest.fixture(scope="module")
def edges(odd_dir) -> list[tuple]:
    return select("SELECT * FROM valid_edges", odd_dir)


@pytest.fixture(scope="module")
def neighbours(odd_dir, edges) -> dict[str, set[str]]:
    return {
        station: {
            endpoint for edge in edges if station in edge[:2] for endpoint in edge[:2]
        }
        - {station}
        for (station,) in select("SELECT station_id FROM stations", odd_dir)
    }


def test_graph_metrics(splitting, odd_dir, edges, neighbours):
    ranks = reference_pagerank(list(neighbours), edges)
    endpoints = [endpoint for edge in edges for endpoint in edge[:2]]
    expected = [
        (station, endpoints.count(station), approx(ranks[station], rel=1e-3))
        for station in sorted(set(endpoints))
    ]
    assert collect_sorted_tuples(queries.graph_metrics(splitting, odd_dir)) == expected


def test_central_hotspots(spark, odd_dir, edges, neighbours):
    ranks = reference_pagerank(list(neighbours), edges)
    mean_pm25 = dict(
        select("SELECT station_id, avg(pm25) FROM clean GROUP BY 1", odd_dir)
    )
    actual = collect_sorted_tuples(queries.central_hotspots(spark, odd_dir))
    assert [row[0] for row in actual] == sorted(
        {endpoint for edge in edges for endpoint in edge[:2]} & set(mean_pm25)
    )
    for station, *metrics in actual:
        neighbour_pm25 = [
            mean_pm25[neighbour]
            for neighbour in neighbours[station]
            if neighbour in mean_pm25
        ]
        expected_metrics = [
            ranks[station],
            mean_pm25[station],
            ranks[station] * mean_pm25[station],
        ]
        assert metrics[:3] == approx(expected_metrics, rel=1e-3)
        assert metrics[3:] == [
            len(neighbour_pm25),
            approx(fmean(neighbour_pm25)) if neighbour_pm25 else None,
        ]


def test_long_paths_form_one_component_each(spark):
    stations = [f"S{index:04d}" for index in range(1200)]
    Random(5).shuffle(stations)
    components = [stations[:1000], stations[1000:1199], stations[1199:]]
    network = create_network(
        spark,
        stations,
        [edge for component in components for edge in pairwise(component)],
    )
    expected = sorted(
        (station, min(component), len(component))
        for component in components
        for station in component
    )
    assert collect_sorted_tuples(connected_components(network)) == expected


def test_nearest_source_search_traverses_long_path_and_breaks_ties_by_id(spark):
    path = [f"S{index:02d}" for index in range(20)]
    network = create_network(
        spark, [*path, "X", "Y"], [*pairwise(path), ("Y", "S00"), ("X", "S00")]
    )
    actual_df = find_nearest_sources(
        network, create_small_dataframe(spark, [("Y",), ("X",)], "station_id string")
    )
    expected_path_rows = [
        (station, index + 1, "X") for index, station in enumerate(path)
    ]
    assert collect_sorted_tuples(actual_df) == [
        *expected_path_rows,
        ("X", 0, "X"),
        ("Y", 0, "Y"),
    ]


@pytest.mark.parametrize("as_on_large_data", [False, True])
def test_shorter_path_with_more_hops_updates_downstream_distances(
    new_session, as_on_large_data
):
    session = new_session(as_on_large_data)
    weights = {
        "ad": 9.0,
        "ab": 1.0,
        "bc": 1.0,
        "cd": 1.0,
        "de": 0.0,
        "ed": 0.0,
        "ee": 0.0,
    }
    edges = create_small_dataframe(
        session,
        [(*endpoints, weight, None) for endpoints, weight in weights.items()],
        schemas.EDGES_SCHEMA,
    )
    stations_df = create_small_dataframe(
        session, list(zip("abcdef")), "station_id string"
    )
    actual_df = find_nearest_sources(
        Network(stations_df, edges), stations_df.filter("station_id = 'a'")
    )
    assert collect_by_station(actual_df, "distance_m") == {
        "a": 0,
        "b": 1,
        "c": 2,
        "d": 3,
        "e": 3,
        "f": None,
    }


def test_distance_to_hotspot(splitting, odd_dir, edges, neighbours):
    hotspots_sql = "SELECT station_id FROM scored WHERE is_anomaly = 1 AND ts > (SELECT max(ts) FROM clean) - INTERVAL 1 DAY"
    nearest = {
        station: (0.0, station)
        for (station,) in select(hotspots_sql, odd_dir)
        if station in neighbours
    }
    for _ in neighbours:
        for source, target, weight in edges:
            if source in nearest and weight >= 0:
                candidate = (nearest[source][0] + weight, nearest[source][1])
                nearest[target] = min(candidate, nearest.get(target, candidate))
    assert 3 < len(nearest) < len(neighbours)
    expected = [
        (station, *nearest.get(station, (None, None))) for station in sorted(neighbours)
    ]
    assert (
        collect_sorted_tuples(queries.distance_to_hotspot(splitting, odd_dir))
        == expected
    )


def test_silent_station_estimates(splitting, odd_dir, neighbours):
    latest_readings = select(
        "SELECT station_id, pm25 FROM clean WHERE ts = (SELECT max(ts) FROM clean)",
        odd_dir,
    )
    frontier, hops, estimates = (
        {station: pm25 for station, pm25 in latest_readings if station in neighbours},
        0,
        {},
    )
    while frontier:
        estimates |= {
            station: (hops, approx(pm25)) for station, pm25 in frontier.items()
        }
        next_stations = {
            neighbour for station in frontier for neighbour in neighbours[station]
        } - set(estimates)
        frontier = {
            station: fmean(
                frontier[neighbour] for neighbour in neighbours[station] & set(frontier)
            )
            for station in next_stations
        }
        hops += 1
    assert hops > 2
    expected = [
        (station, *estimates.get(station, (None, None)))
        for station in sorted(neighbours)
    ]
    assert (
        collect_sorted_tuples(queries.silent_station_estimates(splitting, odd_dir))
        == expected
    )


def test_incidents_match_pairwise_episode_comparison(splitting):
    data_dir = require_sample_dir("sf0.001")
    undirected_edges = {
        frozenset(endpoints)
        for endpoints in select(
            "SELECT src, dst FROM valid_edges WHERE src <> dst", data_dir
        )
    }
    episodes = [
        tuple(row.values()) for row in run_sql(EPISODES_SQL, data_dir).to_pylist()
    ]
    incident_by_episode = {episode: frozenset([episode]) for episode in episodes}
    for left, right in combinations(episodes, 2):
        if (
            frozenset([left[0], right[0]]) in undirected_edges
            and left[1] <= right[2] + HOUR
            and right[1] <= left[2] + HOUR
        ):
            merged = incident_by_episode[left] | incident_by_episode[right]
            incident_by_episode |= dict.fromkeys(merged, merged)
    expected = []
    for incident in set(incident_by_episode.values()):
        stations, starts, ends, reading_counts, peaks, _ = zip(*incident)
        start, origin = min(zip(starts, stations))
        expected.append(
            (
                origin,
                start,
                max(ends),
                len(set(stations)),
                len(incident),
                sum(reading_counts),
                max(peaks),
            )
        )
    assert len(expected) < len(episodes)
    assert collect_sorted_tuples(
        queries.network_incidents(splitting, data_dir)
    ) == sorted(expected)


def reference_connected_components(vertices, edge_pairs) -> set[frozenset]:
    component_by_vertex = {vertex: frozenset([vertex]) for vertex in vertices}
    for source, target in edge_pairs:
        if target not in component_by_vertex[source]:
            merged = component_by_vertex[source] | component_by_vertex[target]
            component_by_vertex |= dict.fromkeys(merged, merged)
    return set(component_by_vertex.values())


@pytest.mark.parametrize("minutes", [90, 20_000], ids=["crowded", "scattered"])
def test_episode_graph_around_hub_is_sparse_and_preserves_components(spark, minutes):
    rng, intervals = Random(3), {}
    for index in range(400):
        start = rng.randrange(0, minutes, 5)
        intervals[str(index)] = (
            rng.choice("0111234"),
            make_timestamp(0, start),
            make_timestamp(0, start + rng.choice([0, 5, 20, 200])),
        )
    schema = "episode string, station_id string, episode_start timestamp, episode_end timestamp"
    episodes_df = create_small_dataframe(
        spark,
        [(episode_id, *interval) for episode_id, interval in intervals.items()],
        schema,
    )
    adjacent_pairs = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(intervals.items(), 2)
        if {left[0] + right[0], right[0] + left[0]} & set(STAR_EDGES)
        and left[1] <= right[2] + HOUR
        and right[1] <= left[2] + HOUR
    ]
    edges = incidents._link_adjacent_episodes(
        create_network(spark, "01234", STAR_EDGES), episodes_df, HOUR
    )
    actual_pairs = collect_sorted_tuples(edges, "src_station_id", "dst_station_id")
    assert reference_connected_components(
        intervals, actual_pairs
    ) == reference_connected_components(intervals, adjacent_pairs)
    assert len(actual_pairs) < 10 * len(intervals)
