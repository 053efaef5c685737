"""Tests for the graph reports against NumPy and pure Python reference implementations."""

import random
from collections import defaultdict
from statistics import median_low

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.made_up import make_trip, make_trips_df
from tripstrata.limits import MAX_BROADCAST_ROWS
from tripstrata.reports.network import compute_zone_pagerank, shortest_travel_times
from tripstrata.sources.data_folder import read_valid_trips

RNG = random.Random(5)
GRAPHS = {
    "hub, dead ends and odd ids": [
        (
            RNG.choice([1, 1, 1, 2, 3, 4, 5, -6, None]),
            RNG.choice([1, 2, 3, 4, 7, 2**40, None]),
        )
        for _ in range(300)
    ],
    "slowly mixing cycle": [(1, 2), (2, 1), (3, 1), (4, 4)] * 3,
    "long chain": [(zone, zone + 1) for zone in range(9)] * 3,
    "one trip": [(1, 1)],
}


def make_route_trips(routes):
    rng = random.Random(6)
    minutes = (
        [0.01, -3, 1, 2.505, 8, 15, 40, 90] if len(routes) > 100 else [1, 2.505, 8]
    )
    return [
        make_trip(minutes=rng.choice(minutes), pulocationid=src, dolocationid=dst)
        for src, dst in routes
    ]


def reference_stationary_distribution(routes):
    edges = [route for route in routes if None not in route]
    zones = sorted({zone for route in edges for zone in route})
    num_zones = len(zones)
    counts = np.zeros((num_zones, num_zones))
    for src, dst in edges:
        counts[zones.index(src), zones.index(dst)] += 1
    transition_matrix = [
        0.85 * row / row.sum() + 0.15 / num_zones if row.any() else row + 1 / num_zones
        for row in counts
    ]
    ranks = np.linalg.matrix_power(np.array(transition_matrix), 1000)[0]
    return zip(zones, map(int, counts.sum(axis=0)), map(float, ranks))


@pytest.mark.parametrize("routes", GRAPHS.values(), ids=GRAPHS)
def test_pagerank_matches_stationary_distribution(spark, routes):
    assert_rows_equal(
        compute_zone_pagerank(make_trips_df(spark, make_route_trips(routes))),
        reference_stationary_distribution(routes),
    )


def test_pagerank_converges_on_citywide_graph(spark, small_data):
    valid_df = read_valid_trips(spark, small_data)
    routes = valid_df.select("pulocationid", "dolocationid").collect()
    assert_rows_equal(
        compute_zone_pagerank(valid_df),
        reference_stationary_distribution(list(map(tuple, routes))),
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
@pytest.mark.parametrize("routes", GRAPHS.values(), ids=GRAPHS)
def test_travel_times_match_shortest_paths_weighted_by_median_duration(
    spark, configure, routes, broadcast_rows
):
    configure(MAX_BROADCAST_ROWS.setting, broadcast_rows)
    trips = make_route_trips(routes)
    durations = defaultdict(list)
    for (src, dst), row in zip(routes, trips):
        seconds = int((row["dropoff_ts"] - row["pickup_ts"]).total_seconds())
        if None not in (src, dst) and src != dst and seconds > 0:
            durations[src, dst].append(seconds)
    edges = {
        route: median_low(times)
        for route, times in durations.items()
        if len(times) >= 3
    }
    shortest = dict(edges)
    for via in {zone for route in edges for zone in route}:
        incoming = [(src, time) for (src, dst), time in shortest.items() if dst == via]
        outgoing = [(dst, time) for (src, dst), time in shortest.items() if src == via]
        for src, first_leg in incoming:
            for dst, second_leg in outgoing:
                shortest[src, dst] = min(
                    shortest.get((src, dst), np.inf), first_leg + second_leg
                )
    expected = [
        (src, dst, time, edges.get((src, dst)))
        for (src, dst), time in shortest.items()
        if src != dst
    ]
    assert_rows_equal(shortest_travel_times(make_trips_df(spark, trips)), expected)
