"""Validate sigma-clipped means against exact arithmetic and sketches against exact counts."""

import random
from collections import Counter
from fractions import Fraction
from statistics import mean, pvariance

import pytest

from tests.compare import assert_rows_equal, find_changed_folders, list_data_files
from tests.made_up import make_trip, make_trips_df
from tripstrata.reports.amounts import amount_quantiles, sigma_clipped_means
from tripstrata.reports.routes import estimate_distinct_routes, store_route_sketches

RNG = random.Random(7)
AMOUNTS = {
    "2023-01": [round(RNG.lognormvariate(3, 1.2), 2) for _ in range(3000)]
    + [1e6, 1e12],
    "2023-02": [10.0] * 25 + [36.0],
    "2023-03": [0.1] * 25 + [0.7],
    "2023-04": [10.1] * 26 + [36.0],
    "2023-05": [1e9, 1e9 + 1] * 100 + [5.0, 1e9 + 9],
    "2023-06": [10.0, 11.0] * 200 + [1e18, 2e18, 25.0],
    "2023-07": [0.1] * 300,
    "2023-08": [4.0],
}


@pytest.fixture(scope="module")
def bills(spark):
    rows = [
        make_trip(f"{month}-05 10:00", total_amount=amount, file_month="2023-09")
        for month, amounts in AMOUNTS.items()
        for amount in amounts
    ]
    return make_trips_df(spark, rows).repartition(7)


def reference_sigma_clip(amounts):
    remaining, iterations = list(map(Fraction, amounts)), 0
    while True:
        mean_amount, max_squared_deviation = mean(remaining), 25 * pvariance(remaining)
        inliers = [
            amount
            for amount in remaining
            if (amount - mean_amount) ** 2 <= max_squared_deviation
        ]
        if len(inliers) == len(remaining):
            return (
                len(amounts),
                len(amounts) - len(remaining),
                iterations,
                float(mean_amount),
            )
        remaining, iterations = inliers, iterations + 1


def test_sigma_clipping_matches_exact_arithmetic(bills):
    expected = [
        ("yellow", month, *reference_sigma_clip(amounts))
        for month, amounts in AMOUNTS.items()
    ]
    assert_rows_equal(sigma_clipped_means(bills), expected)


def test_sigma_clipping_terminates_on_infinite_amount(spark):
    rows = [make_trip(total_amount=amount) for amount in (1, 2, float("inf"))]
    row = sigma_clipped_means(make_trips_df(spark, rows)).first()
    assert (row.trips, row.removed, row.rounds) == (3, 0, 0)


def test_approximate_quantiles_are_within_rank_error(bills):
    groups = {**AMOUNTS, "all": sum(AMOUNTS.values(), [])}
    quantiles = amount_quantiles(bills).collect()
    assert sorted((row.pickup_month, row.percentile) for row in quantiles) == [
        (month, percentile) for month in groups for percentile in (50, 90, 99)
    ]
    for row in quantiles:
        amounts, probability = groups[row.pickup_month], row.percentile / 100
        assert row.trips == len(amounts) and row.amount in amounts
        assert (
            sum(amount < row.amount for amount in amounts) / row.trips
            <= probability + 0.002
        )
        assert (
            sum(amount <= row.amount for amount in amounts) / row.trips
            >= probability - 0.002
        )


def test_route_sketches_merge_and_overwrite_by_partition(spark, lake):
    rng = random.Random(8)

    def generate_trips(service, month, count, n_zones):
        location_ids = [*range(n_zones), None]
        return [
            make_trip(
                service=service,
                file_month=month,
                pulocationid=pickup_id,
                dolocationid=dropoff_id,
            )
            for pickup_id, dropoff_id in zip(
                rng.choices(location_ids, k=count), rng.choices(location_ids, k=count)
            )
        ]

    unchanged_trips = generate_trips("yellow", "2023-01", 20000, 150) + generate_trips(
        "green", "2023-01", 30, 3
    )
    stale_trips = generate_trips("yellow", "2023-02", 900, 999)
    redelivered_trips = generate_trips("yellow", "2023-02", 9000, 99)
    table = store_route_sketches(
        lake, make_trips_df(spark, unchanged_trips + stale_trips)
    )
    files_before = list_data_files(table.folder)
    store_route_sketches(lake, make_trips_df(spark, redelivered_trips))
    assert find_changed_folders(files_before, table.folder) == {
        "service=yellow/month_start=2023-02-01"
    }

    estimates = estimate_distinct_routes(table.read()).collect()
    assert len(estimates) == 3 + 2 + 2 + 1
    for row in estimates:
        route_counts = Counter(
            (trip["pulocationid"], trip["dolocationid"])
            for trip in unchanged_trips + redelivered_trips
            if row.service in ("all", trip["service"])
            and row.file_month in ("all", trip["file_month"])
            and None not in (trip["pulocationid"], trip["dolocationid"])
        )
        assert row.trips == route_counts.total()
        assert row.routes == pytest.approx(len(route_counts), rel=0.02)
