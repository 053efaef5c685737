"""Tests for stratified sampling: exact size, no bias on duplicates and row order independence."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.made_up import make_trip, make_trips_df
from tripstrata.reports.sampling import stratified_sample

STRATUM_SIZES = {1: 1, 2: 10, 3: 11, 4: 6001}


@pytest.fixture(scope="module")
def trips(spark):
    rows = [
        make_trip(file_month=f"2023-0{month}", total_amount=amount)
        for month, size in STRATUM_SIZES.items()
        for amount in range(size)
    ]
    return make_trips_df(spark, rows)


def collect_sample(trips, **options):
    return sorted(
        stratified_sample(trips, ["total_amount"], one_in=10, **options).collect()
    )


def test_each_stratum_is_sampled_uniformly_with_exact_size(trips):
    sample = collect_sample(trips)
    for month, size in STRATUM_SIZES.items():
        rows = [row for row in sample if row.month_start.month == month]
        expected_count = math.ceil(size / 10)
        assert len(set(rows)) == len(rows) == expected_count
        assert {row.weight for row in rows} == {size / expected_count}
        deviations = (
            abs(rank / expected_count - row.total_amount / size)
            for rank, row in enumerate(rows)
        )
        assert max(deviations) <= 2 / math.sqrt(expected_count)


def test_sample_depends_on_seed_but_not_row_order(trips):
    reordered = trips.repartition(5).sortWithinPartitions(F.desc("total_amount"))
    assert (
        collect_sample(reordered)
        == collect_sample(trips)
        != collect_sample(trips, seed=1)
    )


def test_duplicate_rows_are_sampled_independently(spark):
    trips = spark.range(90_000).selectExpr(
        "'green' AS service",
        "DATE '2023-01-01' AS month_start",
        "double(CASE WHEN id < 30000 THEN -1 WHEN id < 60000 THEN id DIV 2 ELSE id END)"
        " AS total_amount",
    )
    amount_counts = Counter(row.total_amount for row in collect_sample(trips))
    assert amount_counts.total() == 9000
    assert amount_counts.pop(-1) == pytest.approx(3000, abs=200)
    assert all(
        count <= (2 if amount < 60000 else 1) for amount, count in amount_counts.items()
    )
    assert sum(count == 2 for count in amount_counts.values()) == pytest.approx(
        150, abs=60
    )
