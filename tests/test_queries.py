"""Tests that every query with a plain SQL equivalent matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tripstrata.cli import all_queries
from tripstrata.limits import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tripstrata.plain_sql import plain_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if plain_sql(query)]
DATA_FIXTURES = ["small_data", "awkward_data", "empty_data"]


@pytest.fixture(scope="module", params=QUERIES_WITH_SQL)
def comparisons(request, spark):
    """Compare a query with its SQL on all datasets concurrently, as no one run saturates Spark."""
    query = QUERIES[request.param]

    def compare(data_dir):
        assert_matches_sql(query(spark, data_dir), plain_sql(query), data_dir)

    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(compare, request.getfixturevalue(name))
            for name in DATA_FIXTURES
        }


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_query_matches_its_sql(comparisons, data):
    comparisons[data].result()


@pytest.mark.parametrize(
    "name",
    [
        "clipped_mean_amount",
        "diff_updated_files",
        "distribution_drift_by_month",
        "district_flows",
        "duration_percentiles_by_hour",
        "net_amount_after_reversals",
        "peak_trips_in_progress",
        "route_amount_outliers",
        "upsert_corrected_trips",
        "zone_pickup_gaps",
        "zone_travel_times",
    ],
)
def test_large_data_code_path_matches_sql(spark, configure, awkward_data, name):
    configure(MAX_GROUP_ROWS.setting, 2)
    configure(MAX_BROADCAST_ROWS.setting, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), plain_sql(QUERIES[name]), awkward_data
    )


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - QUERIES_WITH_SQL - {"forecast_hourly_demand"})
)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []
