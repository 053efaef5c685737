"""Tests for physical plans: scan pushdown and pruning, shuffles and broadcasts."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, list_data_files, get_physical_plan
from tests.made_up import make_trip, make_trips_df
from tripstrata.audits.records import deduplicate_records
from tripstrata.cli import all_queries
from tripstrata.limits import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, MAX_TASK_ROWS
from tripstrata.operators import indicators
from tripstrata.operators.joins import (
    materialize_lookup,
    split_skewed_keys,
    with_group_max,
)
from tripstrata.operators.refine import refine
from tripstrata.plans import corrections
from tripstrata.plans.extract import extract_months
from tripstrata.plans.transform import write_refined
from tripstrata.services import SERVICES
from tripstrata.sources.landing import FirstDeliveries

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def entries(plan, label):
    return re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE)


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def max_partition_rows(df):
    return max(df.rdd.glom().map(len).collect())


def test_indicator_queries_push_down_filters_and_prune_columns(spark, lake):
    write_refined(lake, make_trips_df(spark, [make_trip()]))
    refined = lake.trips.read()
    amount_plan = get_physical_plan(
        indicators.mean_amount_by_month(refined, "green", "2023-01", "2023-05")
    )
    passenger_plan = get_physical_plan(
        indicators.passengers_by_hour(refined, "2023-05")
    )
    for plan in (amount_plan, passenger_plan):
        (pushed,) = entries(plan, "PushedFilters")
        assert (
            "GreaterThanOrEqual(pickup_ts" in pushed and "LessThan(pickup_ts" in pushed
        )
    assert "= green" in entries(amount_plan, "PartitionFilters")[0]
    assert entries(amount_plan, "ReadSchema") == [
        "struct<total_amount:double,pickup_ts:timestamp_ntz>"
    ]


def test_transform_uses_one_pruned_and_filtered_scan_per_service_without_shuffle(
    spark, lake, small_data
):
    extract_months(lake, FirstDeliveries(spark, small_data), SERVICES)
    plan = get_physical_plan(refine(lake.raw.read_trips(SERVICES)))
    assert count_shuffles(plan) == 0
    assert [schema.count(":") for schema in entries(plan, "ReadSchema")] == [7, 7]
    assert all(
        "GreaterThan(total_amount,0.0)" in line
        for line in entries(plan, "PushedFilters")
    )


def test_reads_only_affected_partitions(spark, lake):
    rows = [make_trip("2023-01-05 10:00"), make_trip("2023-02-05 10:00")]
    write_refined(lake, make_trips_df(spark, rows))
    (file,) = lake.trips.read_partitions_of(make_trips_df(spark, rows[1:])).inputFiles()
    assert "month_start=2023-02-01" in file


@pytest.mark.parametrize(
    "name, most",
    {
        "conform_text_fields": 0,
        "unify_service_schemas": 0,
        "implausible_trips": 0,
        "expand_month_ranges": 0,
        "quality_rule_counts": 1,
        "drop_repeated_trips": 1,
        "occupied_time_by_clock_hour": 1,
        "approx_amount_quantiles": 1,
        "indicator_subtotals": 2,
        "net_amount_after_reversals": 2,
        "delivery_day_coverage": 2,
        "district_flows": 2,
        "top_routes_by_month": 2,
        "zone_hourly_balance": 2,
        "peak_trips_in_progress": 4,
    }.items(),
)
def test_query_scans_trips_once_and_avoids_expensive_operators(
    spark, small_data, name, most
):
    plan = get_physical_plan(all_queries()[name](spark, small_data))
    assert count_shuffles(plan) <= most
    assert plan.count("yellow_trips.parquet") <= 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "limit, join", [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, configure, limit, join):
    configure(MAX_BROADCAST_ROWS.setting, limit)
    assert join in get_physical_plan(
        spark.range(100).join(materialize_lookup(spark.range(10)), "id")
    )


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_skewed_key_is_spread_across_tasks(spark, configure, hot_key):
    configure(MAX_GROUP_ROWS.setting, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    key = F.expr(f"IF(id % 3 = 0, {hot_key}, id DIV 3)")
    result = with_group_max(
        spark.range(9000, numPartitions=8).withColumn("key", key), ["key"], "id"
    )
    assert dict(result.select("id", "id_max").collect()) == {
        row_id: 8997 if row_id % 3 == 0 else row_id // 3 * 3 + 2
        for row_id in range(9000)
    }
    per_task = result.select(F.spark_partition_id().alias("task"), "id_max").groupBy(
        "task"
    )
    assert max(row[1] for row in per_task.agg(F.count("id_max")).collect()) < 1000


@pytest.mark.parametrize("size", [4000, 12000])
def test_window_partition_size_stays_bounded_as_input_grows(spark, configure, size):
    configure(MAX_TASK_ROWS.setting, 200)
    result = with_group_max(
        spark.range(size).withColumn("key", F.expr("id DIV 2")), ["key"], "id"
    )
    assert count_shuffles(get_physical_plan(result)) == 1
    assert max_partition_rows(result) < 300
    assert_rows_equal(
        result.select("id", "id_max"), [(row_id, row_id | 1) for row_id in range(size)]
    )


@pytest.mark.parametrize(
    "months, chosen, sorts", [(3, None, False), (40, None, False), (3, 0, True)]
)
def test_partitioned_write_skips_sort_unless_concurrent_writers_are_disabled(
    spark, configure, lake, months, chosen, sorts
):
    configure(MAX_WRITERS_CONFIG_KEY, 0)
    if chosen is None:
        spark.conf.unset(MAX_WRITERS_CONFIG_KEY)
    rows = [
        make_trip(f"{2020 + n // 12}-{n % 12 + 1:02d}-05 10:00") for n in range(months)
    ] * 3
    corrections.store_first_deliveries(lake, make_trips_df(spark, rows).coalesce(1))
    table = corrections.corrected_trips_table(lake)
    (plan,) = spark.sql(
        f"EXPLAIN INSERT INTO {table.full_name} TABLE {table.full_name}"
    ).first()
    assert "WriteFiles" in plan and ("Sort" in plan) == sorts
    assert len(list_data_files(table.folder)) == months
    assert_rows_equal(
        table.read().select(F.col("month_start").cast("string"), "pickup_ts"),
        [(f"{row['file_month']}-01", row["pickup_ts"]) for row in rows],
    )


@pytest.mark.parametrize("size", [4000, 12000])
def test_deduplication_partition_size_stays_bounded_as_input_grows(
    spark, configure, size
):
    configure(MAX_TASK_ROWS.setting, 200)
    result = deduplicate_records(
        make_trips_df(spark, [make_trip(tip_amount=n) for n in range(size)])
    )
    assert count_shuffles(get_physical_plan(result)) == 1
    assert (
        "Aggregate"
        not in get_physical_plan(result).split("\n\n")[0].partition("Exchange")[2]
    )
    assert max_partition_rows(result) < 300
    assert_rows_equal(
        result.select("tip_amount", "copies"), [(n, 1) for n in range(size)]
    )


def test_heavily_duplicated_record_is_split_as_skewed_and_fully_counted(
    spark, configure
):
    configure(MAX_TASK_ROWS.setting, 200)
    repeats = {None: 500, **dict.fromkeys(range(300), 1)}
    rows = [
        make_trip(vendor_id=vendor, tip_amount=signed_zero, file_month=month)
        for vendor, count in repeats.items()
        for signed_zero, month in [(0.0, "2023-02"), (-0.0, "2023-01")] * count
    ]
    trips = make_trips_df(spark, rows)
    non_skewed, skewed = split_skewed_keys(trips, ["vendor_id", "tip_amount"])
    assert (non_skewed.count(), skewed.count()) == (600, 1000)
    assert_rows_equal(
        deduplicate_records(trips).select("vendor_id", "month_start", "copies"),
        [(vendor, date(2023, 1, 1), 2 * count) for vendor, count in repeats.items()],
    )
