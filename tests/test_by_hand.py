"""Tests for audits and reports on small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import numpy as np
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.made_up import make_trip, make_trips_df
from tripstrata.audits.deliveries import (
    compute_day_coverage,
    diff_deliveries,
    compute_restatements,
)
from tripstrata.audits.records import (
    compare_cleaning_rules,
    compute_means_net_of_reversals,
)
from tripstrata.reports import fleet
from tripstrata.reports.revenue import decompose_mean_change
from tripstrata.reports.zones import hourly_balance

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
EARLY, LATE, LAST = (datetime(2023, 8, day) for day in (1, 2, 3))
at = datetime.fromisoformat


def make_deliveries_df(spark, rows):
    return make_trips_df(spark, rows, delivered_at="timestamp_ntz")


def test_diffs_each_delivery_against_previous(spark):
    initial_rows = [
        make_trip(),
        make_trip(),
        make_trip(vendor_id=None),
        make_trip(store_and_fwd_flag="N"),
    ]
    early_rows = [
        make_trip(),
        make_trip(vendor_id=None),
        make_trip(store_and_fwd_flag=" N"),
    ]
    late_rows = [
        make_trip(),
        make_trip(),
        make_trip(),
        make_trip(store_and_fwd_flag=" N"),
        make_trip("2023-02-01 10:00"),
    ]
    updates = [row | {"delivered_at": LATE} for row in late_rows]
    updates += [row | {"delivered_at": EARLY} for row in early_rows]
    assert_rows_equal(
        diff_deliveries(
            make_trips_df(spark, initial_rows), make_deliveries_df(spark, updates)
        ).drop("service"),
        [
            (JANUARY, EARLY, 4, 3, 2, 2, 1),
            (JANUARY, LATE, 3, 4, 2, 1, 2),
            (FEBRUARY, LATE, 0, 1, 0, 0, 1),
        ],
    )


def test_reversal_cancels_one_matching_charge_across_files(spark):
    rows = [
        *[make_trip(vendor_id=None, total_amount=10)] * 2,
        make_trip(vendor_id=None, total_amount=-10, file_month="2023-02"),
        make_trip(total_amount=30),
        make_trip(total_amount=-31),
        make_trip(total_amount=-30, passenger_count=None),
        make_trip(total_amount=-30, service="green"),
        make_trip(total_amount=50, dolocationid=9),
        make_trip("2023-02-01 10:00", total_amount=5),
        *[make_trip("2023-02-01 10:00", total_amount=-5)] * 2,
    ]
    assert_rows_equal(
        compute_means_net_of_reversals(make_trips_df(spark, rows)),
        [
            ("yellow", "2023-01", 4, 1, 1, (10 + 30 + 50) / 3),
            ("green", "2023-01", 0, 0, 1, None),
            ("yellow", "2023-02", 1, 1, 1, None),
        ],
    )


def test_prorates_duration_and_revenue_by_hour(spark):
    rows = [
        make_trip("2023-03-12 01:30", 120, total_amount=40),
        make_trip("2023-03-12 02:45", 15, total_amount=6),
        make_trip("2023-03-12 02:00", 0),
        make_trip("2023-03-12 02:00", 24 * 60 + 1),
    ]
    assert_rows_equal(
        fleet.occupied_time(make_trips_df(spark, rows)).drop("service"),
        [
            (at("2023-03-12 01:00"), 1, 1800, 10),
            (at("2023-03-12 02:00"), 2, 3600 + 900, 20 + 6),
            (at("2023-03-12 03:00"), 1, 1800, 10),
        ],
    )


def test_zone_balance_resets_at_midnight(spark):
    rows = [
        make_trip("2023-01-10 08:00", dolocationid=1),
        make_trip("2023-01-10 08:30", dolocationid=None),
        make_trip("2023-01-10 22:50", pulocationid=None),
        make_trip("2023-01-10 23:55"),
    ]
    assert_rows_equal(
        hourly_balance(make_trips_df(spark, rows)),
        [
            (1, at("2023-01-10 08:00"), 2, 1, -1),
            (1, at("2023-01-10 23:00"), 1, 0, -2),
            (2, at("2023-01-10 23:00"), 0, 1, 1),
            (2, at("2023-01-11 00:00"), 0, 1, 1),
        ],
    )


def test_restated_means_are_accurate_before_and_after_outlier_is_replaced(spark):
    rows = [
        make_trip(total_amount=1e27),
        make_trip("2022-12-31 10:00", file_month="2023-01", total_amount=7),
        make_trip(file_month="2023-02", total_amount=10),
        make_trip(total_amount=20, delivered_at=EARLY),
        make_trip(total_amount=0, delivered_at=LATE),
        make_trip("2023-02-01 10:00", total_amount=3, delivered_at=LAST),
    ]
    assert_rows_equal(
        compute_restatements(make_deliveries_df(spark, rows)).drop("service"),
        [
            ("2022-12", None, 1, 7),
            ("2022-12", EARLY, 0, None),
            ("2023-01", None, 2, 5e26),
            ("2023-01", EARLY, 2, 15),
            ("2023-01", LAST, 1, 20),
            ("2023-02", LAST, 1, 3),
        ],
    )


def test_day_coverage_detects_leading_interior_and_trailing_gaps(spark):
    days_by_delivery = {None: (1, 2, 2, 20, 28), EARLY: (12, 13, 22), LATE: (1,)}
    rows = [
        make_trip(datetime(2023, 2, day), delivered_at=ts)
        for ts in days_by_delivery
        for day in days_by_delivery[ts]
    ]
    rows += [
        make_trip(file_month="2023-02", delivered_at=LAST),
        make_trip(file_month="2023-02", delivered_at=LAST, pickup_ts=None),
    ]
    assert_rows_equal(
        compute_day_coverage(make_deliveries_df(spark, rows)).drop(
            "service", "month_start"
        ),
        [
            (None, 5, 24, 17, 0),
            (EARLY, 3, 25, 11, 6),
            (LATE, 1, 27, 27, 27),
            (LAST, 2, 28, 28, 28),
        ],
    )


def test_computes_mean_under_each_alternative_cleaning_rule(spark):
    rows = [
        make_trip(total_amount=10),
        make_trip(total_amount=10, file_month="2023-02"),
        make_trip(total_amount=40, minutes=0),
        make_trip(total_amount=100, passenger_count=None),
        make_trip(total_amount=-10),
        make_trip("2023-03-01 10:00", total_amount=8, passenger_count=0),
    ]
    assert_rows_equal(
        compare_cleaning_rules(make_trips_df(spark, rows)).drop("service"),
        [("2023-01", 20, 25, 10, 40), ("2023-03", None, None, None, 8)],
    )


def test_decomposes_mean_change_into_price_and_distance_mix_effects(spark):
    def make_trips(month, *fares):
        return [
            make_trip(f"{month}-05 10:00", trip_distance=distance, total_amount=amount)
            for distance, amount in fares
        ]

    rows = [
        *make_trips("2022-12", (1, 10), (8, 30)),
        *make_trips("2023-01", (1, 12), (8, 34), (8, 34), (8, 34)),
        *make_trips("2023-02", (None, 20)),
        *make_trips("2023-04", (1, 99)),
    ]
    price_effect = (0.5 + 0.25) / 2 * 2 + (0.5 + 0.75) / 2 * 4
    assert_rows_equal(
        decompose_mean_change(make_trips_df(spark, rows)).drop("service"),
        [
            ("2023-01", 28.5, 8.5, price_effect, 8.5 - price_effect),
            ("2023-02", 20, -8.5, 0, -8.5),
        ],
    )


def test_peak_concurrency_is_exact_and_avoids_skew_for_short_burst(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = np.random.default_rng(0)
    midnight = at("2023-01-10")
    starts = np.append(
        rng.choice(300 * 10**6, 2000, False), rng.choice(8 * 10**10, 4000)
    )
    ends = starts + rng.integers(1, 300 * 10**6, len(starts))
    timestamps = [
        [midnight + timedelta(microseconds=int(t)) for t in offsets]
        for offsets in (starts, ends)
    ]
    rows = [
        make_trip(pickup, dropoff_ts=dropoff) for pickup, dropoff in zip(*timestamps)
    ]
    concurrency = [((starts <= start) & (start < ends)).sum() for start in starts]
    peak_at = min(
        pickup
        for pickup, count in zip(timestamps[0], concurrency)
        if count == max(concurrency)
    )

    merge_calls = []
    original_merge = fleet._merge_periods
    monkeypatch.setattr(
        fleet,
        "_merge_periods",
        lambda *args: merge_calls.append(args) or original_merge(*args),
    )
    peaks_df = fleet.daily_peak_concurrency(make_trips_df(spark, rows))
    assert_rows_equal(
        peaks_df, [("yellow", midnight.date(), max(concurrency), peak_at)]
    )
    events_df, window_duration = merge_calls[0]
    partitioned_df = events_df.withColumn(
        "period", F.window("start", window_duration).start
    ).repartition("period")
    assert (
        max(
            row[1]
            for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2000
    )
