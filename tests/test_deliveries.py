"""Tests for the request queue and review jobs, which select the delivery to load for a month."""

from datetime import date, datetime

from tests.compare import assert_rows_equal, list_data_files
from tests.made_up import REQUEST_FIELDS, make_df, make_trip, write_data_folder
from tripstrata.plans.load import load_months
from tripstrata.plans.queue import load_log_table, run_queue
from tripstrata.plans.review import held_rows_table, review_log_table, run_review
from tripstrata.services import YELLOW
from tripstrata.sources.landing import FirstDeliveries

JANUARY = date(2023, 1, 1)


def august(day):
    return datetime(2023, 8, day)


def make_delivery(day, amount, num_trips=1):
    return [make_trip(total_amount=amount, delivered_at=august(day))] * num_trips


def collect_amounts(df):
    return [row.total_amount for row in df.collect()]


def test_queue_loads_each_file_once_as_of_request_time(spark, lake, tmp_path):
    updates = (
        make_delivery(2, 20)
        + make_delivery(4, 30)
        + make_delivery(5, 0)
        + make_delivery(9, 40)
    )
    data_dir = write_data_folder(
        tmp_path / "data", [make_trip(), make_trip(service="green")], updates
    )
    requests = [
        (1, august(1), "1/1/2023", "1/1/2023", ["green", "Yellow"]),
        (3, august(1), "1/1/2023", "1/1/2023", ["yellow"]),
        (2, august(1), "31/1/1990", "1/1/2050", ["yellow", "yellow"]),
        (4, august(2), "31/1/2023", "1/1/2023", ["yellow"]),
        (5, august(6), "1/1/2023", "1/1/2023", ["yellow"]),
    ]
    assert run_queue(lake, make_df(spark, REQUEST_FIELDS, requests), data_dir) == 3
    assert_rows_equal(
        load_log_table(lake).read(),
        [
            (2, "yellow", JANUARY, None, 1, 1),
            (4, "yellow", JANUARY, august(2), 1, 1),
            (5, "yellow", JANUARY, august(5), 1, 0),
        ],
    )
    assert (
        collect_amounts(lake.raw.read(YELLOW)),
        collect_amounts(lake.trips.read()),
    ) == ([0], [20])
    assert_rows_equal(lake.monthly_mean_amount.read(), [(JANUARY, "yellow", 20)])

    files_before = list_data_files(lake.raw.folder)
    stale_request = (6, august(4), "1/1/2023", "1/1/2023", ["yellow"])
    assert (
        run_queue(
            lake, make_df(spark, REQUEST_FIELDS, [*requests, stale_request]), data_dir
        )
        == 0
    )
    assert list_data_files(lake.raw.folder) == files_before


def test_review_holds_incomplete_deliveries_without_loading_them(spark, lake, tmp_path):
    updates = (
        make_delivery(1, 20, 8)
        + make_delivery(2, 30, 9)
        + make_delivery(3, 0, 12)
        + make_delivery(4, 40, 8)
    )
    data_dir = write_data_folder(tmp_path / "data", [make_trip()] * 10, updates)
    load_months(lake, FirstDeliveries(spark, data_dir), [YELLOW])
    for _ in range(2):
        run_review(lake, data_dir)
    assert_rows_equal(
        review_log_table(lake).read().drop("service", "month_start"),
        [
            (august(1), 8, "held", 10, 10),
            (august(2), 9, "accepted", 10, 9),
            (august(3), 0, "held", 9, 9),
            (august(4), 8, "held", 9, 9),
        ],
    )
    assert (
        collect_amounts(lake.raw.read(YELLOW))
        == collect_amounts(lake.trips.read())
        == [30] * 9
    )
    assert_rows_equal(lake.monthly_mean_amount.read(), [(JANUARY, "yellow", 30)])
    assert (
        sorted(collect_amounts(held_rows_table(lake, YELLOW).read()))
        == [0] * 12 + [20] * 8 + [40] * 8
    )
