"""Tests for parsing and validating the date, month and service job arguments."""

from itertools import product

import pytest

from tests.awkward import DATES
from tests.compare import assert_rows_equal
from tests.made_up import make_df
from tripstrata.audits.requests import explode_requested_months
from tripstrata.functions.clock import within_months
from tripstrata.months import first_day, month_range
from tripstrata.services import GREEN, YELLOW, resolve_services


@pytest.mark.parametrize(
    "start, end, months",
    [
        ("15/11/2022", "01/02/2023", ["2022-11", "2022-12", "2023-01", "2023-02"]),
        ("1/6/2023", "01/06/2023", ["2023-06"]),
        ("30/06/2023", "01/06/2023", ["2023-06"]),
    ],
)
def test_month_range_covers_whole_months(start, end, months):
    assert month_range(start, end) == months


@pytest.mark.parametrize(
    "start, end, complaint",
    [
        ("01/03/2023", "28/02/2023", "before it starts"),
        ("01/13/2023", "01/01/2024", "not a real date"),
        ("2023-01", "2023-02", "dd/MM/yyyy"),
        ("01/01/2023", None, "dd/MM/yyyy"),
    ],
)
def test_rejects_invalid_date_range(start, end, complaint):
    with pytest.raises(ValueError, match=complaint):
        month_range(start, end)


def test_rejects_invalid_months():
    with pytest.raises(ValueError, match="yyyy-MM"):
        first_day("2023-1")
    with pytest.raises(ValueError, match="before it starts"):
        within_months("pickup_ts", "2023-05", "2023-01")


def test_request_audit_date_parsing_matches_jobs(spark):
    date_ranges = [
        *product(DATES, DATES),
        ("1/9/1582", "10/10/1582"),
        ("1/11/9999", "31/12/9999"),
    ]
    expected = []
    for request_id, (start, end) in enumerate(date_ranges):
        try:
            expected += [
                (request_id, month, first_day(month))
                for month in month_range(start, end)
            ]
        except ValueError:
            continue
    fields = {"request_id": "bigint", "date_start": "string", "date_end": "string"}
    requests_df = make_df(
        spark,
        fields,
        [(request_id, *dates) for request_id, dates in enumerate(date_ranges)],
    )
    assert_rows_equal(explode_requested_months(requests_df), expected)


def test_resolve_services_removes_duplicates():
    assert resolve_services(["yellow", GREEN, "yellow"]) == [YELLOW, GREEN]


@pytest.mark.parametrize("services", [["Yellow"], ["green", None], [], "green"])
def test_rejects_unknown_or_empty_services(services):
    with pytest.raises(ValueError, match="service"):
        resolve_services(services)
