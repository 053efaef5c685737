"""Tests for schema conformance, the unified trip schema and the data quality filter."""

from datetime import date, datetime, timezone
from itertools import product

import pytest

from tests.made_up import NAN, make_df, make_trip, make_trips_df
from tripstrata.operators.conform import conform, conform_with_bad_fields
from tripstrata.operators.quality import filter_valid_trips, get_rejected_trips
from tripstrata.operators.refine import refine
from tripstrata.operators.unify import unify
from tripstrata.services import GREEN, YELLOW

TIME_FIELDS = {
    "file_month": "string",
    YELLOW.pickup: "timestamp_ntz",
    YELLOW.dropoff: "timestamp_ntz",
}


def conformed_row(spark, fields, **values):
    source_df = make_df(
        spark, {**TIME_FIELDS, **fields}, [{"file_month": "2023-03", **values}]
    )
    return conform_with_bad_fields(source_df, YELLOW).first()


def test_conform_matches_columns_by_name_ignoring_order_and_case(spark):
    fields = {
        "Airport_fee": "double",
        "odd.name": "string",
        "VendorID": "int",
        **TIME_FIELDS,
    }
    source_df = make_df(spark, fields, [(1.5, "dropped", 2, "2023-03", None, None)])
    conformed_df = conform(source_df, YELLOW)
    metadata_fields = [("service", "string"), ("month_start", "date")]
    assert conformed_df.dtypes == [*YELLOW.fields.items(), *metadata_fields]
    row = conformed_df.first()
    assert (row.airport_fee, row.vendorid, row.total_amount) == (1.5, 2, None)
    assert (row.service, row.month_start) == ("yellow", date(2023, 3, 1))


@pytest.mark.parametrize(
    "cell, value, bad_fields",
    [
        (2.0, 2, ""),
        (NAN, None, ""),
        (1.5, None, "payment_type"),
        (1e30, None, "payment_type"),
    ],
)
def test_conform_applies_only_lossless_casts(spark, cell, value, bad_fields):
    row = conformed_row(spark, {"payment_type": "double"}, payment_type=cell)
    assert (row.payment_type, row.bad_fields) == (value, bad_fields)


def test_cast_to_timestamp_ntz_preserves_wall_clock_time(spark):
    pickup_utc = datetime(2023, 3, 12, 2, 30, 0, 123456, timezone.utc)
    row = conformed_row(
        spark, {YELLOW.pickup: "timestamp"}, **{YELLOW.pickup: pickup_utc}
    )
    assert row[YELLOW.pickup] == pickup_utc.replace(tzinfo=None)


@pytest.mark.parametrize("step", [conform, unify])
def test_rejects_file_from_another_service(spark, step):
    with pytest.raises(ValueError, match="no column lpep_pickup_datetime"):
        step(make_df(spark, TIME_FIELDS, []), GREEN)


def test_every_trip_is_either_valid_or_rejected(spark):
    numbers = [1, 0, -0.0, -1, NAN, None]
    timestamps = [datetime(2023, 1, 1), None]
    trips_df = make_trips_df(
        spark,
        (
            make_trip(
                vendor_id=index,
                passenger_count=a,
                total_amount=b,
                pickup_ts=c,
                dropoff_ts=d,
            )
            for index, (a, b, c, d) in enumerate(
                product(numbers, numbers, timestamps, timestamps)
            )
        ),
    )
    assert [row.vendor_id for row in filter_valid_trips(trips_df).collect()] == [0]
    reasons = dict(
        get_rejected_trips(trips_df).select("vendor_id", "reasons").collect()
    )
    assert sorted(reasons) == list(range(1, 144)) and all(reasons.values())
    assert (
        reasons[143]
        == "passengers_missing,amount_missing,pickup_missing,dropoff_missing"
    )


def test_refine_derives_dropoff_columns_and_preserves_file_month(spark):
    late_trip = make_trip("2023-01-31 23:50", 25, file_month="2023-03")
    row = refine(make_trips_df(spark, [late_trip])).first()
    assert (row.pickup_hour, row.pickup_minute) == (23, 50)
    assert (row.dropoff_ts, row.dropoff_hour, row.dropoff_minute) == (
        late_trip["dropoff_ts"],
        0,
        15,
    )
    assert row.month_start == date(2023, 3, 1)
