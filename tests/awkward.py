"""Edge-case test data: ties, duplicates, nulls, NaN, boundary timestamps and malformed text.

All data is synthetic, and the text is intentionally corrupted.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path

from tests.made_up import NAN, make_trip, write_data_folder

# Covers the DST gap and overlap in the test time zone, month boundaries, and a pre-epoch time.
EDGE_CASE_TIMESTAMPS = [
    "2023-03-12 01:55",
    "2023-03-12 02:30",
    "2022-11-06 01:30",
    "2022-12-31 23:50",
    "2023-01-01 00:00",
    "2023-04-30 23:59:59.999999",
    "2023-05-01 00:00",
    "2023-05-31 23:45",
    "2023-06-01 00:00",
    "2022-05-14 12:00",
    "1969-12-31 23:52:30.5",
]
FIELD_CHOICES = {
    "service": ["yellow", "yellow", "green"],
    "vendor_id": [1, 2, 2, None],
    "pulocationid": [1, 1, 1, 2, 3, 999, -4, None],
    "dolocationid": [1, 2, 2, 2, 4, 2**40, None],
    "passenger_count": [1, 1, 1, 1, 1, 2, 2, 3, 5, 0.5, 2.5, 0, -1, NAN, None],
    "total_amount": [
        7.25,
        7.25,
        7.25,
        10.0,
        10.0,
        14.5,
        14.75,
        9000.0,
        -7.25,
        0.0,
        NAN,
        None,
    ],
    "trip_distance": [0.0, -0.0, 1.5, 1.5, 100.0, -2.0, 40000.0, NAN, None],
    "fare_amount": [7.25, 10.0, NAN, None],
    "tip_amount": [0.0, -0.0, 2.75, -1.0, NAN, None],
    "payment_type": [1, 2, 4, None],
    "ratecodeid": [1, 2, 99, None],
    "store_and_fwd_flag": ["N", "n", " N", "", None],
}
DURATIONS_MINUTES = [
    0,
    -5,
    0.001,
    5,
    5,
    10,
    30,
    40,
    60,
    360,
    360.01,
    1440,
    1440.01,
    5000,
]

TIMESTAMP_STRINGS = [
    "2023-03-12 02:30:00",
    "  2024-02-29 23:59:59 ",
    "2023-02-29 08:00:00",
    "2023-04-11 24:00:00",
    "2023-04-11 23:59:60",
    "2023-04-11T08:00:00",
    "2023-04-11 08:00:00\n",
    "2023-04-11 08:00:00.5",
    "2023-4-1 8:00:00",
    "0000-01-01 00:00:00",
    "２０２３-04-11 08:00:00",
    "  ",
    None,
]
NUMBER_STRINGS = [
    "2",
    " -7.50 ",
    "007",
    "",
    None,
    "NaN",
    "1e3",
    "+1",
    "1.",
    ".5",
    "\t1",
    "1\n",
    "２",
]

DATES = [
    "01/01/2023",
    "31/1/2023",
    "5/11/2022",
    "29/02/2024",
    "29/02/2023",
    "01/13/2023",
]
DATES += [
    "01/01/0000",
    "1/1/23",
    " 01/01/2023",
    "01/01/2023\n",
    "٠١/01/2023",
    "2023-01",
    "",
    None,
]
SERVICE_LISTS = [
    ["yellow"],
    ["green", "yellow", "green"],
    ["green", None],
    ["Yellow"],
    [],
    None,
]

ZONES = [
    (1, "Orvane", "Quay", "core"),
    (2, "orvane", "Quay", "airport"),
    (3, None, None, None),
    (4, "unknown", "L'Étang", "Airport"),
]
DESCRIPTIONS = [
    ("trips", None, "  two\nlines, kept as they are "),
    ("TRIPS", "Vendor_ID", "b is the larger text"),
    ("trips", "vendor_id", "a  is the\u0085smaller\r\ntext　"),
    ("Trips", "VENDOR_ID", None),
    ("trips", "picKup_ts", "its name only looks like a column"),
    ("trips", "service", 'it\'s "quoted" \\ ${env:HOME} :name ? {0} -- ; ​\x1f 🚕'),
    ("trips", "month_start", " \t "),
    ("trips", "", "an empty name is not the table"),
    ("monthly_mean_amount", "mean_amount", "long " * 1000),
    ("elsewhere", None, "no such table"),
]


def generate_edge_case_trips(count: int, seed: int) -> list[dict]:
    """Generate trips with low-cardinality fields to force ties. A third duplicate a single trip."""
    rng = random.Random(seed)
    trips = []
    for _ in range(count):
        offset = timedelta(seconds=rng.choice([0, 0, 0, 0.25, 300, 600, 3600, 86400]))
        row = make_trip(
            datetime.fromisoformat(rng.choice(EDGE_CASE_TIMESTAMPS)) + offset,
            rng.choice(DURATIONS_MINUTES),
            **{name: rng.choice(values) for name, values in FIELD_CHOICES.items()},
        )
        if row["file_month"] < "2022-11" or rng.random() < 0.2:
            row["file_month"] = rng.choice(["2022-11", "2023-01", "2023-03", "2023-06"])
        if rng.random() < 0.06:
            row[rng.choice(["pickup_ts", "dropoff_ts"])] = None
        trips.append(row)
    resent = [{**row, "file_month": "2023-04"} for row in trips[:40]]
    reversals = [
        {**row, "total_amount": -(row["total_amount"] or 1)} for row in trips[20:90]
    ]
    return (
        trips + resent + reversals + [make_trip("2023-03-12 02:30", 40)] * (count // 2)
    )


def write_edge_case_folder(folder: Path) -> str:
    trips = generate_edge_case_trips(900, seed=1)
    rng = random.Random(2)
    redelivered = [row for row in trips if row["file_month"] in ("2023-01", "2023-03")]
    yellow_updates = [
        {
            **row,
            "passenger_count": rng.choice([1, 1, 2, 0, None]),
            "district_fee": rng.choice([0.75, NAN, None]),
            "delivered_at": datetime(2023, 8, day),
        }
        for day in (9, 2, 5)
        for row in rng.sample(redelivered, 200)
    ]
    yellow_updates += [
        make_trip("2023-06-03 10:00", delivered_at=datetime(2023, 8, 1)),
        make_trip(
            "2023-06-03 10:00", total_amount=None, delivered_at=datetime(2023, 8, 2)
        ),
        make_trip("2023-09-03 10:00", delivered_at=datetime(2023, 3, 12, 2, 30)),
    ]
    green_updates = [
        make_trip(
            file_month=rng.choice(["2023-02", "2023-04"]),
            delivered_at=datetime(2023, 8, rng.choice([1, 2])),
            pickup_ts=timestamp_str,
            dropoff_ts=rng.choice(TIMESTAMP_STRINGS),
            passenger_count=number_str,
            total_amount=rng.choice(NUMBER_STRINGS),
            tip_amount=rng.choice([1.0, NAN]),
        )
        for timestamp_str, number_str in product(TIMESTAMP_STRINGS, NUMBER_STRINGS)
    ]
    requests = product(DATES, DATES, SERVICE_LISTS)
    return write_data_folder(
        folder, trips, yellow_updates, green_updates, requests, ZONES, DESCRIPTIONS
    )
