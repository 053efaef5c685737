"""Builders for small test datasets. All rows and texts used in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.unify import TRIP_FIELDS
from tripstrata.services import GREEN, SERVICES, YELLOW, Service

NAN = float("nan")

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

DELIVERY_FIELDS = {"file_month": "string", "delivered_at": "timestamp_ntz"}
DRIFTED_YELLOW_FIELDS = {
    **DELIVERY_FIELDS,
    **dict(sorted(YELLOW.fields.items())),
    "passenger_count": "bigint",
    "payment_type": "int",
    "district_fee": "double",
}
STRING_GREEN_FIELDS = {
    **DELIVERY_FIELDS,
    **{name: dtype for name, dtype in GREEN.fields.items() if name != "ehail_fee"},
    **dict.fromkeys(
        [GREEN.pickup, GREEN.dropoff, "passenger_count", "total_amount"], "string"
    ),
}
REQUEST_FIELDS = {
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
    "date_start": "string",
    "date_end": "string",
    "services": "array<string>",
}
ZONE_FIELDS = {
    "location_id": "bigint",
    "district": "string",
    "zone_name": "string",
    "zone_kind": "string",
}
DESCRIPTION_FIELDS = {
    "table_name": "string",
    "column_name": "string",
    "description": "string",
}


def make_trip(
    pickup: str | datetime = "2023-01-10 08:00", minutes: float = 10, **fields
) -> dict:
    """Build a valid yellow trip whose `file_month` is its pickup month; `fields` overrides defaults."""
    pickup_ts = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "service": "yellow",
        "file_month": f"{pickup_ts:%Y-%m}",
        "vendor_id": 1,
        "pickup_ts": pickup_ts,
        "dropoff_ts": pickup_ts + timedelta(minutes=minutes),
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "total_amount": 10.0,
        **fields,
    }


def make_arrow_table(
    fields: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing fields with null."""
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields.items()])
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, fields: Mapping[str, str], rows: Iterable
) -> DataFrame:
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())
    return spark.createDataFrame(make_arrow_table(fields, rows), schema)


def make_trips_df(
    spark: SparkSession, trips: Iterable[dict], **extra_fields: str
) -> DataFrame:
    """Build a DataFrame with the unified trip schema plus any `extra_fields`."""
    rows = (
        {**row, "month_start": date.fromisoformat(row["file_month"] + "-01")}
        for row in trips
    )
    return make_df(spark, {**TRIP_FIELDS, **extra_fields}, rows)


def write_file(
    path: Path,
    service: Service,
    trips: Iterable[dict],
    fields: Mapping[str, str] | None = None,
) -> None:
    """Write trips to Parquet using the service's source column names.

    The schema defaults to `file_month` plus the service's declared fields.
    """
    column_mapping = {
        "vendorid": "vendor_id",
        service.pickup: "pickup_ts",
        service.dropoff: "dropoff_ts",
    }
    fields = fields or {"file_month": "string", **service.fields}
    rows = (
        {
            name: row.get(column_mapping.get(name.lower(), name.lower()))
            for name in fields
        }
        for row in trips
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(fields, rows), path)


def write_landing_files(
    landing_dir: Path, trips: list[dict], fields: Mapping[str, str] | None = None
) -> None:
    """Write one landing file per service and file month in `trips`."""
    for service in SERVICES:
        service_trips = [row for row in trips if row["service"] == service.name]
        for month in {row["file_month"] for row in service_trips}:
            rows = [row for row in service_trips if row["file_month"] == month]
            path = landing_dir / f"{service.name}_tripdata_{month}.parquet"
            write_file(path, service, rows, fields or service.fields)


def write_data_folder(
    data_dir: Path,
    trips: Iterable[dict] = (),
    yellow_updates: Iterable[dict] = (),
    green_updates: Iterable[dict] = (),
    requests: Iterable[tuple] = (),
    zones: Iterable[tuple] = (),
    docs: Iterable[tuple] = (),
) -> str:
    """Write all input tables to `data_dir` and return its path."""
    trips = list(trips)
    for service in SERVICES:
        service_trips = (row for row in trips if row["service"] == service.name)
        write_file(data_dir / f"{service.name}_trips.parquet", service, service_trips)
    write_file(
        data_dir / "yellow_updates.parquet",
        YELLOW,
        yellow_updates,
        DRIFTED_YELLOW_FIELDS,
    )
    write_file(
        data_dir / "green_updates.parquet", GREEN, green_updates, STRING_GREEN_FIELDS
    )
    request_rows = (
        (request_id, datetime(2023, 8, 1), *request)
        for request_id, request in enumerate(requests)
    )
    pq.write_table(
        make_arrow_table(REQUEST_FIELDS, request_rows),
        data_dir / "load_requests.parquet",
    )
    pq.write_table(
        make_arrow_table(ZONE_FIELDS, zones), data_dir / "taxi_zones.parquet"
    )
    pq.write_table(
        make_arrow_table(DESCRIPTION_FIELDS, docs), data_dir / "table_docs.parquet"
    )
    return str(data_dir)
