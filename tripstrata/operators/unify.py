"""Unified trip schema for all services. Elsewhere, "trips" refers to rows with this schema."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from tripstrata.functions.names import quoted
from tripstrata.operators.conform import require_timestamp_columns
from tripstrata.services import Service

TRIP_FIELDS = {
    "service": "string",
    "month_start": "date",
    "vendor_id": "bigint",
    "pickup_ts": "timestamp_ntz",
    "dropoff_ts": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "double",
    "trip_type": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Columns that identify a trip's source file and its route.
FILE = ("service", "month_start")
ROUTE_KEY = ("pulocationid", "dolocationid")

# Trips have no ID, so these columns serve as a natural key within a service.
TRIP_KEY = ("vendor_id", "pickup_ts", "dropoff_ts", *ROUTE_KEY)


def unify(raw: DataFrame, service: Service) -> DataFrame:
    """Rename and cast a service's raw columns to the unified trip schema.

    Fields that the service lacks are filled with null. Extra columns are appended unchanged.
    """
    require_timestamp_columns(raw, service)
    source_names = {
        "vendor_id": "vendorid",
        "pickup_ts": service.pickup,
        "dropoff_ts": service.dropoff,
    }
    unmapped_cols = {name.lower(): quoted(name) for name in raw.columns}
    unified_exprs = [
        f"CAST({unmapped_cols.pop(source_names.get(name, name), 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in TRIP_FIELDS.items()
    ]
    return raw.selectExpr(*unified_exprs, *unmapped_cols.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
