"""Readers for the tables in a data folder, each a Parquet file or folder named `<table>.parquet`.

`<service>_trips`    initial deliveries: `file_month`, then the declared fields
`<service>_updates`  later deliveries: `file_month`, `delivered_at`, then the raw source fields
`load_requests`      arguments of each load request
`taxi_zones`         district, name and kind of each zone
`table_docs`         descriptions of the published tables and their columns
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripstrata.operators.conform import conform, nan_as_null, source_file_exprs
from tripstrata.operators.deliveries import get_latest_deliveries
from tripstrata.operators.quality import filter_valid_trips
from tripstrata.operators.unify import unify, union_all
from tripstrata.services import SERVICES, Service

DECLARED_SCHEMAS = {
    **{
        f"{service.name}_trips": f"file_month string, {service.schema}"
        for service in SERVICES
    },
    "load_requests": "request_id bigint, requested_at timestamp_ntz, date_start string,"
    " date_end string, services array<string>",
    "taxi_zones": "location_id bigint, district string, zone_name string, zone_kind string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, as_declared: bool = True
) -> DataFrame:
    """Read a table from the data folder, applying its declared schema if it has one.

    The schema is inferred from the files if `as_declared` is False, and always for update tables.
    """
    reader = spark.read
    if as_declared and table in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[table])
    return reader.parquet(table_path(data_dir, table))


def read_trips(
    spark: SparkSession, data_dir: str, services: Sequence[Service] = SERVICES
) -> DataFrame:
    """Read initial deliveries in the unified schema, replacing NaN with null.

    Invalid and duplicate rows are included.
    """
    return nan_as_null(_read_first_deliveries(spark, data_dir, services))


def read_valid_trips(
    spark: SparkSession, data_dir: str, predicate: str = "true"
) -> DataFrame:
    """Read the trips that pass the quality filter and match a SQL predicate on `file_month`.

    Both filters are applied before any conversion so that they are pushed down to the scan.
    """
    return nan_as_null(
        filter_valid_trips(_read_first_deliveries(spark, data_dir, SERVICES, predicate))
    )


def read_updates(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Read all of a service's updates in the unified schema, including `delivered_at`."""
    updates_df = read_table(spark, data_dir, f"{service.name}_updates")
    return unify(conform(updates_df, service, keep=["delivered_at"]), service)


def read_latest_updates(
    spark: SparkSession, data_dir: str, service: Service
) -> DataFrame:
    """Read the trips from the latest delivery of each month that has updates."""
    return get_latest_deliveries(read_updates(spark, data_dir, service), "month_start")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all deliveries for all services. `delivered_at` is null for initial deliveries."""
    update_dfs = (read_updates(spark, data_dir, service) for service in SERVICES)
    return union_all([read_trips(spark, data_dir), *update_dfs])


def to_trip_schema(df: DataFrame, service: Service) -> DataFrame:
    """Convert a DataFrame with `file_month` and the declared fields to the unified schema."""
    return unify(
        df.selectExpr("* EXCEPT (file_month)", *source_file_exprs(service)), service
    )


def _read_first_deliveries(
    spark: SparkSession,
    data_dir: str,
    services: Sequence[Service],
    predicate: str = "true",
) -> DataFrame:
    return union_all(
        to_trip_schema(
            read_table(spark, data_dir, f"{service.name}_trips").where(predicate),
            service,
        )
        for service in services
    )
