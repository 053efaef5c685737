"""Streaming aggregations that also update earlier periods when late data arrives.

State has one entry per period and service or district, so it grows with the time range rather than
with the number of trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_of, period_start
from tripstrata.operators.indicators import round_mean
from tripstrata.operators.quality import filter_valid_trips
from tripstrata.operators.zones import with_zone
from tripstrata.session import checkpoint
from tripstrata.sources.catalog import Table
from tripstrata.sources.lake import Lake
from tripstrata.streaming.arrivals import process_available_files


def maintain_monthly_mean_amount(lake: Lake, trips: DataFrame) -> Table:
    """Keep trips and mean total per pickup month and service in `live_monthly_mean_amount`."""
    monthly_agg = (
        filter_valid_trips(trips)
        .groupBy(month_of("pickup_ts").alias("month_start"), "service")
        .agg(
            F.count("*").alias("trips"),
            round_mean(F.avg("total_amount")).alias("mean_amount"),
        )
    )
    return _write_streaming_aggregate(
        lake, "live_monthly_mean_amount", monthly_agg, "month_start", ["service"]
    )


def maintain_hourly_passengers(lake: Lake, trips: DataFrame) -> Table:
    """Keep trips and mean passengers per clock hour in `live_hourly_passengers`."""
    hourly_agg = (
        filter_valid_trips(trips)
        .groupBy(period_start("pickup_ts", "1 hour").alias("hour_start"))
        .agg(
            F.count("*").alias("trips"),
            F.avg("passenger_count").alias("mean_passengers"),
        )
    )
    return _write_streaming_aggregate(
        lake, "live_hourly_passengers", hourly_agg, "hour_start"
    )


def maintain_district_demand(lake: Lake, trips: DataFrame, zones: DataFrame) -> Table:
    """Update `live_district_demand`: pickup count and revenue per district.

    Uses one-hour windows that slide every 15 minutes, so each pickup falls into four windows.
    """
    windowed_agg = (
        with_zone(filter_valid_trips(trips), zones, "pulocationid", "from")
        .groupBy("from_district", F.window("pickup_ts", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .selectExpr(
            "from_district AS district",
            "window.start AS window_start",
            "trips",
            "revenue",
        )
    )
    return _write_streaming_aggregate(
        lake, "live_district_demand", windowed_agg, "window_start", ["district"]
    )


def upsert(table: Table, updates: DataFrame, key_cols: Sequence[str]) -> None:
    """Upsert `updates` into `table` on `key_cols`, rewriting only the affected partitions."""
    if table.partitions():
        updates = checkpoint(updates)
        unchanged = table.read_partitions_of(updates).join(
            updates, list(key_cols), "left_anti"
        )
        updates = updates.unionByName(unchanged)
    table.overwrite(updates.repartition(*table.partition_by))


def _write_streaming_aggregate(
    lake: Lake,
    name: str,
    agg_df: DataFrame,
    period_col: str,
    extra_key_cols: Sequence[str] = (),
) -> Table:
    """Write a streaming aggregate to a trusted table partitioned by `year`.

    Each micro-batch emits the new aggregates for the keys it changed. These are full values rather
    than deltas, so replaying a batch after a failure is idempotent.
    """
    table = Table(lake.trusted, name, ["year"])
    df = agg_df.withColumn("year", F.year(period_col))
    table.create(df.dtypes)
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda updates, _: upsert(table, updates, [period_col, *extra_key_cols])
    )
    return process_available_files(lake, table, writer)
