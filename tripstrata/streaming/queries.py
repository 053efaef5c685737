"""Streaming queries over the tables in a data folder. Each reads back and returns its output table.

If `lake` is given, the query resumes from the checkpoint stored there. Otherwise it starts from
the beginning in a scratch lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.services import SERVICES, YELLOW
from tripstrata.sources.data_folder import read_table, table_path
from tripstrata.sources.lake import Lake
from tripstrata.streaming import deliveries, indicators, trips
from tripstrata.streaming.arrivals import read_file_stream, read_trip_stream


def stream_refine_trips(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Refine each trip exactly once as files arrive."""
    lake = lake or Lake.scratch(spark)
    stream = _trip_stream(spark, data_dir)
    return trips.refine_trip_stream(lake, stream).read()


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Deduplicate trips, regardless of how late a duplicate arrives."""
    lake = lake or Lake.scratch(spark)
    stream = _trip_stream(spark, data_dir)
    return (
        trips.deduplicate_trip_stream(lake, stream).read().select(*trips.TRIP_DEDUP_KEY)
    )


def stream_monthly_mean_amount(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update the monthly mean amount as trips arrive."""
    lake = lake or Lake.scratch(spark)
    stream = _trip_stream(spark, data_dir)
    return indicators.maintain_monthly_mean_amount(lake, stream).read().drop("year")


def stream_hourly_passengers(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update the hourly trip count and mean passenger count as trips arrive."""
    lake = lake or Lake.scratch(spark)
    stream = _trip_stream(spark, data_dir)
    return indicators.maintain_hourly_passengers(lake, stream).read().drop("year")


def stream_district_demand(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate pickups and revenue per district over one-hour windows sliding every 15 minutes."""
    lake = lake or Lake.scratch(spark)
    stream = _trip_stream(spark, data_dir)
    zones = read_table(spark, data_dir, "taxi_zones")
    return indicators.maintain_district_demand(lake, stream, zones).read().drop("year")


def stream_apply_deliveries(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Keep the latest yellow taxi delivery for each month and summarise the resulting table."""
    schema = read_table(spark, data_dir, "yellow_updates").schema
    stream = read_file_stream(spark, table_path(data_dir, "yellow_updates"), schema)
    table = deliveries.apply_deliveries(lake or Lake.scratch(spark), stream, YELLOW)
    return (
        table.read()
        .groupBy("month_start", "delivered_at")
        .agg(F.count("*").alias("row_count"), F.sum("total_amount").alias("amount_sum"))
    )


def _trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = {
        service: table_path(data_dir, f"{service.name}_trips") for service in SERVICES
    }
    return read_trip_stream(spark, paths)
