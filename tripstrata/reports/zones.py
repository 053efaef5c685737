"""Demand by pickup zone. Zones can be heavily skewed, so no report needs a zone in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import (
    iso_weekday,
    month_of,
    period_start,
    seconds_between,
)
from tripstrata.functions.numbers import share_of_group
from tripstrata.operators.ordered import percentile, rank_counts, with_next_value


def weekly_demand(valid_df: DataFrame) -> DataFrame:
    """Aggregate trips and mean passengers per pickup zone, weekday (1 is Monday) and hour."""
    return (
        valid_df.where("pulocationid IS NOT NULL")
        .groupBy(
            "pulocationid",
            iso_weekday("pickup_ts").alias("weekday"),
            F.hour("pickup_ts").alias("hour"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.avg("passenger_count").alias("mean_passengers"),
        )
        .withColumn("share_of_zone", share_of_group("trips", "pulocationid"))
    )


def hourly_balance(valid_df: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per zone and clock hour, with net cab inflow since midnight."""
    unpivot_sql = """
        stack(2, pulocationid, pickup_ts, true,
                 dolocationid, dropoff_ts, false) AS (location_id, moment, is_pickup)
    """
    day_window = Window.partitionBy("location_id", F.to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        valid_df.selectExpr(unpivot_sql)
        .where("location_id IS NOT NULL")
        .groupBy("location_id", period_start("moment", "1 hour").alias("hour_start"))
        .agg(
            F.expr("count_if(is_pickup) AS pickups"),
            F.expr("count_if(NOT is_pickup) AS dropoffs"),
        )
        .withColumn("day_balance", F.sum(F.expr("dropoffs - pickups")).over(day_window))
    )


def pickup_gaps(valid_df: DataFrame) -> DataFrame:
    """Compute the exact median and maximum gap between consecutive pickups per zone.

    Pickups outside their file's month are excluded, since a bad timestamp could produce a gap of
    years. Pickups with the same timestamp are aggregated into one row and count as 0-second gaps.
    """
    zone = "pulocationid"
    pickup_counts = (
        valid_df.where(
            F.col(zone).isNotNull() & (month_of("pickup_ts") == F.col("month_start"))
        )
        .groupBy(zone, F.col("pickup_ts").alias("start"))
        .count()
    )
    gap_counts = (
        with_next_value(pickup_counts, [zone], "start")
        .selectExpr(
            zone, "start", "stack(2, start_next, 1L, start, count - 1) AS (end, n)"
        )
        .where("end IS NOT NULL AND n > 0")
        .groupBy(zone, seconds_between("start", "end").alias("seconds"))
        .agg(F.sum("n").alias("n"), F.min("start").alias("start"))
    )
    return (
        rank_counts(gap_counts, [zone], "seconds")
        .groupBy(zone)
        .agg(
            F.sum("n").alias("gaps"),
            percentile("seconds", 50).alias("median_gap_seconds"),
            F.max("seconds").alias("longest_gap_seconds"),
            F.max_by("start", "seconds").alias("longest_gap_start"),
        )
    )
