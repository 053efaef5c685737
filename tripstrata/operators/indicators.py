"""Aggregate refined trips for the two published indicators and the two business queries.

Months and hours come from the pickup time, not the source file, so late-arriving rows count in the
month the trip took place. As a result, these queries can't prune partitions on `month_start`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label, month_of, within_months


def round_mean(mean: Column) -> Column:
    """Round a mean half-up to two decimal places for publication."""
    return F.round(mean, 2)


def monthly_mean_amount(refined_trips: DataFrame) -> DataFrame:
    """Return the mean total amount per pickup month (`month_start`) and service."""
    return refined_trips.groupBy(
        month_of("pickup_ts").alias("month_start"), "service"
    ).agg(round_mean(F.avg("total_amount")).alias("mean_amount"))


def hourly_mean_passengers(refined_trips: DataFrame) -> DataFrame:
    """Return the mean passenger count per hour of day across all services and dates."""
    return refined_trips.groupBy(F.col("pickup_hour").alias("hour")).agg(
        round_mean(F.avg("passenger_count")).alias("mean_passengers")
    )


def union_indicators(monthly_df: DataFrame, hourly_df: DataFrame) -> DataFrame:
    """Union both indicators in long format: `indicator`, `period`, `service` and `mean_value`."""
    amounts = monthly_df.select(
        F.lit("monthly_mean_amount"),
        month_label("month_start"),
        "service",
        "mean_amount",
    )
    passengers = hourly_df.selectExpr(
        "'hourly_mean_passengers'",
        "format_string('%02d', hour)",
        "'all'",
        "mean_passengers",
    )
    return amounts.union(passengers).toDF(
        "indicator", "period", "service", "mean_value"
    )


def mean_amount_by_month(
    refined_trips: DataFrame, service: str, first_month: str, last_month: str
) -> DataFrame:
    """Return a service's mean total amount for each pickup month in a range, sorted by month."""
    filtered_trips = refined_trips.where(
        (F.col("service") == service)
        & within_months("pickup_ts", first_month, last_month)
    )
    return (
        monthly_mean_amount(filtered_trips)
        .select(month_label("month_start").alias("month"), "mean_amount")
        .orderBy("month")
    )


def passengers_by_hour(refined_trips: DataFrame, month: str) -> DataFrame:
    """Return mean passengers and trip count per hour of day in a pickup month, sorted by hour."""
    return (
        refined_trips.where(within_months("pickup_ts", month, month))
        .groupBy(F.col("pickup_hour").cast("bigint").alias("hour"))
        .agg(
            round_mean(F.avg("passenger_count")).alias("mean_passengers"),
            F.count("*").alias("trips"),
        )
        .orderBy("hour")
    )
