"""Breakdowns of the two indicators: mean trip amount and mean passenger count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import is_weekend, month_label, month_of

_GROUP_SIZES = {
    "share_one": "passenger_count <= 1",
    "share_two": "passenger_count > 1 AND passenger_count <= 2",
    "share_three_four": "passenger_count > 2 AND passenger_count <= 4",
    "share_more": "passenger_count > 4",
}


def indicator_cube(valid_df: DataFrame) -> DataFrame:
    """Build a cube of mean amount and passenger count by service, pickup month and pickup hour.

    Subtotals are labelled 'all'. Trips are pre-aggregated to the finest grain, so the cube doesn't
    expand each trip into eight rows.
    """
    dimensions = ["service", "pickup_month", "pickup_hour"]
    pre_aggregated = valid_df.groupBy(
        "service",
        month_of("pickup_ts").alias("month"),
        F.hour("pickup_ts").alias("hour"),
    ).agg(
        F.count("*").alias("n"),
        F.sum("total_amount").alias("amount"),
        F.sum("passenger_count").alias("passengers"),
    )
    labels = {
        "pickup_month": month_label("month"),
        "pickup_hour": F.format_string("%02d", "hour"),
    }
    return (
        pre_aggregated.withColumns(labels)
        .cube(*dimensions)
        .agg(
            F.expr("sum(n) AS trips"),
            F.expr("sum(amount) / sum(n) AS mean_amount"),
            F.expr("sum(passengers) / sum(n) AS mean_passengers"),
        )
        .fillna("all", dimensions)
    )


def group_sizes(valid_df: DataFrame) -> DataFrame:
    """Compute trip shares by passenger group size per pickup hour, for weekdays and weekends."""
    shares = (
        f"count_if({cond}) / count(*) AS {name}" for name, cond in _GROUP_SIZES.items()
    )
    return valid_df.groupBy(
        is_weekend("pickup_ts").alias("weekend"), F.hour("pickup_ts").alias("hour")
    ).agg(F.count("*").alias("trips"), *map(F.expr, shares))
