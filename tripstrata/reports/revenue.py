"""Revenue over time. Window functions run on monthly or daily aggregates, never on trip rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label, month_index, month_of
from tripstrata.functions.numbers import share_of_group, sum_where
from tripstrata.operators.quality import filter_valid_trips
from tripstrata.services import SERVICE_NAMES

# Distance bands are logarithmic: each boundary is about 20% above the previous one.
_BANDS_PER_DOUBLING = 4


def revenue_trend(valid_df: DataFrame) -> DataFrame:
    """Compute revenue per service and pickup month, with month-over-month ratio and YTD total."""
    monthly = valid_df.groupBy("service", month_of("pickup_ts").alias("month")).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    ytd_window = Window.partitionBy("service", F.year("month")).orderBy("month")
    return monthly.select(
        "service",
        month_label("month").alias("pickup_month"),
        "trips",
        "revenue",
        (F.col("revenue") / _previous_month_value("revenue")).alias(
            "ratio_to_previous"
        ),
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
    )


def decompose_mean_change(valid_df: DataFrame) -> DataFrame:
    """Decompose the `change` in each service's mean amount from the previous pickup month.

    Trips are compared within distance bands. `price_effect` comes from price changes within a band
    and `mix_effect` from shifts in the distance distribution; the two sum to the change (Kitagawa
    decomposition). A band present in only one of the two months counts towards `mix_effect`.
    """
    band = F.ceil(_BANDS_PER_DOUBLING * F.log2("trip_distance")).alias("band")
    band_stats = valid_df.groupBy(
        "service", month_of("pickup_ts").alias("month"), band
    ).agg(F.count("*").alias("trips"), F.avg("total_amount").alias("mean_amount"))
    share_sum = F.col("share") + _previous_month_value("share", "band")
    price_change = F.col("mean_amount") - _previous_month_value("mean_amount", "band")
    return (
        band_stats.withColumn("share", share_of_group("trips", "service", "month"))
        .withColumn("price_effect", share_sum / 2 * price_change)
        .groupBy("service", "month")
        .agg(
            F.expr("sum(share * mean_amount) AS mean_amount"),
            F.expr("coalesce(sum(price_effect), 0) AS price_effect"),
        )
        .withColumn(
            "change", F.col("mean_amount") - _previous_month_value("mean_amount")
        )
        .where("change IS NOT NULL")
        .select(
            "service",
            month_label("month").alias("pickup_month"),
            "mean_amount",
            "change",
            "price_effect",
            F.expr("change - price_effect AS mix_effect"),
        )
    )


def daily_series(
    trips: DataFrame, services: Sequence[str] = SERVICE_NAMES
) -> DataFrame:
    """Compute valid trips, revenue and a seven-day moving average of trips per service and day.

    Days without valid trips are zero-filled. The calendar spans the first to the last file month
    in the unfiltered `trips`, so a missing file shows as zeros and a bad timestamp can't extend
    the series.
    """
    calendar = (
        trips.selectExpr(
            "min(month_start) AS first", "last_day(max(month_start)) AS last"
        )
        .selectExpr("first", "explode(sequence(0, date_diff(last, first))) AS days")
        .select(
            F.explode(F.lit(list(services))).alias("service"),
            F.date_add("first", "days").alias("pickup_date"),
        )
    )
    daily = (
        filter_valid_trips(trips)
        .groupBy("service", F.to_date("pickup_ts").alias("pickup_date"))
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    rolling_window = (
        Window.partitionBy("service").orderBy("pickup_date").rowsBetween(-6, 0)
    )
    return (
        calendar.join(daily, ["service", "pickup_date"], "left")
        .fillna(0, ["trips", "revenue"])
        .withColumn("mean_trips_7d", F.avg("trips").over(rolling_window))
    )


def payment_mix(valid_df: DataFrame) -> DataFrame:
    """Aggregate trips, mean amount and tips per service, pickup month and payment type.

    Payment types are grouped into 'card', 'cash' and 'other'.
    """
    payment = F.expr(
        "CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' ELSE 'other' END"
    )
    is_tipped = F.col("tip_amount") > 0
    group_cols = (
        "service",
        month_of("pickup_ts").alias("month"),
        payment.alias("payment"),
    )
    payment_stats = valid_df.groupBy(*group_cols).agg(
        F.count("*").alias("trips"),
        F.avg("total_amount").alias("mean_amount"),
        F.count_if(is_tipped).alias("tipped_trips"),
        (sum_where("tip_amount", is_tipped) / F.sum("total_amount")).alias("tip_share"),
    )
    return payment_stats.select(
        "service",
        month_label("month").alias("pickup_month"),
        "payment",
        "trips",
        share_of_group("trips", "service", "month").alias("trip_share"),
        "mean_amount",
        "tipped_trips",
        "tip_share",
    )


def _previous_month_value(column: str, *partition_cols: str) -> Column:
    """Return the service's value for the previous calendar month, or null if it has no row."""
    window = Window.partitionBy("service", *partition_cols).orderBy(
        month_index("month")
    )
    return F.sum(column).over(window.rangeBetween(-1, -1))
