"""Forecast hourly trip counts per service for a given month."""

from __future__ import annotations

import calendar
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_of, period_start
from tripstrata.months import first_day
from tripstrata.services import SERVICE_NAMES
from tripstrata.session import checkpoint

_SLOT_KEY = ["service", "weekday", "hour"]
_LEVEL_WINDOW_DAYS = 28

# Trip count at which a weekday's own hourly profile and the pooled profile have equal weight.
_WEEKDAY_PRIOR_WEIGHT = 1000


def forecast_demand(
    valid_trips: DataFrame, month: str, services: Sequence[str] = SERVICE_NAMES
) -> DataFrame:
    """Return `predicted_trips` and `actual_trips` per service and wall-clock hour of `month`.

    The forecast is the recent weekly trip volume multiplied by the typical share of that hour of
    the week. Training uses only trips whose file month and pickup time both precede `month`. Trips
    are scanned once and aggregated by hour, so later steps scale only with the date range.
    """
    start = first_day(month)
    is_training = (
        f"month_start < DATE '{start}' AND pickup_ts < TIMESTAMP_NTZ '{start}'"
    )
    in_file_month = F.expr(is_training) & (
        month_of("pickup_ts") == F.col("month_start")
    )
    hourly_counts = checkpoint(
        valid_trips.groupBy(
            "service", period_start("pickup_ts", "1 hour").alias("hour_start")
        ).agg(
            F.expr("count(*) AS actual_trips"),
            F.expr(f"count_if({is_training}) AS known_trips"),
            F.bool_or(in_file_month).alias("has_file"),
        )
    )
    forecast_hours = _with_slot(
        valid_trips.sparkSession.range(
            24 * calendar.monthrange(start.year, start.month)[1]
        ).select(
            F.explode(F.lit(list(services))).alias("service"),
            F.expr(f"TIMESTAMP_NTZ '{start}' + INTERVAL 1 HOUR * id AS hour_start"),
        )
    )
    history = _replace_outlier_counts(_with_slot(_build_hourly_history(hourly_counts)))
    return (
        forecast_hours.join(hourly_counts, ["service", "hour_start"], "left")
        .join(_estimate_hourly_shares(history, forecast_hours), _SLOT_KEY, "left")
        .join(_estimate_daily_trips(history), ["service", "weekday"], "left")
        .selectExpr(
            "service",
            "hour_start",
            "coalesce(actual_trips, 0) AS actual_trips",
            "coalesce(day_trips * hour_share, 0) AS predicted_trips",
        )
    )


def _with_slot(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "weekday(hour_start) AS weekday", "hour(hour_start) AS hour"
    )


def _build_hourly_history(hourly_counts: DataFrame) -> DataFrame:
    """Return zero-filled hourly `known_trips` for each month that has a source file.

    Other months contain only trips with incorrect timestamps, which do not reflect demand.
    """
    hour_offsets = F.sequence(F.lit(0), 24 * F.day(F.last_day("month")) - 1)
    return (
        hourly_counts.where("has_file")
        .select("service", month_of("hour_start").alias("month"))
        .distinct()
        .withColumn("step", F.explode(hour_offsets))
        .selectExpr(
            "service", "to_timestamp_ntz(month) + INTERVAL 1 HOUR * step AS hour_start"
        )
        .join(hourly_counts, ["service", "hour_start"], "left")
        .fillna(0, "known_trips")
    )


def _replace_outlier_counts(history: DataFrame) -> DataFrame:
    """Add `trips`: `known_trips` with outages and spikes replaced by the hour-of-week median.

    The median is 0 for sparse data, so counts within normal variation of it are left unchanged.
    """
    observed = F.col("known_trips")
    median = F.median(observed).over(Window.partitionBy(*_SLOT_KEY))
    is_inlier = F.abs(observed - median) <= median / 2 + 4 * F.sqrt(median + 1)
    return history.withColumn("trips", F.when(is_inlier, observed).otherwise(median))


def _estimate_hourly_shares(history: DataFrame, forecast_hours: DataFrame) -> DataFrame:
    """Estimate hourly shares per weekday, shrunk towards the pooled workday or weekend profile."""
    slot_counts = (
        history.select(*_SLOT_KEY, "trips")
        .unionByName(forecast_hours.selectExpr(*_SLOT_KEY, "0.05 AS trips"))
        .groupBy(*_SLOT_KEY)
        .agg(F.sum("trips").alias("trips"))
    )

    def sum_trips(*cols: str):
        return F.sum("trips").over(
            Window.partitionBy("service", F.expr("weekday < 5"), *cols)
        )

    prior_share = sum_trips("hour") / sum_trips()
    share = (F.col("trips") + _WEEKDAY_PRIOR_WEIGHT * prior_share) / (
        sum_trips("weekday") + _WEEKDAY_PRIOR_WEIGHT
    )
    return slot_counts.select(*_SLOT_KEY, share.alias("hour_share"))


def _estimate_daily_trips(history: DataFrame) -> DataFrame:
    """Estimate the trip count for each weekday, using a median level to be robust to outages."""
    service_window = Window.partitionBy("service")
    daily_counts = (
        history.groupBy("service", "weekday", F.to_date("hour_start").alias("day"))
        .agg(F.sum("trips").alias("trips"), F.sum("known_trips").alias("known_trips"))
        .withColumn("age", F.row_number().over(service_window.orderBy(F.desc("day"))))
        .withColumn(
            "usual", F.avg("trips").over(Window.partitionBy("service", "weekday"))
        )
    )
    recent_ratio = F.when(
        F.col("age") <= _LEVEL_WINDOW_DAYS, F.try_divide("known_trips", "usual")
    )
    return (
        daily_counts.withColumn("level", F.median(recent_ratio).over(service_window))
        .groupBy("service", "weekday")
        .agg(F.expr("max(level * usual) AS day_trips"))
    )
