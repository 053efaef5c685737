"""Trip duration and fleet utilization reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import (
    from_micros,
    period_start,
    seconds_between,
    to_micros,
)
from tripstrata.operators.ordered import percentile, rank_values

_HAS_POSITIVE_DURATION = "dropoff_ts > pickup_ts"
_MICROS_PER_HOUR = 3600 * 10**6


def duration_percentiles(
    kept: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact, interpolated percentiles of positive durations per service and pickup hour."""
    group_cols = ["service", "hour"]
    durations = kept.where(_HAS_POSITIVE_DURATION).select(
        "service",
        F.hour("pickup_ts").alias("hour"),
        seconds_between("pickup_ts", "dropoff_ts").alias("seconds"),
    )
    return (
        rank_values(durations, group_cols, "seconds")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("trips"),
            *(percentile("seconds", p).alias(f"p{p}_seconds") for p in percentiles),
        )
    )


def daily_peak_concurrency(kept: DataFrame) -> DataFrame:
    """Compute peak concurrent trips per service and day, and when the peak was first reached.

    Concurrency is a running total of pickups (+1) and drop-offs (-1), measured at pickup times.
    Each period is summarized by its net `change` and its `peak` relative to its starting level.
    Timestamps are rolled up to seconds and then days, which limits each window partition to a
    million microseconds or 86,400 seconds, regardless of trip volume.
    """
    deltas = (
        kept.where(_HAS_POSITIVE_DURATION)
        .selectExpr(
            "service", "stack(2, pickup_ts, 1, dropoff_ts, -1) AS (start, step)"
        )
        .groupBy("service", "start")
        .agg(
            F.expr("sum(step) AS change"),
            F.expr("IF(max(step) > 0, sum(step), NULL) AS peak"),
        )
        .withColumn("peak_at", F.col("start"))
    )
    daily = _merge_periods(_merge_periods(deltas, "1 second"), "1 day")
    return daily.select(
        "service",
        F.to_date("start").alias("pickup_date"),
        _peak_within("service").alias("peak_trips"),
        "peak_at",
    ).where("peak_trips IS NOT NULL")


def occupied_time(kept: DataFrame) -> DataFrame:
    """Aggregate trips, occupied seconds and earnings per service and clock hour.

    A trip's amount is prorated by the time it spends in each hour. Trips longer than a day are
    excluded as meter faults, so a trip explodes into at most 25 hourly buckets.
    """
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    buckets = F.sequence(
        start - F.pmod(start, _MICROS_PER_HOUR), end - 1, F.lit(_MICROS_PER_HOUR)
    )
    overlap = F.least(end, hour + _MICROS_PER_HOUR) - F.greatest(start, hour)
    return (
        kept.where(_HAS_POSITIVE_DURATION)
        .withColumns({"start": to_micros("pickup_ts"), "end": to_micros("dropoff_ts")})
        .withColumn(
            "hour", F.explode(F.when(end - start <= 24 * _MICROS_PER_HOUR, buckets))
        )
        .groupBy("service", hour.alias("hour_start"))
        .agg(
            F.count("*").alias("trips"),
            F.sum(overlap / 1e6).alias("occupied_seconds"),
            F.sum(F.col("total_amount") * (overlap / (end - start))).alias(
                "earned_amount"
            ),
        )
        .withColumn("hour_start", from_micros(F.col("hour_start")))
    )


def _merge_periods(periods: DataFrame, length: str) -> DataFrame:
    """Roll up `periods` into longer periods of `length`. `peak` is null if there are no pickups."""
    first_peak_sql = (
        "min_by(peak_at, struct(-peak, peak_at)) FILTER (WHERE peak IS NOT NULL)"
    )
    return (
        periods.withColumn("period", period_start("start", length))
        .withColumn("peak", _peak_within("service", "period"))
        .groupBy("service", F.col("period").alias("start"))
        .agg(
            F.sum("change").alias("change"),
            F.max("peak").alias("peak"),
            F.expr(first_peak_sql).alias("peak_at"),
        )
    )


def _peak_within(*keys: str) -> Column:
    """Return a period's peak relative to the level at the start of its window partition."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.col("peak") + F.zeroifnull(F.sum("change").over(window))
