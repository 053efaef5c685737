"""Audits of redelivered months: the coverage of each delivery and the changes it introduces.

A delivery is keyed by service, month and `delivered_at`, which is null for the initial delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label, month_of
from tripstrata.functions.numbers import sum_where
from tripstrata.operators.deliveries import DELIVERY_KEY
from tripstrata.operators.joins import materialize_lookup
from tripstrata.operators.quality import filter_valid_trips
from tripstrata.operators.unify import FILE, union_all
from tripstrata.session import checkpoint


def diff_deliveries(initial: DataFrame, updates: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows between each redelivery and the previous delivery.

    `initial` holds the initial deliveries; `updates` has the same columns plus `delivered_at`.
    Each row is counted as new in its own delivery and as old in the next one, so a single
    aggregation compares all consecutive pairs without a row-to-row join. Months that were never
    redelivered are not shuffled.
    """
    delivery_window = Window.partitionBy(*FILE).orderBy("delivered_at")
    successors = materialize_lookup(
        updates.select(*DELIVERY_KEY)
        .distinct()
        .select(
            *DELIVERY_KEY, F.lag("delivered_at").over(delivery_window).alias("replaces")
        )
    )
    join_condition = F.expr(
        "old.service = next.service AND old.month_start = next.month_start"
        " AND old.delivered_at <=> next.replaces"
    )
    old_rows = (
        union_all([initial, updates])
        .alias("old")
        .join(successors.alias("next"), join_condition)
        .selectExpr(*(f"old.{name}" for name in initial.columns), "next.delivered_at")
    )
    tagged_dfs = [
        old_rows.withColumn("is_new", F.lit(False)),
        updates.withColumn("is_new", F.lit(True)),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*initial.columns, "delivered_at")
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.expr("sum(old) AS old_rows"),
            F.expr("sum(new) AS new_rows"),
            F.expr("sum(least(old, new)) AS unchanged"),
        )
        .selectExpr(
            "*", "old_rows - unchanged AS removed", "new_rows - unchanged AS added"
        )
    )


def compute_day_coverage(deliveries: DataFrame) -> DataFrame:
    """Count the days without pickups in each delivery's month.

    `empty_days` is the total, `longest_gap_days` is the longest consecutive run, which indicates
    an outage, and `empty_days_at_end` indicates a truncated file. Neither check needs another
    delivery to compare against.
    """
    day = F.when(
        month_of("pickup_ts") == F.col("month_start"), F.day("pickup_ts")
    ).otherwise(0)
    day_window = Window.partitionBy(*DELIVERY_KEY).orderBy("day")
    days_in_month = F.day(F.last_day("month_start"))
    trailing_empty_days = days_in_month - F.max("day")
    return (
        deliveries.groupBy(*DELIVERY_KEY, day.alias("day"))
        .count()
        .withColumn("gap", F.col("day") - F.lag("day", default=0).over(day_window) - 1)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            (days_in_month - F.count_if(F.col("day") > 0))
            .cast("int")
            .alias("empty_days"),
            F.greatest(F.max("gap"), trailing_empty_days).alias("longest_gap_days"),
            trailing_empty_days.alias("empty_days_at_end"),
        )
    )


def compute_restatements(deliveries: DataFrame) -> DataFrame:
    """Compute each pickup month's trip count and mean amount as of every load that affected it.

    `as_of` is the `delivered_at` of the reload, or null for the initial load. As in the refined
    table, a delivery replaces the previous file only if it has valid trips. The trips are scanned
    once and aggregated by delivery and pickup month. Each mean is recomputed from the totals in
    effect at that time, so an extreme amount leaves no rounding error once its file is replaced.
    """
    delivery_window = Window.partitionBy(*FILE).orderBy("delivered_at")
    next_delivery_window = (
        Window.partitionBy(*FILE).orderBy("number").rangeBetween(1, 1)
    )
    totals = checkpoint(
        filter_valid_trips(deliveries)
        .groupBy(*DELIVERY_KEY, month_of("pickup_ts").alias("month"))
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("amount"))
        .withColumn("number", F.dense_rank().over(delivery_window))
        .withColumn("replaced_at", F.min("delivered_at").over(next_delivery_window))
    )
    change_times = F.array("delivered_at", F.coalesce("replaced_at", "delivered_at"))
    as_of_times = totals.select(
        "service", "month", F.explode(change_times).alias("as_of")
    ).distinct()
    is_effective = F.expr(
        "(delivered_at IS NULL OR delivered_at <= as_of) AND (replaced_at <= as_of) IS NOT TRUE"
    )
    trip_count, amount_sum = (
        sum_where(name, is_effective) for name in ("trips", "amount")
    )
    return (
        as_of_times.join(totals, ["service", "month"])
        .groupBy("service", month_label("month").alias("pickup_month"), "as_of")
        .agg(
            trip_count.alias("trips"),
            F.try_divide(amount_sum, trip_count).alias("mean_amount"),
        )
    )
