"""Data quality metrics for each monthly file and distribution drift between consecutive files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label, month_index, month_of
from tripstrata.functions.numbers import share_of_group, sum_where
from tripstrata.operators.ordered import with_running_totals
from tripstrata.operators.quality import fails_validation
from tripstrata.operators.unify import FILE
from tripstrata.session import checkpoint

DRIFT_MEASURES = ("total_amount", "trip_distance", "passenger_count")


def count_rule_failures(trips: DataFrame) -> DataFrame:
    """Count quality rule failures and sum the rejected charges per file and meter vendor."""
    return trips.groupBy(*FILE, "vendor_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(
            fails_validation("passengers_missing", "passengers_not_positive")
        ).alias("bad_passengers"),
        F.count_if(fails_validation("amount_missing", "amount_not_positive")).alias(
            "bad_amount"
        ),
        F.count_if(fails_validation("pickup_missing", "dropoff_missing")).alias(
            "bad_times"
        ),
        F.count_if(~fails_validation()).alias("kept"),
        (F.count_if(~fails_validation()) / F.count("*")).alias("kept_share"),
        sum_where(
            "total_amount", fails_validation() & (F.col("total_amount") > 0)
        ).alias("lost_amount"),
    )


def compute_pickup_month_distribution(valid_trips: DataFrame) -> DataFrame:
    """Count trips per file and pickup month, with their share of the file and of the month."""
    counts = valid_trips.groupBy(*FILE, month_of("pickup_ts").alias("month")).agg(
        F.count("*").alias("trips")
    )
    return counts.select(
        "service",
        month_label("month_start").alias("file_month"),
        month_label("month").alias("pickup_month"),
        (month_index("month_start") - month_index("month")).alias("months_late"),
        "trips",
        share_of_group("trips", *FILE).alias("share_of_file"),
        share_of_group("trips", "service", "month").alias("share_of_month"),
    )


def compute_distribution_drift(
    valid_trips: DataFrame, measures: Sequence[str] = DRIFT_MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance (`max_gap`) between consecutive files.

    This is the maximum absolute difference between the two files' empirical CDFs. The trips are
    scanned once and aggregated into value counts, which all later steps use. The lookup of each
    file's previous and next month is broadcast, as it has only one row per file and measure.
    """
    series_keys = ["service", "measure"]
    counts = checkpoint(
        valid_trips.unpivot(list(FILE), list(measures), "measure", "value")
        .where("value IS NOT NULL")
        .groupBy(*series_keys, "month_start", "value")
        .count()
    )
    month_window = Window.partitionBy(*series_keys).orderBy("month_start")
    adjacent_months = (
        counts.select(*series_keys, "month_start")
        .distinct()
        .withColumn("before", F.lag("month_start").over(month_window))
        .withColumn("after", F.lead("month_start").over(month_window))
    )
    month_pairs_sql = """
        stack(2, before, month_start, 0L, count,
                 month_start, after, count, 0L) AS (old_month, new_month, old, new)
    """
    comparison_keys = [*series_keys, "old_month", "new_month"]
    paired_counts = (
        counts.join(F.broadcast(adjacent_months), [*series_keys, "month_start"])
        .selectExpr(*series_keys, "value", month_pairs_sql)
        .where("old_month IS NOT NULL AND new_month IS NOT NULL")
        .groupBy(*comparison_keys, "value")
        .agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    )
    return (
        with_running_totals(paired_counts, comparison_keys, "value", ["old", "new"])
        .groupBy(*comparison_keys)
        .agg(
            F.expr("sum(new) AS value_count"),
            F.expr(
                "max(abs(new_so_far / new_total - old_so_far / old_total)) AS max_gap"
            ),
        )
        .select(
            *series_keys,
            month_label("new_month").alias("file_month"),
            month_label("old_month").alias("previous_month"),
            "value_count",
            "max_gap",
        )
    )
