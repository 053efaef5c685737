"""Deduplicate repeated deliveries of the same month or trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import to_micros
from tripstrata.operators.joins import with_group_max
from tripstrata.operators.quality import fails_validation
from tripstrata.operators.unify import FILE

# Columns that identify a delivery. `delivered_at` is null for a month's initial delivery.
DELIVERY_KEY = (*FILE, "delivered_at")


def count_deliveries(trips: DataFrame) -> DataFrame:
    """Count total rows (`raw_rows`) and valid trips (`kept_trips`) per delivery."""
    counts = F.count("*").alias("raw_rows"), F.count_if(~fails_validation()).alias(
        "kept_trips"
    )
    return trips.groupBy(*DELIVERY_KEY).agg(*counts)


def get_latest_deliveries(
    deliveries: DataFrame, month_col: str = "file_month"
) -> DataFrame:
    """Return the rows with the latest `delivered_at` for each month.

    The broadcast side has one row per month (at most 120,000 with four-digit years), so the input
    rows are never shuffled.
    """
    latest_df = deliveries.groupBy(month_col).agg(
        F.max("delivered_at").alias("delivered_at")
    )
    return deliveries.join(
        F.broadcast(latest_df), [month_col, "delivered_at"], "left_semi"
    )


def merge_by_key(
    existing_df: DataFrame, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `incoming_df` into `existing_df`, keeping all rows of each key's latest delivery.

    Existing rows without `delivered_at` are treated as oldest, and key matching is null-safe.
    A replayed delivery replaces its existing rows, so the merge is idempotent and
    order-independent.
    """
    rank = 2 * to_micros("delivered_at")
    combined_df = existing_df.withColumn("rank", rank).unionByName(
        incoming_df.withColumn("rank", rank + 1), allowMissingColumns=True
    )
    return (
        with_group_max(combined_df, key_cols, "rank")
        .where("rank <=> rank_max")
        .drop("rank", "rank_max")
    )
