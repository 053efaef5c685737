"""Data quality rules: a valid trip has passengers, a positive total and both timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark treats NaN as greater than any number, so `> 0` alone would not exclude it.
_HAS_PASSENGERS = "passenger_count > 0 AND NOT isnan(passenger_count)"
_IS_PAID = """
    total_amount > 0 AND NOT isnan(total_amount)
    AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
"""

# All rejection reasons and their conditions, in reporting order.
_REJECTION_RULES = {
    "passengers_missing": "passenger_count IS NULL OR isnan(passenger_count)",
    "passengers_not_positive": "passenger_count <= 0",
    "amount_missing": "total_amount IS NULL OR isnan(total_amount)",
    "amount_not_positive": "total_amount <= 0",
    "pickup_missing": "pickup_ts IS NULL",
    "dropoff_missing": "dropoff_ts IS NULL",
}


def filter_valid_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips. Filtering on untransformed columns allows Parquet predicate pushdown."""
    return trips.where(f"{_HAS_PASSENGERS} AND {_IS_PAID}")


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a positive total and both timestamps, regardless of passenger count."""
    return trips.where(_IS_PAID)


def recorded_passengers() -> Column:
    """Return the passenger count if it is valid, otherwise null."""
    return F.expr(f"IF({_HAS_PASSENGERS}, passenger_count, NULL)")


def fails_validation(*reasons: str) -> Column:
    """Return whether a trip is rejected for any of `reasons` (all by default). Never null."""
    conditions = " OR ".join(
        f"({_REJECTION_RULES[reason]})" for reason in reasons or _REJECTION_RULES
    )
    return F.expr(f"coalesce({conditions}, false)")


def get_rejected_trips(trips: DataFrame) -> DataFrame:
    """Return the trips that `filter_valid_trips` drops, with all `reasons`, comma-separated."""
    reasons = (
        F.when(F.expr(condition), reason)
        for reason, condition in _REJECTION_RULES.items()
    )
    return trips.where(fails_validation()).withColumn(
        "reasons", F.concat_ws(",", *reasons)
    )
