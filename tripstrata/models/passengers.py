"""Impute passenger counts for paid trips so that trips without a count need not be dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import is_weekend
from tripstrata.models.linear import (
    LinearModel,
    constant_model,
    daily_fourier_terms,
    fit_linear,
)
from tripstrata.months import first_day
from tripstrata.operators.joins import materialize_lookup
from tripstrata.operators.quality import filter_paid_trips, recorded_passengers
from tripstrata.operators.zones import with_both_zones
from tripstrata.services import SERVICE_NAMES
from tripstrata.session import checkpoint

_FEATURES = ["service", "vendor_id", "is_weekend", "hour", "serves_airport"]
_TERMS = [
    *daily_fourier_terms("hour", 2),
    *(f"IF(is_weekend, {term}, 0)" for term in ["1", *daily_fourier_terms("hour", 1)]),
    *(f"service = '{name}'" for name in SERVICE_NAMES[1:]),
    "serves_airport",
]

# Trip count at which a meter vendor's mean residual is shrunk by half.
_VENDOR_PRIOR_WEIGHT = 20
_MIN_ESTIMATE = 0.1


def with_expected_passengers(
    trips: DataFrame, zones: DataFrame, cutoff_month: str
) -> DataFrame:
    """Return trips with a positive total and both timestamps, adding two passenger columns.

    `recorded_passengers` is the passenger count if positive. `expected_passengers` is the mean for
    similar trips, fitted on files before `cutoff_month`. Counts are higher at night, on weekends
    and at airports, and vary by service and meter vendor.
    """
    paid_trips = filter_paid_trips(trips).withColumn(
        "recorded_passengers", recorded_passengers()
    )
    features_df = with_both_zones(paid_trips, zones).withColumns(
        {
            "is_weekend": is_weekend("pickup_ts"),
            "hour": F.hour("pickup_ts"),
            "serves_airport": F.expr("from_airport OR to_airport"),
        }
    )
    model, vendor_effects = _fit_passenger_model(
        features_df.where(F.col("month_start") < first_day(cutoff_month))
    )
    joined_df = features_df.join(
        vendor_effects, F.expr("vendor_id <=> known_vendor"), "left"
    )
    expected = F.greatest(
        model.prediction() + F.zeroifnull("deviation"), F.lit(_MIN_ESTIMATE)
    )
    return joined_df.select(*paid_trips.columns, expected.alias("expected_passengers"))


def _fit_passenger_model(train_df: DataFrame) -> tuple[LinearModel, DataFrame]:
    """Return a model pooled across vendors and each `known_vendor`'s `deviation` from it."""
    aggregated_df = checkpoint(
        train_df.where("recorded_passengers < double('inf')")
        .groupBy(*_FEATURES)
        .agg(F.avg("recorded_passengers").alias("target"), F.count("*").alias("weight"))
    )
    (num_trips,) = aggregated_df.agg(F.sum("weight")).first()
    # Regularize small samples more strongly to keep estimates near the overall mean.
    model = (
        fit_linear(aggregated_df, _TERMS, ridge=1e-4 + 100 / num_trips)
        if num_trips
        else constant_model(1)
    )
    residual_sum = F.sum(F.col("weight") * (F.col("target") - model.prediction()))
    vendor_effects = aggregated_df.groupBy(
        F.col("vendor_id").alias("known_vendor")
    ).agg((residual_sum / (F.sum("weight") + _VENDOR_PRIOR_WEIGHT)).alias("deviation"))
    return model, materialize_lookup(vendor_effects)
