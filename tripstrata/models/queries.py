"""Queries that run the models against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.audits.records import MAX_TRIP_SECONDS
from tripstrata.functions.clock import month_label, seconds_between
from tripstrata.models.anomalies import with_anomaly_scores
from tripstrata.models.demand import forecast_demand
from tripstrata.models.passengers import with_expected_passengers
from tripstrata.models.rhythms import cluster_zones
from tripstrata.models.trip_estimates import fit_trip_estimator
from tripstrata.operators.unify import FILE, ROUTE_KEY, TRIP_KEY
from tripstrata.sources.data_folder import read_valid_trips, read_table, read_trips

# Files from this month onward are excluded from training and held out for evaluation.
FIRST_HELD_OUT_MONTH = "2023-05"
FORECAST_MONTH = "2023-06"


def predict_trip_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the total amount of held-out trips with a model trained on earlier files."""
    train_df, test_df = _read_train_test_split(spark, data_dir)
    estimator = fit_trip_estimator(
        train_df, F.col("total_amount"), FIRST_HELD_OUT_MONTH, uses_rate_code=True
    )
    return estimator.estimate(test_df, "predicted_amount").select(
        "service", "pickup_ts", *ROUTE_KEY, "total_amount", "predicted_amount"
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of held-out trips, excluding trips with invalid durations."""
    duration_seconds = seconds_between("pickup_ts", "dropoff_ts")
    is_valid = F.expr("dropoff_ts > pickup_ts") & (duration_seconds <= MAX_TRIP_SECONDS)
    train_df, test_df = (
        trips.where(is_valid) for trips in _read_train_test_split(spark, data_dir)
    )
    estimator = fit_trip_estimator(train_df, duration_seconds, FIRST_HELD_OUT_MONTH)
    return estimator.estimate(test_df, "predicted_seconds").select(
        "service", "pickup_ts", "dropoff_ts", *ROUTE_KEY, "predicted_seconds"
    )


def impute_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded and expected passenger counts for each paid trip."""
    trips = read_trips(spark, data_dir)
    zones = read_table(spark, data_dir, "taxi_zones")
    return with_expected_passengers(trips, zones, FIRST_HELD_OUT_MONTH).select(
        "service",
        month_label("month_start").alias("file_month"),
        "pickup_ts",
        "pulocationid",
        "recorded_passengers",
        "expected_passengers",
    )


def forecast_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual trip counts per service for every hour of June 2023."""
    return forecast_demand(read_valid_trips(spark, data_dir), FORECAST_MONTH)


def cluster_zones_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return cluster_zones(read_valid_trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its anomaly score and main contributing signal."""
    return with_anomaly_scores(read_trips(spark, data_dir)).select(
        *FILE,
        *TRIP_KEY,
        "trip_distance",
        "total_amount",
        "anomaly_score",
        "main_signal",
    )


def _read_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_valid_trips(spark, data_dir, f"file_month < '{FIRST_HELD_OUT_MONTH}'"),
        read_valid_trips(spark, data_dir, f"file_month >= '{FIRST_HELD_OUT_MONTH}'"),
    )
