"""Audit queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.audits import deliveries, fields, files, records, requests
from tripstrata.functions.clock import month_label
from tripstrata.operators.conform import source_file_exprs
from tripstrata.operators.unify import FILE, ROUTE_KEY, TRIP_KEY, union_all
from tripstrata.services import SERVICE_NAMES, SERVICES, YELLOW
from tripstrata.sources.data_folder import (
    read_deliveries,
    read_valid_trips,
    read_table,
    read_trips,
    read_updates,
)


def expand_month_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each load request into its requested months."""
    return requests.explode_requested_months(
        read_table(spark, data_dir, "load_requests")
    )


def validate_load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason or requested file count for each load request."""
    return requests.validate_requests(read_table(spark, data_dir, "load_requests"))


def requested_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the file for each requested service and month is present, late or missing."""
    updates = union_all(
        read_table(spark, data_dir, f"{service.name}_updates").selectExpr(
            *source_file_exprs(service), "delivered_at"
        )
        for service in SERVICES
    )
    load_requests = read_table(spark, data_dir, "load_requests")
    return requests.compute_file_coverage(
        load_requests, read_trips(spark, data_dir), updates
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, added, retyped or moved fields in later deliveries versus initial ones."""
    return union_all(
        fields.detect_schema_drift(
            read_table(spark, data_dir, f"{name}_trips", as_declared=False),
            read_table(spark, data_dir, f"{name}_updates"),
        ).selectExpr(f"'{name}' AS service", "*")
        for name in SERVICE_NAMES
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, NaNs, distinct values and range for every field of every monthly file."""
    return union_all(
        fields.profile_fields(
            read_table(spark, data_dir, f"{name}_trips", as_declared=False)
        ).selectExpr(f"'{name}' AS service", "*")
        for name in SERVICE_NAMES
    )


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quality rule failures and sum the rejected charges per file and meter vendor."""
    return files.count_rule_failures(read_trips(spark, data_dir))


def stray_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each file's trips across pickup months."""
    return files.compute_pickup_month_distribution(read_valid_trips(spark, data_dir))


def diff_updated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, removed and added rows in each yellow taxi redelivery."""
    changes = deliveries.diff_deliveries(
        read_trips(spark, data_dir, [YELLOW]), read_updates(spark, data_dir, YELLOW)
    )
    return changes.select(month_label("month_start").alias("file_month"), "*").drop(
        *FILE
    )


def delivery_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days without pickups in each delivery to detect outages and truncated files."""
    return deliveries.compute_day_coverage(read_deliveries(spark, data_dir))


def restated_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each monthly mean amount across reloads."""
    return deliveries.compute_restatements(read_deliveries(spark, data_dir))


def distribution_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in amounts, distances and passenger counts between consecutive files."""
    return files.compute_distribution_drift(read_valid_trips(spark, data_dir))


def drop_repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, keeping the earliest file month for each."""
    return records.deduplicate_records(read_trips(spark, data_dir)).select(
        *FILE, *TRIP_KEY, "passenger_count", "total_amount", "copies"
    )


def net_amount_after_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mean amount net of reversed charges."""
    return records.compute_means_net_of_reversals(read_trips(spark, data_dir))


def fare_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose total differs from the sum of their charges, per file and meter vendor."""
    return records.find_charge_mismatches(read_valid_trips(spark, data_dir))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that pass validation but have an impossible duration, distance or speed."""
    return records.find_implausible_trips(read_valid_trips(spark, data_dir)).select(
        *FILE, "pickup_ts", "dropoff_ts", "trip_distance", "total_amount", "reason"
    )


def route_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid trips billed at more than twice the median amount for their route."""
    return records.find_overpriced_trips(read_valid_trips(spark, data_dir)).select(
        "service",
        *ROUTE_KEY,
        "pickup_ts",
        "total_amount",
        "median_amount",
        "route_trips",
    )


def cleaning_effect_on_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly mean amounts under stricter and more lenient quality filters."""
    return records.compare_cleaning_rules(read_trips(spark, data_dir))
