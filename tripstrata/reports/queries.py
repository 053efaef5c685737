"""Entry points that run each report against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripstrata.reports import (
    amounts,
    fleet,
    network,
    revenue,
    riders,
    routes,
    sampling,
    zones,
)
from tripstrata.sources.data_folder import read_valid_trips, read_table, read_trips
from tripstrata.sources.lake import Lake


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per service, with month-over-month ratio and year-to-date total."""
    return revenue.revenue_trend(read_valid_trips(spark, data_dir))


def mean_amount_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each monthly change in the mean amount into price and distance-mix effects."""
    return revenue.decompose_mean_change(read_valid_trips(spark, data_dir))


def daily_trips_moving_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series with a seven-day moving average; outages show as zeros."""
    return revenue.daily_series(read_trips(spark, data_dir))


def payment_and_tip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean amount and tip share by payment type."""
    return revenue.payment_mix(read_valid_trips(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate median and tail percentiles of the trip amount per service and month."""
    return amounts.amount_quantiles(read_valid_trips(spark, data_dir))


def clipped_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean amount, excluding outliers beyond five standard deviations."""
    return amounts.sigma_clipped_means(read_valid_trips(spark, data_dir))


def indicator_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dashboard cube of mean amount and passenger count by service, month and hour."""
    return riders.indicator_cube(read_valid_trips(spark, data_dir))


def group_sizes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of trips by passenger group size per hour, for weekdays and weekends."""
    return riders.group_sizes(read_valid_trips(spark, data_dir))


def duration_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact median and tail percentiles of trip duration per service and hour of day."""
    return fleet.duration_percentiles(read_valid_trips(spark, data_dir))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per service and day, a lower bound on the cabs needed."""
    return fleet.daily_peak_concurrency(read_valid_trips(spark, data_dir))


def occupied_time_by_clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's occupied time and earnings per clock hour."""
    return fleet.occupied_time(read_valid_trips(spark, data_dir))


def zone_weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand per pickup zone, weekday and hour."""
    return zones.weekly_demand(read_valid_trips(spark, data_dir))


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's running surplus or deficit of empty cabs through the day."""
    return zones.hourly_balance(read_valid_trips(spark, data_dir))


def zone_pickup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and maximum gap between consecutive pickups per zone."""
    return zones.pickup_gaps(read_valid_trips(spark, data_dir))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per service and month."""
    zone_lookup = read_table(spark, data_dir, "taxi_zones")
    return routes.busiest_routes(read_valid_trips(spark, data_dir), zone_lookup)


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic totals and airport trip counts for each pair of districts."""
    zone_lookup = read_table(spark, data_dir, "taxi_zones")
    return routes.flows_between_districts(
        read_valid_trips(spark, data_dir), zone_lookup
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store HyperLogLog sketches and use them to estimate distinct routes per file and overall."""
    sketches = routes.store_route_sketches(
        Lake.scratch(spark), read_valid_trips(spark, data_dir)
    )
    return routes.estimate_distinct_routes(sketches.read())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank in the graph of observed trips."""
    return network.compute_zone_pagerank(read_valid_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zone-to-zone travel time matrix from shortest paths over observed routes."""
    return network.shortest_travel_times(read_valid_trips(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample of valid trips, stratified by source file."""
    columns = ["pickup_ts", "dropoff_ts", "passenger_count", "total_amount"]
    return sampling.stratified_sample(read_valid_trips(spark, data_dir), columns)
