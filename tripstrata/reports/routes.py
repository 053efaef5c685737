"""Traffic between zones. Trips are aggregated per route before joining the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label, month_of
from tripstrata.functions.numbers import sum_where
from tripstrata.operators.unify import FILE, ROUTE_KEY
from tripstrata.operators.zones import with_both_zones
from tripstrata.sources.catalog import Table
from tripstrata.sources.lake import Lake

# A sketch of 2^15 registers takes about 16 KB and has a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def busiest_routes(valid_df: DataFrame, zones: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` routes by trip count per service and pickup month.

    Ties are broken by ascending zone IDs.
    """
    rank_window = Window.partitionBy("service", "month").orderBy(
        F.desc("trips"), *ROUTE_KEY
    )
    top_routes = (
        valid_df.dropna(subset=list(ROUTE_KEY))
        .groupBy("service", month_of("pickup_ts").alias("month"), *ROUTE_KEY)
        .agg(F.count("*").alias("trips"), F.avg("total_amount").alias("mean_amount"))
        .withColumn("route_rank", F.row_number().over(rank_window))
        .where(F.col("route_rank") <= top_n)
    )
    return with_both_zones(top_routes, zones).select(
        "service",
        month_label("month").alias("pickup_month"),
        "route_rank",
        *ROUTE_KEY,
        "from_name",
        "to_name",
        "trips",
        "mean_amount",
    )


def flows_between_districts(valid_df: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, revenue and airport trips per service and district pair."""
    route_totals = valid_df.groupBy("service", *ROUTE_KEY).agg(
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
    )
    return (
        with_both_zones(route_totals, zones)
        .groupBy("service", "from_district", "to_district")
        .agg(
            *(F.sum(name).alias(name) for name in ("trips", "passengers", "revenue")),
            sum_where("trips", F.expr("from_airport OR to_airport")).alias(
                "airport_trips"
            ),
        )
    )


def store_route_sketches(lake: Lake, valid_df: DataFrame) -> Table:
    """Write one HyperLogLog sketch of routes per source file in `valid_df` and return the table.

    Like the refined table, it is overwritten one file partition at a time, so a reload recomputes
    only the sketches of the reloaded files.
    """
    table = Table(lake.trusted, "route_sketches", FILE)
    table.overwrite(
        valid_df.dropna(subset=list(ROUTE_KEY))
        .groupBy(*FILE)
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return table


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct routes per service and file month, with 'all' totals."""
    return (
        sketches.withColumn("file_month", month_label("month_start"))
        .cube("service", "file_month")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
        .fillna("all", ["service", "file_month"])
    )
