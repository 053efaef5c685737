"""Record-level data quality checks for issues that the quality filter doesn't catch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label, month_of, seconds_between
from tripstrata.functions.numbers import sum_where
from tripstrata.operators.joins import (
    materialize_lookup,
    split_skewed_keys,
    with_possible_match,
)
from tripstrata.operators.ordered import lower_median, rank_values
from tripstrata.operators.quality import fails_validation, filter_paid_trips
from tripstrata.operators.unify import FILE, ROUTE_KEY, TRIP_KEY, union_all

# The charges that together make up a trip's total.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
)
HALF_CENT = 0.005
MAX_TRIP_SECONDS = 6 * 3600
MAX_SPEED_MPH = 100
_DISTANCE_TOLERANCE = 0.000001


def deduplicate_records(trips: DataFrame) -> DataFrame:
    """Deduplicate records, keeping the earliest source month and the occurrence count (`copies`).

    Most records are unique, so map-side aggregation would buffer a whole input split without
    reducing it. They are aggregated after the shuffle, in tasks of bounded size. Only heavily
    duplicated records are pre-aggregated, and shuffle one row per input split.
    """
    key_cols = [name for name in trips.columns if name != "month_start"]
    agg_exprs = F.min("month_start").alias("month_start"), F.count("*").alias("copies")
    parts = split_skewed_keys(trips, key_cols)
    return union_all(
        part.groupBy(*key_cols).agg(*agg_exprs) for part in parts if part is not None
    )


def compute_means_net_of_reversals(trips: DataFrame) -> DataFrame:
    """Compute the mean amount per service and pickup month, excluding reversed charges.

    A reversal is the same trip with the total negated. The quality filter drops it and keeps the
    charge. Matching charges and reversals are counted rather than paired: the smaller count is the
    number cancelled. Charges that cannot match a reversal are aggregated by month on the map side.
    """
    billed = trips.where("passenger_count > 0 AND total_amount != 0").dropna(
        subset=["pickup_ts", "dropoff_ts"]
    )
    match_key = {
        **{name: F.col(name) for name in TRIP_KEY},
        "amount": F.abs("total_amount"),
    }
    flagged = with_possible_match(
        billed, billed.where("total_amount < 0"), list(match_key.values())
    )
    matched = (
        flagged.groupBy(
            "service",
            month_of("pickup_ts").alias("pickup_month"),
            *(
                F.when(F.col("may_match"), value).alias(name)
                for name, value in match_key.items()
            ),
        )
        .agg(
            F.expr("count_if(total_amount > 0) AS charged"),
            F.expr("count_if(total_amount < 0) AS reversed"),
            F.expr("sum(total_amount) AS total"),
        )
        .withColumn("standing", F.expr("greatest(charged - reversed, 0)"))
    )
    net_amount_sql = (
        "sum(coalesce(amount * standing, total)) FILTER (WHERE standing > 0)"
    )
    return (
        matched.groupBy("service", "pickup_month")
        .agg(
            F.expr("sum(charged) AS charges"),
            F.expr("sum(charged - standing) AS cancelled"),
            F.expr("sum(greatest(reversed - charged, 0)) AS unmatched_reversals"),
            F.expr(f"try_divide({net_amount_sql}, sum(standing)) AS net_mean_amount"),
        )
        .withColumn("pickup_month", month_label("pickup_month"))
    )


def unexplained_amount() -> Column:
    """Return a trip's total minus the sum of its charges, treating null charges as 0."""
    return F.expr(
        f"total_amount - ({' + '.join(f'coalesce({name}, 0)' for name in CHARGE_COLUMNS)})"
    )


def find_charge_mismatches(valid_trips: DataFrame) -> DataFrame:
    """Count the trips whose total is not the sum of their charges, per file and meter vendor."""
    gap = F.col("gap")
    return (
        valid_trips.withColumn("gap", unexplained_amount())
        .groupBy(*FILE, "vendor_id")
        .agg(
            F.count("*").alias("trips"),
            F.count_if(gap > HALF_CENT).alias("too_high"),
            F.count_if(gap < -HALF_CENT).alias("too_low"),
            sum_where(F.abs(gap), F.abs(gap) > HALF_CENT).alias("gap_sum"),
        )
    )


def implausibility_reason() -> Column:
    """Return the first plausibility check that a trip fails, or null if it passes all of them."""
    seconds = seconds_between("pickup_ts", "dropoff_ts")
    miles = F.col("trip_distance")
    return (
        F.when(F.col("dropoff_ts") <= F.col("pickup_ts"), "no_duration")
        .when(seconds > MAX_TRIP_SECONDS, "too_long")
        .when(miles.isNull() | (miles <= 0), "no_distance")
        .when(miles - seconds * MAX_SPEED_MPH / 3600 > _DISTANCE_TOLERANCE, "too_fast")
    )


def find_implausible_trips(valid_trips: DataFrame) -> DataFrame:
    """Return the trips that fail a plausibility check, with a `reason` column."""
    return valid_trips.withColumn("reason", implausibility_reason()).where(
        "reason IS NOT NULL"
    )


def compare_cleaning_rules(trips: DataFrame) -> DataFrame:
    """Compare the published monthly mean amount with the means under alternative quality rules.

    `without_repeats` deduplicates records, `without_implausible` excludes implausible trips, and
    `with_unknown_passengers` includes the paid trips that lack only a passenger count. A rule
    is worth changing if its mean differs substantially from the published one.
    """
    is_valid = ~fails_validation()
    copies = F.col("copies")
    weights = {
        "published_mean": F.when(is_valid, copies),
        "without_repeats": F.when(is_valid, 1),
        "without_implausible": F.when(
            is_valid & implausibility_reason().isNull(), copies
        ),
        "with_unknown_passengers": copies,
    }
    means = (
        (F.sum(weight * F.col("total_amount")) / F.sum(weight)).alias(name)
        for name, weight in weights.items()
    )
    return (
        deduplicate_records(filter_paid_trips(trips))
        .groupBy("service", month_of("pickup_ts").alias("pickup_month"))
        .agg(*means)
        .withColumn("pickup_month", month_label("pickup_month"))
    )


def find_overpriced_trips(
    valid_trips: DataFrame, factor: float = 2, min_trips: int = 5
) -> DataFrame:
    """Return trips billed more than `factor` times the exact median of their service and route.

    Adds the `median_amount` and `route_trips` columns. Routes with fewer than `min_trips` trips
    are skipped because their median is not meaningful.
    """
    route_key = ["service", *ROUTE_KEY]
    trips_with_route = valid_trips.dropna(subset=list(ROUTE_KEY))
    medians = (
        rank_values(trips_with_route, route_key, "total_amount")
        .where(F.col("n_total") >= min_trips)
        .groupBy(*route_key)
        .agg(
            lower_median("total_amount").alias("median_amount"),
            F.sum("n").alias("route_trips"),
        )
    )
    return trips_with_route.join(materialize_lookup(medians), route_key).where(
        F.col("total_amount") > F.col("median_amount") * factor
    )
