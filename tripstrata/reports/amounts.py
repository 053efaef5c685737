"""Outlier-robust statistics of trip amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label, month_of
from tripstrata.operators.joins import with_join_hint
from tripstrata.operators.unify import union_all
from tripstrata.session import checkpoint

_GROUP_KEY = ["service", "month"]

# The relative rank error of an approximate percentile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2000


def amount_quantiles(
    valid_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of `total_amount` per service and pickup month.

    Includes an 'all' months subtotal per service. Each task shuffles one small sketch per group,
    regardless of input size.
    """
    fractions = [percent / 100 for percent in percentiles]
    return (
        valid_df.withColumn("month", month_of("pickup_ts"))
        .groupingSets([_GROUP_KEY, ["service"]], *_GROUP_KEY)
        .agg(
            F.count("*").alias("trips"),
            F.percentile_approx("total_amount", fractions, _SKETCH_ACCURACY).alias(
                "amounts"
            ),
        )
        .select(
            *_GROUP_KEY, "trips", F.posexplode("amounts").alias("position", "amount")
        )
        .select(
            "service",
            F.coalesce(month_label("month"), F.lit("all")).alias("pickup_month"),
            F.get(F.lit(list(percentiles)), "position").alias("percentile"),
            "trips",
            "amount",
        )
    )


def sigma_clipped_means(valid_df: DataFrame, num_stddevs: float = 5) -> DataFrame:
    """Compute the sigma-clipped mean of `total_amount` per service and pickup month.

    Each iteration drops trips more than `num_stddevs` population standard deviations from the mean
    of the remaining trips, until none are dropped. Trips are scanned once and pre-aggregated into
    counts per amount. A month's remaining amounts always form a contiguous range, so an iteration
    only narrows that range, and only for months that have not converged.
    """
    if num_stddevs < 1:
        raise ValueError(
            "clipping at less than one standard deviation could remove every trip"
        )
    counts = checkpoint(
        valid_df.groupBy(
            "service", month_of("pickup_ts").alias("month"), "total_amount"
        ).count()
    )
    remaining = counts.selectExpr(
        "*", "0D AS centre", "0 AS rounds", "NULL::bigint AS trips"
    )
    converged = []
    while True:
        monthly_stats = checkpoint(_clipping_pass(remaining, num_stddevs))
        converged.append(monthly_stats.where("is_settled"))
        unconverged = monthly_stats.where("NOT is_settled")
        unconverged_count = unconverged.count()
        if not unconverged_count:
            break
        remaining = counts.join(
            with_join_hint(unconverged, unconverged_count), _GROUP_KEY
        ).where("total_amount BETWEEN low AND high")
    return union_all(converged).select(
        "service",
        month_label("month").alias("pickup_month"),
        "trips",
        F.expr("trips - trips_left AS removed"),
        "rounds",
        F.col("centre").alias("clipped_mean"),
    )


def _clipping_pass(remaining: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each month's mean (`centre`) and inclusive clipping bounds (`low`, `high`).

    The variance is computed on values shifted by the previous mean. If that mean is far enough off
    to cause catastrophic cancellation, this iteration only updates `centre` and defers clipping to
    the next. The bounds include a small tolerance so that amounts exactly on them are retained.
    """
    return (
        remaining.groupBy(*_GROUP_KEY, "trips", "rounds")
        .agg(
            F.expr("sum(count) AS trips_left"),
            F.expr("min(total_amount) AS lowest"),
            F.expr("max(total_amount) AS highest"),
            F.expr("max(centre) AS old_centre"),
            F.expr("sum(count * total_amount) / sum(count) AS rough_mean"),
            F.expr("sum(count * (total_amount - centre)) / sum(count) AS shift"),
            F.expr(
                "sum(count * pow(total_amount - centre, 2)) / sum(count) AS mean_square"
            ),
        )
        .selectExpr(
            "*",
            "mean_square - shift * shift AS variance",
            "lowest = highest OR isnan(variance) AS has_no_spread",
            "variance >= 1e-4 * mean_square OR old_centre + shift = old_centre AS is_precise",
            "IF(is_precise, old_centre + shift, rough_mean) AS mean",
            f"IF(is_precise, {num_stddevs} * (1 + 1e-11) * sqrt(variance), 'inf'::double) AS reach",
            "NOT has_no_spread AND (lowest < mean - reach OR highest > mean + reach) AS clips",
        )
        .selectExpr(
            *_GROUP_KEY,
            "coalesce(trips, trips_left) AS trips",
            "trips_left",
            "rounds + int(clips) AS rounds",
            "mean AS centre",
            "greatest(lowest, mean - reach) AS low",
            "least(highest, mean + reach) AS high",
            "has_no_spread OR (is_precise AND NOT clips) AS is_settled",
        )
    )
