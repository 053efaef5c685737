"""Cluster pickup zones by hourly demand profile."""

from __future__ import annotations

from operator import itemgetter

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.session import checkpoint, run_concurrently


def cluster_zones(
    valid_trips: DataFrame,
    num_clusters: int = 4,
    min_trips: int = 20,
    num_runs: int = 4,
) -> DataFrame:
    """Return `trips`, `peak_hour` and `cluster_id` per pickup zone with at least `min_trips` trips.

    Each zone's 24 hourly counts are normalized to shares, so zones have equal weight regardless of
    volume. K-means can converge to a poor local optimum, so it is run with `num_runs` seeds. The
    model with the fewest empty clusters is selected, with ties broken by lowest training cost.
    """
    hourly_sums_sql = ", ".join(
        f"sum(IF(hour = {hour}, count, 0))" for hour in range(24)
    )
    zones = checkpoint(
        valid_trips.where("pulocationid IS NOT NULL")
        .groupBy("pulocationid", F.hour("pickup_ts").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(
            F.expr("sum(count) AS trips"),
            F.expr(f"array({hourly_sums_sql}) AS by_hour"),
        )
        .where(F.col("trips") >= min_trips)
        .select(
            "pulocationid",
            "trips",
            F.expr("int(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour"),
            F.expr("transform(by_hour, n -> n / trips) AS shares"),
        )
    )
    profile = array_to_vector(F.col("shares")).alias("profile")
    profiles = checkpoint(
        zones.groupBy("shares")
        .count()
        .sortWithinPartitions("shares")
        .select(profile, "count")
    )
    num_clusters = min(num_clusters, profiles.count())
    if num_clusters <= 1:
        return zones.drop("shares").withColumn("cluster_id", F.lit(0))

    def fit_kmeans(seed: int) -> tuple[tuple[int, float], KMeansModel]:
        kmeans = KMeans(k=num_clusters, seed=seed, initMode="random", weightCol="count")
        model = (
            kmeans.setFeaturesCol("profile")
            .setPredictionCol("cluster_id")
            .fit(profiles)
        )
        summary = model.summary
        return (summary.clusterSizes.count(0), summary.trainingCost), model

    _, best_model = min(
        run_concurrently(valid_trips.sparkSession, fit_kmeans, range(num_runs)),
        key=itemgetter(0),
    )
    return best_model.transform(zones.select("*", profile)).drop("shares", "profile")
