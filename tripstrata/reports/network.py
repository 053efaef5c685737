"""Graph reports with zones as vertices and observed routes as edges.

Trips are scanned once and aggregated to one row per route. Each iteration joins and aggregates
those rows and is checkpointed, so losing an executor costs at most the current iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.numbers import weighted_sum
from tripstrata.operators.joins import materialize_lookup
from tripstrata.operators.moments import sums_of_products
from tripstrata.operators.ordered import lower_median, rank_values
from tripstrata.operators.unify import ROUTE_KEY
from tripstrata.session import checkpoint

# Checkpoint intervals, in PageRank iterations and shortest-path hops respectively.
_STEPS_PER_ROUND = 10
_HOPS_PER_ROUND = 5


def compute_zone_pagerank(
    valid_df: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each zone's `arrivals` and PageRank `score`, its share of visits in a random walk.

    With probability `damping` the walk follows an outgoing trip; otherwise, or if the zone has
    none, it teleports to a random zone. Teleportation is uniform, so the scores are proportional
    to the solution of `visits = 1 + damping * inflow(visits)`. Their L1 error is less than
    `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    # Zero-weight self-loops keep zones with no incoming edges in each iteration's result.
    with_self_loops = """
        stack(3, pulocationid, dolocationid, count,
                 pulocationid, pulocationid, 0L,
                 dolocationid, dolocationid, 0L) AS (zone, target, trips)
    """
    outgoing_trips = F.sum("trips").over(Window.partitionBy("zone"))
    edges = checkpoint(
        valid_df.dropna(subset=list(ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .count()
        .selectExpr(with_self_loops)
        .groupBy("zone", "target")
        .agg(F.sum("trips").alias("trips"))
        .withColumn(
            "chance", F.col("trips") * damping / F.greatest(outgoing_trips, F.lit(1))
        )
    )
    arrivals = edges.groupBy(F.col("target").alias("zone")).agg(
        F.sum("trips").alias("arrivals")
    )
    visits = edges.where("zone = target").select(
        "zone", F.lit(1 / (1 - damping)).alias("visits")
    )
    while True:
        visits, total, delta = _extrapolate_visits(
            checkpoint(_run_power_iterations(visits, edges))
        )
        if 2 * delta * damping / (1 - damping) <= tolerance * total:
            break
    return arrivals.join(visits, "zone").select(
        F.col("zone").alias("location_id"),
        "arrivals",
        (F.col("visits") / total).alias("score"),
    )


def _run_power_iterations(visits: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each zone's initial visits (`v0`) and visits after each iteration (`v1`, `v2`, ...).

    Each iteration's result is already partitioned by zone, so an iteration needs only one shuffle.
    """
    iterates = visits.withColumnRenamed("visits", "v0")
    for step in range(_STEPS_PER_ROUND):
        history_exprs = (
            f"max(v{i}) FILTER (WHERE zone = target) AS v{i}" for i in range(step + 1)
        )
        iterates = (
            edges.join(iterates.hint("shuffle_hash"), "zone")
            .groupBy(F.expr("target AS zone"))
            .agg(
                *map(F.expr, history_exprs),
                F.expr(f"1 + sum(chance * v{step}) AS v{step + 1}"),
            )
        )
    return iterates


def _extrapolate_visits(iterates: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the best estimate of `visits`, its total and its L1 residual.

    Cabs tend to stay within a district, so plain power iteration converges slowly. Reduced rank
    extrapolation weights the iterates so that their deltas cancel, saving about two thirds of the
    iterations. The weights come from a single aggregated row, and are used only if they give a
    smaller residual than the last iterate.
    """
    delta_exprs = [f"(v{step + 1} - v{step})" for step in range(_STEPS_PER_ROUND)]
    gram_matrix = sums_of_products(iterates, delta_exprs)
    scale = np.sqrt(gram_matrix.diagonal()) + 1e-100
    scaled_gram = gram_matrix / np.outer(scale, scale) + 1e-13 * np.eye(
        _STEPS_PER_ROUND
    )
    coefficients = np.linalg.solve(scaled_gram, 1 / scale) / scale
    estimates = [
        (
            weighted_sum(weights, iterates.columns[2:]),
            weighted_sum(weights, delta_exprs),
        )
        for weights in (coefficients / coefficients.sum(), np.eye(_STEPS_PER_ROUND)[-1])
    ]
    metrics = iterates.selectExpr(
        *(f"(coalesce(sum(abs({d})), 0), coalesce(sum({v}), 0))" for v, d in estimates)
    ).first()
    (delta, total), (visits_sql, _) = min(zip(metrics, estimates))
    return iterates.selectExpr("zone", f"{visits_sql} AS visits"), total, delta


def shortest_travel_times(valid_df: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest-path `travel_seconds` between all pairs of connected zones.

    An edge is a route with at least `min_trips` trips of positive duration, weighted by their exact
    median in whole seconds (`direct_seconds`). Paths are partitioned by source zone, so extending
    them needs no shuffle as long as the edge table is small enough to broadcast.
    """
    pair_key = ["from_zone", "to_zone"]
    durations = valid_df.selectExpr(
        "pulocationid AS from_zone",
        "dolocationid AS to_zone",
        "CAST(dropoff_ts - pickup_ts AS bigint) AS seconds",
    ).where("from_zone != to_zone AND seconds > 0")
    direct_times = checkpoint(
        rank_values(durations, pair_key, "seconds")
        .where(F.col("n_total") >= min_trips)
        .groupBy(*pair_key)
        .agg(lower_median("seconds").alias("direct_seconds"))
    )
    # Zero-weight self-loops keep existing paths in the next iteration's result.
    with_self_loops = """
        stack(2, from_zone, to_zone, direct_seconds,
                 to_zone, to_zone, 0L) AS (via, next_zone, link_seconds)
    """
    edges = materialize_lookup(direct_times.selectExpr(with_self_loops).distinct())
    paths = direct_times.selectExpr(
        *pair_key, "direct_seconds AS travel_seconds", "true AS is_new"
    )
    while not paths.where("is_new").isEmpty():
        paths = paths.repartition(
            valid_df.sparkSession.sparkContext.defaultParallelism, "from_zone"
        )
        for _ in range(_HOPS_PER_ROUND):
            paths = _extend_paths(paths, edges)
        paths = checkpoint(paths)
    return (
        paths.where("from_zone != to_zone")
        .drop("is_new")
        .join(direct_times, pair_key, "left")
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each path flagged `is_new` by one edge and keep the shortest path per zone pair."""
    previous_min_sql = "min(seconds) FILTER (WHERE is_known)"
    return (
        paths.join(edges, F.expr("IF(is_new, to_zone, NULL) = via"), "left")
        .selectExpr(
            "from_zone",
            "coalesce(next_zone, to_zone) AS to_zone",
            "travel_seconds + zeroifnull(link_seconds) AS seconds",
            "zeroifnull(link_seconds) = 0 AS is_known",
        )
        .groupBy("from_zone", "to_zone")
        .agg(
            F.expr("min(seconds) AS travel_seconds"),
            F.expr(f"min(seconds) IS DISTINCT FROM {previous_min_sql} AS is_new"),
        )
    )
