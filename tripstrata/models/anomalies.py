"""Compute trip anomaly scores to detect data errors that fixed validation rules miss.

Each trip is represented by a few features (signals), normalized against its route's baseline.
These are correlated in normal trips: longer rides take longer and cost more, and rush hours are
slow. The score is the Mahalanobis distance from the distribution of normal trips, so an unusual
combination scores high even if each individual value is ordinary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.audits.records import unexplained_amount
from tripstrata.functions.clock import month_index, seconds_between
from tripstrata.functions.numbers import signed_log, weighted_sum
from tripstrata.operators.joins import with_join_hint
from tripstrata.operators.moments import sums_of_products
from tripstrata.operators.quality import fails_validation
from tripstrata.session import checkpoint

_ROUTE_SIGNALS = ("distance", "duration", "amount")
SIGNALS = (*_ROUTE_SIGNALS, "tip", "charges", "date")

# Minimum standard deviation per signal, since some signals are constant among normal trips.
_MIN_DEVIATION = 0.1

# Outliers would inflate the covariance and mask each other, so fitting excludes trips with any
# signal beyond this threshold (log scale, a factor of about three).
_NORMAL_SIGNAL = 1.1

# Only trips of up to 200 miles and 6 hours contribute to route baselines.
_IS_TYPICAL = "distance > 0 AND distance <= log1p(2000) AND duration > 0 AND duration <= log1p(360)"

# Route means are smoothed toward the global mean, which is weighted as this many trips.
_OVERALL_WEIGHT = 0.15

# Trips are compared with others on the same route, separately for daytime and nighttime traffic.
_PEER_GROUP_KEYS = {
    "from_zone": "coalesce(pulocationid, -1)",
    "to_zone": "coalesce(dolocationid, -1)",
    "is_daytime": "(hour(pickup_ts) BETWEEN 7 AND 19) IS NOT FALSE",
}


@dataclass(frozen=True)
class _MahalanobisModel:
    mean: np.ndarray
    precision: np.ndarray

    def scored(self, trips: DataFrame) -> DataFrame:
        """Add `anomaly_score` and `main_signal`, the signal least explained by the others."""
        centered_exprs = [
            f"({name} - {float(mean)!r}D)" for name, mean in zip(SIGNALS, self.mean)
        ]
        precision_weighted_exprs = (
            f"{weighted_sum(row, centered_exprs)} AS {name}_pull"
            for name, row in zip(SIGNALS, self.precision)
        )
        squared_distance = " + ".join(
            f"{name}_pull * {expr}" for name, expr in zip(SIGNALS, centered_exprs)
        )
        standardized_residuals = ", ".join(
            f"(abs({name}_pull) / {float(scale)!r}D AS size, '{name}' AS name)"
            for name, scale in zip(SIGNALS, np.sqrt(self.precision.diagonal()))
        )
        return trips.selectExpr("*", *precision_weighted_exprs).selectExpr(
            *trips.columns,
            f"sqrt(greatest({squared_distance}, 0)) AS anomaly_score",
            f"greatest({standardized_residuals}).name AS main_signal",
        )


def with_anomaly_scores(trips: DataFrame) -> DataFrame:
    """Add `anomaly_score` (typically below 4) and the `main_signal` driving it to every row.

    The model is fitted only on trips that pass validation. A null distance, time or total is
    treated as 0, so it shows up as an anomaly in the corresponding signal.
    """
    signals = _normalize_by_peer_group(_with_signals(trips))
    is_inlier = ~fails_validation() & (
        F.greatest(*map(F.abs, SIGNALS)) <= _NORMAL_SIGNAL
    )
    model = _fit_mahalanobis_model(signals.where(is_inlier))
    return model.scored(signals).select(*trips.columns, "anomaly_score", "main_signal")


def _with_signals(trips: DataFrame) -> DataFrame:
    """Add the signal columns, log-scaled and clipped to a finite range."""
    raw_signals = {
        "distance": F.col("trip_distance") * 10,
        "duration": seconds_between("pickup_ts", "dropoff_ts") / 60,
        "amount": F.col("total_amount"),
        "tip": F.try_divide("tip_amount", "total_amount"),
        "charges": unexplained_amount(),
        "date": month_index("month_start") - month_index("pickup_ts"),
    }
    return trips.withColumns(
        {
            name: F.greatest(
                F.least(F.zeroifnull(signed_log(value)), F.lit(30)), F.lit(-30)
            )
            for name, value in raw_signals.items()
        }
    )


def _normalize_by_peer_group(signals: DataFrame) -> DataFrame:
    """Replace route-dependent signals with their deviation from the peer group mean.

    The mean is leave-one-out, so an outlier on a rare route cannot mask itself. For smaller groups,
    the mean shrinks further toward the global mean and the deviation is scaled down.
    """
    key_cols = {name: F.expr(sql) for name, sql in _PEER_GROUP_KEYS.items()}
    trips = signals.withColumns(
        {**key_cols, "is_typical": ~fails_validation() & F.expr(_IS_TYPICAL)}
    )
    group_stats = checkpoint(
        trips.groupBy(*_PEER_GROUP_KEYS).agg(
            F.count_if("is_typical").alias("peers"),
            *(
                F.expr(f"sum(IF(is_typical, {name}, 0)) AS {name}_sum")
                for name in _ROUTE_SIGNALS
            ),
        )
    )
    global_stats = group_stats.selectExpr(
        "count(*) AS routes",
        *(
            f"zeroifnull(try_divide(sum({name}_sum), sum(peers))) AS {name}"
            for name in _ROUTE_SIGNALS
        ),
    ).first()
    peer_weight = F.expr("peers - int(is_typical)") + _OVERALL_WEIGHT

    def compute_deviation(name: str) -> Column:
        peer_sum = (
            F.expr(f"{name}_sum - IF(is_typical, {name}, 0)")
            + _OVERALL_WEIGHT * global_stats[name]
        )
        return (F.col(name) - peer_sum / peer_weight) / F.sqrt(1 + 1 / peer_weight)

    return trips.join(
        with_join_hint(group_stats, global_stats.routes), list(_PEER_GROUP_KEYS)
    ).withColumns({name: compute_deviation(name) for name in _ROUTE_SIGNALS})


def _fit_mahalanobis_model(signals: DataFrame) -> _MahalanobisModel:
    """Estimate the signals' mean and inverse covariance, collecting only one row to the driver."""
    gram_matrix = sums_of_products(signals, ["1D", *SIGNALS])
    moments = gram_matrix / max(gram_matrix[0, 0], 1)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    covariance += _MIN_DEVIATION**2 * np.eye(len(SIGNALS))
    return _MahalanobisModel(moments[0, 1:], np.linalg.inv(covariance))
