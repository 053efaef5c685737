"""Estimate trip cost or duration from distance, route and time of day."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.models.linear import (
    LinearModel,
    constant_model,
    daily_fourier_terms,
    fit_linear,
)
from tripstrata.months import first_day
from tripstrata.operators.joins import materialize_lookup, with_join_hint
from tripstrata.operators.unify import ROUTE_KEY
from tripstrata.services import SERVICE_NAMES
from tripstrata.session import checkpoint
from tripstrata.sources.files import Folder

# Distances outside this range are meter errors and are imputed with the route's typical distance.
_HAS_DISTANCE = "trip_distance BETWEEN 0.05 AND 200"

# Linear spline in log distance, with knots at about 1/2, 1, 2, 4, 8 and 16 miles.
_DISTANCE_TERMS = [
    "log_miles",
    *(f"greatest(log_miles - {0.7 * step:.1f}, 0)" for step in range(-1, 5)),
]
_HOUR_TERMS = daily_fourier_terms("hour", 3)
_INDICATOR_TERMS = [
    *(f"service = '{name}'" for name in SERVICE_NAMES[1:]),
    "is_flat",
    "is_agreed",
]
_TERMS = [
    *_DISTANCE_TERMS,
    *_HOUR_TERMS,
    *(f"IF(is_weekend, {term}, 0)" for term in ["1", *_HOUR_TERMS]),
    *(
        f"IF({indicator}, {term}, 0)"
        for indicator in _INDICATOR_TERMS
        for term in ["1", "log_miles"]
    ),
]

# A feature group's weight saturates at this trip count, so mass duplicates can't dominate the fit.
_FULL_WEIGHT_TRIP_COUNT = 500

# Recency-weighted trip count at which a route's mean residual is shrunk by half.
_ROUTE_PRIOR_WEIGHT = 10

_DAYS_PER_MONTH = 30.4
_PARAMS_FILE = "estimator.json"


@dataclass(frozen=True)
class TripEstimator:
    """A regression on the log-transformed target with per-route residual corrections."""

    curve: LinearModel
    routes: DataFrame
    usual_log_miles: float
    uses_rate_code: bool

    def estimate(self, trips: DataFrame, output_col: str) -> DataFrame:
        """Add a finite, positive prediction as `output_col`, even for null or unseen inputs."""
        return (
            _with_features(trips, self.uses_rate_code)
            .join(self.routes, list(ROUTE_KEY), "left")
            .withColumn(
                "log_miles",
                F.coalesce("log_miles", "route_log_miles", F.lit(self.usual_log_miles)),
            )
            .select(
                *trips.columns,
                F.exp(self.curve.prediction() + F.zeroifnull("route_deviation")).alias(
                    output_col
                ),
            )
        )

    def save(self, folder: Folder) -> None:
        """Save the estimator to a new folder so that later jobs can use it without retraining."""
        self.routes.write.parquet((folder / "routes").path)
        params = {
            "curve": self.curve.coefficients,
            "usual_log_miles": self.usual_log_miles,
            "uses_rate_code": self.uses_rate_code,
        }
        folder.mark(_PARAMS_FILE, json.dumps(params, indent=2))

    @classmethod
    def load(cls, folder: Folder) -> TripEstimator:
        """Load an estimator written to `folder` by `save`."""
        params_json = folder.note(_PARAMS_FILE)
        if params_json is None:
            raise FileNotFoundError(f"no estimator is stored at {folder.path}")
        params = json.loads(params_json)
        routes = folder.spark.read.parquet((folder / "routes").path)
        model = LinearModel(params.pop("curve"))
        return cls(model, with_join_hint(routes, routes.count()), **params)


def fit_trip_estimator(
    trips: DataFrame, target: Column, cutoff_month: str, uses_rate_code: bool = False
) -> TripEstimator:
    """Fit an estimator for a positive `target` in two passes over files before `cutoff_month`.

    Sample weights decay with a one-month half-life, so the model adapts quickly to price changes.
    Without training data, every prediction is 1.
    """
    cutoff = first_day(cutoff_month)
    age_months = F.least(
        F.date_diff(F.lit(cutoff), "month_start") / _DAYS_PER_MONTH, F.lit(60)
    )
    train_df = (
        _with_features(trips.where(F.col("month_start") < cutoff), uses_rate_code)
        .withColumns({"target": F.log(target), "recency": F.pow(2, 1 - age_months)})
        .where(f"{_HAS_DISTANCE} AND target < double('inf')")
    )
    aggregated_df = checkpoint(
        train_df.groupBy(
            "service",
            "is_flat",
            "is_agreed",
            "is_weekend",
            "hour",
            F.expr("rint(log_miles * 5)"),
        ).agg(
            F.expr("sum(recency * log_miles) / sum(recency) AS log_miles"),
            F.expr("sum(recency * target) / sum(recency) AS target"),
            F.expr(
                f"sum(recency) / (1 + count(*) / {_FULL_WEIGHT_TRIP_COUNT}) AS weight"
            ),
        )
    )
    (mean_log_miles,) = aggregated_df.selectExpr(
        "sum(weight * log_miles) / sum(weight)"
    ).first()
    model = (
        constant_model(0)
        if mean_log_miles is None
        else fit_linear(aggregated_df, _TERMS, 1e-3)
    )
    residual = F.greatest(
        F.least(F.col("target") - model.prediction(), F.lit(1)), F.lit(-1)
    )
    route_effect = F.sum(F.col("recency") * residual) / (
        F.sum("recency") + _ROUTE_PRIOR_WEIGHT
    )
    routes = train_df.groupBy(*ROUTE_KEY).agg(
        F.avg("log_miles").alias("route_log_miles"),
        route_effect.alias("route_deviation"),
    )
    return TripEstimator(
        model, materialize_lookup(routes), mean_log_miles or 0.0, uses_rate_code
    )


def _with_features(trips: DataFrame, uses_rate_code: bool) -> DataFrame:
    rate_code = "ratecodeid" if uses_rate_code else "NULL"
    return trips.selectExpr(
        "*",
        f"IF({_HAS_DISTANCE}, ln(trip_distance), NULL) AS log_miles",
        "hour(pickup_ts) AS hour",
        "weekday(pickup_ts) >= 5 AS is_weekend",
        f"{rate_code} <=> 2 AS is_flat",
        f"{rate_code} <=> 5 AS is_agreed",
    )
