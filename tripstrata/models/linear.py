"""Ridge regression with terms defined as SQL expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.numbers import weighted_sum


@dataclass(frozen=True)
class LinearModel:
    """A linear model stored as a JSON-serializable mapping of terms to coefficients."""

    coefficients: Mapping[str, float]

    def prediction(self) -> Column:
        """Return the prediction as an expression over the columns referenced by the terms."""
        return F.expr(weighted_sum(self.coefficients.values(), self.coefficients))


def constant_model(value: float) -> LinearModel:
    """Return an intercept-only model that always predicts `value`."""
    return LinearModel({"1": value})


def fit_linear(train_df: DataFrame, terms: Sequence[str], ridge: float) -> LinearModel:
    """Fit a ridge regression of `target`, weighted by `weight`. `train_df` must not be empty."""
    features = array_to_vector(
        F.expr(f"array({', '.join(f'double({term})' for term in terms)})")
    )
    regression = LinearRegression(
        labelCol="target", weightCol="weight", regParam=ridge, solver="normal"
    )
    model = regression.fit(
        train_df.select(features.alias("features"), "target", "weight")
    )
    return LinearModel(
        {"1": model.intercept, **dict(zip(terms, map(float, model.coefficients)))}
    )


def daily_fourier_terms(hour_col: str, num_harmonics: int) -> list[str]:
    """Return sine and cosine terms that model daily seasonality.

    Each term is a lookup into 24 precomputed values, which avoids trigonometric calls per row.
    """
    lookup_tables = (
        ", ".join(
            f"{trig_fn(harmonic * math.tau * hour / 24):.4f}D" for hour in range(24)
        )
        for harmonic in range(1, num_harmonics + 1)
        for trig_fn in (math.sin, math.cos)
    )
    return [f"array({table})[{hour_col}]" for table in lookup_tables]
