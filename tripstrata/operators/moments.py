"""Aggregate a DataFrame into the Gram matrix used by least-squares methods."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame


def sums_of_products(df: DataFrame, terms: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix (sums of pairwise products) of the SQL `terms` in a single pass."""
    row_idx, col_idx = np.triu_indices(len(terms))
    sum_exprs = (
        f"coalesce(sum(({terms[i]}) * ({terms[j]})), 0)"
        for i, j in zip(row_idx, col_idx)
    )
    matrix = np.zeros((len(terms), len(terms)))
    matrix[row_idx, col_idx] = matrix[col_idx, row_idx] = df.selectExpr(
        *sum_exprs
    ).first()
    return matrix
