"""Numeric expressions shared by the reports and models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def share_of_group(amount: str, *group_cols: str) -> Column:
    """Return the row's share of its group total. Intended for aggregated data with small groups."""
    return F.col(amount) / F.sum(amount).over(Window.partitionBy(*group_cols))


def sum_where(amount: str | Column, condition: Column) -> Column:
    """Sum `amount` over the rows that match `condition`, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def signed_log(value: str | Column) -> Column:
    """Apply a signed log1p transform, which is monotonic across zero and negative values too."""
    return F.signum(value) * F.log1p(F.abs(value))


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Build SQL for the weighted sum of the SQL `terms`, with weights at full precision."""
    products = (
        f"{float(weight)!r}D * double({term})" for weight, term in zip(weights, terms)
    )
    return f"({' + '.join(products)})"
