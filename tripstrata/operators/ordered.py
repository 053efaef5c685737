"""Exact running totals, lead values and percentiles for groups of any size.

Window functions and Spark's exact `percentile` process each group in a single task. The functions
here take one row per group and distinct value, and check group sizes first. If any group is too
large, the values are split into quantile buckets of similar size, regardless of skew. Each bucket
is sorted independently, and the per-group sort handles only one summary row per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.clock import to_micros
from tripstrata.limits import MAX_GROUP_ROWS
from tripstrata.session import checkpoint

# Once this cap is reached, buckets grow in size instead, each holding about 1/10,000 of the rows.
_MAX_BUCKETS = 10_000

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `<col>_so_far` (inclusive running total) and `<col>_total` (group total) per value column.

    `df` must have one row per group and `order_col` value (numeric or timestamp), and no null keys.
    """

    def sum_over(
        suffix: str, keys: Sequence[str], sort_col: str, frame: tuple[int, int]
    ) -> list[Column]:
        window = Window.partitionBy(*keys).orderBy(sort_col).rowsBetween(*frame)
        return [
            F.sum(name).over(window).alias(f"{name}_{suffix}") for name in value_cols
        ]

    prepared_df = _bucket_large_groups(df, group_cols, order_col)
    if "bucket" not in prepared_df.columns:
        return prepared_df.select(
            "*",
            *sum_over("so_far", group_cols, order_col, _RUNNING_FRAME),
            *sum_over("total", group_cols, order_col, _UNBOUNDED_FRAME),
        )
    bucket_key = [*group_cols, "bucket"]
    offsets = (
        prepared_df.groupBy(*bucket_key)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *bucket_key,
            *sum_over("before", group_cols, "bucket", _PRECEDING_FRAME),
            *sum_over("total", group_cols, "bucket", _UNBOUNDED_FRAME),
        )
    )
    return (
        prepared_df.select(
            "*", *sum_over("inside", bucket_key, order_col, _RUNNING_FRAME)
        )
        .join(offsets, bucket_key)
        .selectExpr(
            *df.columns,
            *(
                f"coalesce({name}_before, 0) + {name}_inside AS {name}_so_far"
                for name in value_cols
            ),
            *(f"{name}_total" for name in value_cols),
        )
    )


def with_next_value(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add `<order_col>_next`: the next higher value in the group, or null for the last row.

    `df` must have one row per group and `order_col` value (numeric or timestamp), and no null keys.
    """
    next_col = f"{order_col}_next"
    prepared_df = _bucket_large_groups(df, group_cols, order_col)
    if "bucket" not in prepared_df.columns:
        return prepared_df.withColumn(
            next_col,
            F.lead(order_col).over(Window.partitionBy(*group_cols).orderBy(order_col)),
        )
    bucket_key = [*group_cols, "bucket"]
    next_bucket_min = F.lead(F.min(order_col)).over(
        Window.partitionBy(*group_cols).orderBy("bucket")
    )
    boundaries = prepared_df.groupBy(*bucket_key).agg(
        next_bucket_min.alias("next_lowest")
    )
    return (
        prepared_df.withColumn(
            next_col,
            F.lead(order_col).over(Window.partitionBy(*bucket_key).orderBy(order_col)),
        )
        .join(boundaries, bucket_key)
        .select(*df.columns, F.coalesce(next_col, "next_lowest").alias(next_col))
    )


def rank_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Accumulate counts `n` (one per group and value) for `lower_median` and `percentile`."""
    return with_running_totals(counts, group_cols, value_col, ["n"])


def rank_values(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build cumulative counts of a non-null numeric column for `lower_median` and `percentile`."""
    return rank_counts(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n")),
        group_cols,
        value_col,
    )


def lower_median(value_col: str) -> Column:
    """Aggregate a ranked group to the value at position ceil(n / 2)."""
    return F.expr(f"min({value_col}) FILTER (WHERE 2 * n_so_far >= n_total)")


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked group to the linearly interpolated value at position 1 + p(n - 1).

    Positions are scaled by 100 so that they remain exact integers.
    """
    position = f"(100 + {percent} * (n_total - 1))"
    lower = f"min({value_col}) FILTER (WHERE n_so_far >= {position} DIV 100)"
    upper = f"min({value_col}) FILTER (WHERE 100 * n_so_far >= {position})"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 100) / 100")


def _bucket_large_groups(
    df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Checkpoint `df` and add an ascending `bucket` column if any group is too large for one task.

    Bucket boundaries are approximate quantiles. They affect load balancing but not the result.
    """
    checkpointed_df = checkpoint(df)
    limit = MAX_GROUP_ROWS.of(df.sparkSession)
    max_group_size, total_rows = (
        checkpointed_df.groupBy(*group_cols)
        .count()
        .selectExpr("max(count)", "sum(count)")
        .first()
    )
    if (max_group_size or 0) <= limit:
        return checkpointed_df
    is_timestamp = dict(df.dtypes)[order_col] == "timestamp_ntz"
    sort_key = to_micros(order_col) if is_timestamp else F.col(order_col)
    keyed_df = checkpointed_df.withColumn("place", sort_key.cast("double"))
    num_buckets = min(math.ceil(total_rows / limit), _MAX_BUCKETS)
    probabilities = [index / num_buckets for index in range(1, num_buckets)]
    splits = {
        -math.inf,
        0.0,
        *keyed_df.approxQuantile("place", probabilities, 0.25 / num_buckets),
        math.inf,
    }
    bucketizer = Bucketizer(splits=sorted(splits), inputCol="place", outputCol="bucket")
    return bucketizer.transform(keyed_df).selectExpr(
        *df.columns, "int(bucket) AS bucket"
    )
