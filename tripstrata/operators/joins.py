"""Join and shuffle helpers that handle data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.functions.names import quoted
from tripstrata.limits import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS, MAX_TASK_ROWS
from tripstrata.session import checkpoint

# Expected number of sampled rows for a group at the skew threshold when estimating group sizes.
_SKEW_MIN_SAMPLE_ROWS = 100


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a join hint based on its row count."""
    checkpointed_df = checkpoint(df)
    return with_join_hint(checkpointed_df, checkpointed_df.count())


def with_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join if `row_count` is within the limit, otherwise a sort-merge join.

    A broadcast join doesn't shuffle the large side, so it is unaffected by skew. A sort-merge join
    can spill to disk, and adaptive query execution splits its skewed partitions.
    """
    return df.hint(
        "broadcast" if row_count <= MAX_BROADCAST_ROWS.of(df.sparkSession) else "merge"
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, key_cols: Sequence[str]
) -> Column:
    """Build a null-safe equi-join condition between two DataFrame aliases."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}"
            for name in map(quoted, key_cols)
        )
    )


def with_possible_match(
    df: DataFrame, lookup_df: DataFrame, key_cols: Sequence[Column]
) -> DataFrame:
    """Add `may_match`, which is false only if no row in `lookup_df` has the same key.

    The lookup's distinct key hashes are broadcast. If they exceed the limit, every row is flagged.
    """
    hashes = checkpoint(
        lookup_df.select(F.xxhash64(*key_cols).alias("key_hash")).distinct()
    )
    if hashes.count() > MAX_BROADCAST_ROWS.of(df.sparkSession):
        return df.withColumn("may_match", F.lit(True))
    joined_df = df.join(
        F.broadcast(hashes), F.xxhash64(*key_cols) == F.col("key_hash"), "left"
    )
    return joined_df.withColumn("may_match", F.col("key_hash").isNotNull()).drop(
        "key_hash"
    )


def split_skewed_keys(
    df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-skewed rows (repartitioned by key) and skewed rows (not repartitioned).

    The partition count scales with the row count, which bounds per-task memory for windows and
    aggregations over `key_cols`. A key is skewed if it is too large for one task; if there are
    none, the second result is None. Key sizes are estimated from a sample, which affects only
    routing: every row appears in exactly one result, along with all other rows for its key.
    """
    spark = df.sparkSession
    threshold = min(MAX_GROUP_ROWS.of(spark), MAX_TASK_ROWS.of(spark))
    fraction = _SKEW_MIN_SAMPLE_ROWS / max(threshold, _SKEW_MIN_SAMPLE_ROWS)
    key_hash = F.xxhash64(*key_cols)
    is_skewed = F.col("count") > fraction * threshold
    key_counts = checkpoint(
        df.sample(fraction, seed=0).groupBy(key_hash.alias("key_hash")).count()
    )
    num_skewed_keys, non_skewed_sample_size = key_counts.agg(
        F.count_if(is_skewed), F.sum(F.when(~is_skewed, F.col("count")))
    ).first()
    non_skewed_df, skewed_df = df, None
    if num_skewed_keys:
        hashes = with_join_hint(
            key_counts.where(is_skewed).select("key_hash"), num_skewed_keys
        )
        non_skewed_df, skewed_df = (
            df.join(hashes, key_hash == F.col("key_hash"), join_type)
            for join_type in ("left_anti", "left_semi")
        )
    num_partitions = math.ceil(
        (non_skewed_sample_size or 0) / fraction / MAX_TASK_ROWS.of(spark)
    )
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        return non_skewed_df.repartition(num_partitions, *key_cols), skewed_df
    # Omit the partition count so that Spark can coalesce small partitions.
    return non_skewed_df.repartition(*key_cols), skewed_df


def with_group_max(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add `<value_col>_max`, the maximum of `value_col` per key. Key matching is null-safe.

    A window needs only one shuffle but sends each key to a single task. Skewed keys are therefore
    split off and joined to a lookup of their maxima instead. Both paths are exact, so estimated
    key sizes are enough to choose between them.
    """
    max_col = f"{value_col}_max"
    non_skewed_df, skewed_df = split_skewed_keys(df, key_cols)
    windowed_df = non_skewed_df.withColumn(
        max_col, F.max(value_col).over(Window.partitionBy(*key_cols))
    )
    if skewed_df is None:
        return windowed_df
    maxima = materialize_lookup(
        skewed_df.groupBy(*key_cols).agg(F.max(value_col).alias(max_col))
    )
    joined_df = skewed_df.alias("row").join(
        maxima.alias("max"), null_safe_join_condition("row", "max", key_cols)
    )
    return windowed_df.unionByName(joined_df.select("row.*", max_col))
