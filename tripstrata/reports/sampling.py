"""Deterministic, exact-size sampling stratified by source file, for notebooks and charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.operators.unify import FILE

# The top 16 bits of the 64-bit sampling hash split each file into 65,536 equally likely buckets.
_SLOT_BITS = 16
_COPIES_PER_BATCH = 10_000


def stratified_sample(
    trips: DataFrame, columns: Sequence[str], one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly k = ceil(n / one_in) of each file's n trips, with `weight` n / k.

    Each trip gets a sampling hash (`ticket`), and `columns` are returned for the k lowest hashes
    per file. Counting rows per hash bucket (`slot`) locates the bucket holding the k-th hash, which
    avoids sorting a whole file. These cutoff buckets are broadcast: one row per service and month.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # The k-th hash only gets this high in small files, so higher hashes share an overflow bucket.
    max_bucket = F.lit(2 * 2**_SLOT_BITS // one_in + 1)
    hashed_df = _with_sampling_hash(trips.select(*FILE, *columns), seed).withColumn(
        "slot", F.least(F.shiftrightunsigned("ticket", 64 - _SLOT_BITS), max_bucket)
    )
    file_window = Window.partitionBy(*FILE)
    cutoff_buckets = (
        hashed_df.groupBy(*FILE, "slot")
        .count()
        .withColumn("n", F.sum("count").over(file_window))
        .withColumn("through", F.sum("count").over(file_window.orderBy("slot")))
        .selectExpr(
            "*",
            f"(n + {one_in - 1}) DIV {one_in} AS k",
            "k - (through - count) AS wanted",
        )
        .where("wanted BETWEEN 1 AND count")
        .selectExpr(*FILE, "slot AS last_slot", "wanted", "n / k AS weight")
    )
    bucket_window = Window.partitionBy(*FILE, "slot").orderBy("ticket", *columns)
    return (
        hashed_df.join(F.broadcast(cutoff_buckets), list(FILE))
        .where("slot <= last_slot")
        .withColumn("place", F.row_number().over(bucket_window))
        .where("slot < last_slot OR place <= wanted")
        .select(*FILE, *columns, "weight")
    )


def _with_sampling_hash(df: DataFrame, seed: int) -> DataFrame:
    """Add `ticket`, a hash of the seed, the row's values and its index among its duplicates.

    The hash doesn't depend on input order or partitioning, and duplicates are sampled
    independently. To avoid skew, heavily duplicated rows are indexed in batches distributed across
    the cluster.
    """
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    unskewed_df = counts.where(F.col("copies") <= _COPIES_PER_BATCH).withColumn(
        "first", F.lit(1)
    )
    skewed_df = (
        counts.where(F.col("copies") > _COPIES_PER_BATCH)
        .withColumn(
            "first", F.expr(f"explode(sequence(1, copies, {_COPIES_PER_BATCH}))")
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "first"
        )
    )
    indices_sql = f"sequence(first, least(copies, first + {_COPIES_PER_BATCH - 1}))"
    return (
        unskewed_df.unionByName(skewed_df)
        .withColumn("number", F.expr(f"explode({indices_sql})"))
        .select(
            *df.columns, F.xxhash64(F.lit(seed), *df.columns, "number").alias("ticket")
        )
    )
