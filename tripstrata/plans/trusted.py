"""The trusted job: aggregate the refined table into the two indicator tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_of
from tripstrata.operators import indicators
from tripstrata.operators.unify import FILE
from tripstrata.session import checkpoint, run_concurrently
from tripstrata.sources.lake import Lake
from tripstrata.sources.managed import resolve_table

logger = logging.getLogger(__name__)

_FINGERPRINT_COLUMNS = [*FILE, "stamp"]


def run_trusted(lake: Lake) -> None:
    """Rebuild both indicator tables from the whole refined table.

    The indicators use different columns, so two concurrent scans read no more data than one.
    """
    refined_df = lake.trips.read()
    _publish(
        lake,
        indicators.monthly_mean_amount(refined_df),
        indicators.hourly_mean_passengers(refined_df),
    )


def refresh_trusted(lake: Lake) -> list[str]:
    """Incrementally refresh the indicators, reading only the refined partitions that have changed.

    The result matches `run_trusted`. Counts and sums are stored for each refined partition, by
    pickup month and hour, with a fingerprint of the source files. A partition is recomputed if its
    fingerprint differs, regardless of which job changed it. Returns the partitions read, as
    `<service>/<month_start>`.
    """
    totals_table = resolve_table(lake.trusted, "partition_totals", FILE)
    fingerprints_df = checkpoint(_compute_file_fingerprints(lake.trips))
    changed_df = fingerprints_df
    if totals_table.attach():
        changed_df = checkpoint(
            fingerprints_df.join(totals_table.read(), _FINGERPRINT_COLUMNS, "left_anti")
        )
    partitions = lake.trips.partitions_of(changed_df)
    totals_df = _aggregate_totals(lake.trips.read_partitions(partitions))
    totals_table.overwrite(
        totals_df.join(F.broadcast(changed_df), list(FILE)).hint("rebalance", *FILE)
    )

    current_df = totals_table.read().join(
        F.broadcast(fingerprints_df), _FINGERPRINT_COLUMNS, "left_semi"
    )
    monthly_df = current_df.groupBy(
        F.col("pickup_month").alias("month_start"), "service"
    ).agg(
        indicators.round_mean(F.expr("sum(amount) / sum(trips)")).alias("mean_amount")
    )
    hourly_df = current_df.groupBy(F.col("pickup_hour").alias("hour")).agg(
        indicators.round_mean(F.expr("sum(passengers) / sum(trips)")).alias(
            "mean_passengers"
        )
    )
    _publish(lake, monthly_df, hourly_df)
    return partitions


def _aggregate_totals(refined_df: DataFrame) -> DataFrame:
    return refined_df.groupBy(
        *FILE, month_of("pickup_ts").alias("pickup_month"), "pickup_hour"
    ).agg(
        F.count("*").alias("trips"),
        F.sum("total_amount").alias("amount"),
        F.sum("passenger_count").alias("passengers"),
    )


def _compute_file_fingerprints(table: Table) -> DataFrame:
    """Hash the file paths and sizes per service and month. Every write generates new file names."""
    return (
        table.files()
        .groupBy(*FILE)
        .agg(F.expr("bit_xor(xxhash64(path, length)) AS stamp"))
    )


def _publish(lake: Lake, monthly_df: DataFrame, hourly_df: DataFrame) -> None:
    """Stage both indicators before committing either, so that a failed write changes neither."""
    lake.trusted.create()
    tables = lake.monthly_mean_amount, lake.hourly_mean_passengers
    targets = zip(tables, (monthly_df, hourly_df))
    commit_fns = run_concurrently(
        lake.spark, lambda target: target[0].prepare(target[1]), targets
    )
    run_concurrently(lake.spark, lambda commit: commit(), commit_fns)
    logger.info("published %s", " and ".join(table.full_name for table in tables))
