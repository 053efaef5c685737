"""Keep each month's latest delivery in a raw table, handling multi-part and out-of-order input."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.conform import conform
from tripstrata.operators.unify import union_all
from tripstrata.services import Service
from tripstrata.session import checkpoint
from tripstrata.sources.catalog import Table
from tripstrata.sources.lake import Lake
from tripstrata.streaming.arrivals import process_available_files


def apply_deliveries(lake: Lake, deliveries: DataFrame, service: Service) -> Table:
    """Keep the conformed rows of each month's latest `delivered_at` in `latest_raw_<service>`."""
    table = Table(lake.refined, f"latest_raw_{service.name}", ["month_start"])
    df = conform(deliveries, service, keep=["delivered_at"])
    table.create([*df.dtypes, ("batch_id", "bigint")])
    return process_available_files(
        lake, table, df.writeStream.foreachBatch(partial(apply_batch, table))
    )


def apply_batch(table: Table, batch: DataFrame, batch_id: int) -> None:
    """Overwrite a month with a newer delivery, append to the current one, and ignore older ones.

    Stored rows are tagged with their batch ID. If this batch has already written to a month, the
    month is rebuilt from its earlier batches and this one, so replays are idempotent. The plan has
    one row per month and is broadcast, so the data itself is never shuffled.
    """
    plan = checkpoint(_plan_batch_actions(table, batch, batch_id))
    actions = {row.action for row in plan.select("action").distinct().collect()}
    incoming = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    def filter_by_action(df: DataFrame, *selected_actions: str) -> DataFrame:
        months = F.broadcast(plan.where(F.col("action").isin(*selected_actions)))
        return df.join(months, ["month_start", "delivered_at"], "left_semi")

    if "rebuild" in actions:
        existing = table.read_partitions_of(plan.where("action = 'rebuild'"))
        prior_batches = existing.where(F.col("batch_id") < batch_id)
        table.overwrite(
            filter_by_action(incoming.unionByName(prior_batches), "rebuild")
        )
    if "replace" in actions:
        table.overwrite(filter_by_action(incoming, "replace"))
    if "append" in actions:
        table.append(filter_by_action(incoming, "append"))


def _plan_batch_actions(table: Table, batch: DataFrame, batch_id: int) -> DataFrame:
    """Return the batch's latest `delivered_at` and the `action` to take for each of its months.

    A stored month contains a single delivery, so one row is enough to identify it. Parquet
    statistics let the `batch_id` filter skip all files except those this batch already wrote.
    """
    incoming = checkpoint(
        batch.groupBy("month_start").agg(F.max("delivered_at").alias("delivered_at"))
    )
    months = table.partitions_of(incoming)
    existing = table.read_partitions(months)
    month_samples = (
        existing.where(F.col("month_start") == month).limit(1) for month in months
    )
    existing_deliveries = (
        union_all([existing.where(F.col("batch_id") >= batch_id), *month_samples])
        .groupBy("month_start")
        .agg(
            F.max("delivered_at").alias("stored_at"),
            F.max("batch_id").alias("last_batch"),
        )
    )
    action = f"""
        CASE WHEN stored_at IS NULL OR delivered_at > stored_at THEN 'replace'
             WHEN delivered_at < stored_at THEN 'ignore'
             WHEN last_batch < {batch_id} THEN 'append'
             ELSE 'rebuild' END
    """
    return incoming.join(existing_deliveries, "month_start", "left").withColumn(
        "action", F.expr(action)
    )
