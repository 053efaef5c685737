"""The queue job: process queued load requests through all layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstrata.audits.requests import explode_requested_files
from tripstrata.operators.deliveries import DELIVERY_KEY, count_deliveries
from tripstrata.operators.joins import materialize_lookup
from tripstrata.operators.unify import FILE
from tripstrata.plans.load import load_selected_deliveries
from tripstrata.plans.setup import run_setup
from tripstrata.plans.trusted import refresh_trusted
from tripstrata.session import checkpoint
from tripstrata.sources.catalog import Table
from tripstrata.sources.data_folder import read_deliveries
from tripstrata.sources.lake import Lake
from tripstrata.sources.landing import Delivery
from tripstrata.sources.managed import resolve_table


def load_log_table(lake: Lake) -> Table:
    """Return the load log: one row per file loaded by the queue, with request ID and row counts."""
    return resolve_table(lake.refined, "load_log")


def run_queue(lake: Lake, requests_df: DataFrame, data_dir: str) -> int:
    """Load each requested file as of its request time and return the number of files logged.

    Rejected requests load nothing. A delivery is loaded for the first matching request, unless it
    or a newer delivery of its month is already logged. The whole queue is planned in one pass, and
    a file that a later request would immediately overwrite is logged but not written. The final
    state is the same as if the requests had run sequentially. The log is written last, so a failed
    run can be retried.
    """
    run_setup(lake)
    log_table = load_log_table(lake)
    loads_df = plan_loads(
        requests_df, count_deliveries(read_deliveries(lake.spark, data_dir))
    )
    if log_table.attach():
        loads_df = _filter_pending_loads(loads_df, log_table.read())
    loads_df = checkpoint(loads_df)

    load_rows = (
        loads_df.orderBy("delivered_at")
        .select(*Delivery.columns(), "kept_trips")
        .collect()
    )
    latest = {row[:2]: Delivery(*row[:3]) for row in load_rows}
    latest_usable = {row[:2]: Delivery(*row[:3]) for row in load_rows if row.kept_trips}
    # If a month's latest file has no valid trips, it leaves the refined partition unchanged, so
    # first load the latest file that does have some.
    for deliveries in ({*latest_usable.values()} - {*latest.values()}, latest.values()):
        if deliveries:
            load_selected_deliveries(lake, data_dir, deliveries)
    if load_rows:
        refresh_trusted(lake)
    log_table.append(loads_df)
    return len(load_rows)


def plan_loads(requests_df: DataFrame, delivery_counts_df: DataFrame) -> DataFrame:
    """Return the deliveries that were current when requested, each with its first `request_id`."""
    next_delivered_at = F.lead("delivered_at").over(
        Window.partitionBy(*FILE).orderBy("delivered_at")
    )
    intervals_df = materialize_lookup(
        delivery_counts_df.withColumn("replaced_at", next_delivered_at)
    )
    first_month, last_month = intervals_df.agg(
        F.min("month_start"), F.max("month_start")
    ).first()
    return (
        explode_requested_files(requests_df, first_month, last_month)
        .join(intervals_df, list(FILE))
        .where(
            "(delivered_at > requested_at OR replaced_at <= requested_at) IS NOT TRUE"
        )
        .groupBy(*delivery_counts_df.columns)
        .agg(
            F.expr("min_by(request_id, struct(requested_at, request_id)) AS request_id")
        )
        .select("request_id", *delivery_counts_df.columns)
    )


def _filter_pending_loads(loads_df: DataFrame, log_df: DataFrame) -> DataFrame:
    is_processed = F.expr(
        "new.service = old.service AND new.month_start = old.month_start"
        " AND (new.delivered_at IS NULL OR new.delivered_at <= old.delivered_at)"
    )
    return loads_df.alias("new").join(
        log_df.select(*DELIVERY_KEY).alias("old"), is_processed, "left_anti"
    )
