"""The review job: validate each later delivery before it overwrites a month."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import from_micros, month_label, to_micros
from tripstrata.operators.deliveries import DELIVERY_KEY, count_deliveries
from tripstrata.operators.unify import union_all
from tripstrata.plans.load import load_selected_deliveries
from tripstrata.plans.trusted import refresh_trusted
from tripstrata.services import SERVICES, Service, resolve_services
from tripstrata.session import create_literal_df
from tripstrata.sources.catalog import Table
from tripstrata.sources.data_folder import read_table, read_updates
from tripstrata.sources.lake import Lake
from tripstrata.sources.landing import Delivery, filter_by_deliveries
from tripstrata.sources.managed import resolve_table

_DECISION_SCHEMA = (
    "service string, month string, micros bigint, offered_trips bigint, decision string,"
    " trips_before bigint, trips_after bigint"
)


def review_log_table(lake: Lake) -> Table:
    """Return the review log, with one row per reviewed delivery.

    Each row has the incoming trip count, the decision, and the month's trip count before and after.
    """
    return resolve_table(lake.refined, "delivery_reviews")


def held_rows_table(lake: Lake, service: Service) -> Table:
    """Return the table that stores all rows of a service's held deliveries, unmodified."""
    return resolve_table(
        lake.refined, f"held_{service.name}", ["file_month", "delivery"]
    )


def run_review(
    lake: Lake,
    data_dir: str,
    services: Iterable[str | Service] = SERVICES,
    min_trip_ratio: float = 0.9,
) -> None:
    """Review the data folder's later deliveries that are not yet logged, in arrival order.

    A delivery is accepted if its valid trip count is nonzero and at least `min_trip_ratio` of its
    month's current count. Otherwise it is held: stored separately and not published to any layer.
    All decisions are based on a single count of the deliveries, so each month is written once, from
    its latest accepted delivery. The log is written last, so a failed run can be retried.
    """
    resolved_services = resolve_services(services)
    log_table = review_log_table(lake)
    pending_df = count_deliveries(
        union_all(read_updates(lake.spark, data_dir, s) for s in resolved_services)
    )
    if log_table.attach():
        pending_df = pending_df.join(log_table.read(), list(DELIVERY_KEY), "left_anti")

    trip_counts = _count_trips_by_month(lake)
    decisions = []
    accepted = {}
    held = []
    for *key, new_count in sorted(
        pending_df.select(*Delivery.columns(), "kept_trips").collect()
    ):
        delivery = Delivery(*key)
        partition = delivery.service, delivery.month
        old_count = trip_counts.get(partition, 0)
        if new_count and (not old_count or new_count / old_count >= min_trip_ratio):
            trip_counts[partition], accepted[partition] = new_count, delivery
            decisions.append((*delivery, new_count, "accepted", old_count, new_count))
        else:
            held.append(delivery)
            decisions.append((*delivery, new_count, "held", old_count, old_count))

    for service in resolved_services:
        if held_for_service := [
            delivery for delivery in held if delivery.service == service.name
        ]:
            updates_df = read_table(lake.spark, data_dir, f"{service.name}_updates")
            keyed_df = updates_df.withColumn("delivery", to_micros("delivered_at"))
            held_rows_table(lake, service).overwrite(
                filter_by_deliveries(keyed_df, held_for_service)
            )
    if accepted:
        load_selected_deliveries(lake, data_dir, accepted.values(), resolved_services)
    if lake.trips.attach():
        refresh_trusted(lake)
    log_table.append(
        _to_review_log_rows(create_literal_df(lake.spark, decisions, _DECISION_SCHEMA))
    )


def _count_trips_by_month(lake: Lake) -> dict[tuple[str, str], int]:
    if not lake.trips.attach():
        return {}
    counts_df = lake.trips.read().groupBy("service", month_label("month_start")).count()
    return {
        (service, month): trip_count
        for service, month, trip_count in counts_df.collect()
    }


def _to_review_log_rows(decisions_df: DataFrame) -> DataFrame:
    return decisions_df.select(
        "service",
        F.col("month").cast("date").alias("month_start"),
        from_micros(F.col("micros")).alias("delivered_at"),
        *decisions_df.columns[len(DELIVERY_KEY) :],
    )
