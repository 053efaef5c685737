"""Bulk validation and expansion of load requests, using the extract job's argument rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import (
    month_sequence,
    month_label,
    month_index,
    month_of,
)
from tripstrata.functions.parsing import parse_day_first_date
from tripstrata.operators.unify import FILE
from tripstrata.services import SERVICE_NAMES


def explode_requested_months(requests: DataFrame) -> DataFrame:
    """Return one row per request and month, dropping invalid dates and reversed ranges."""
    return (
        _filter_valid_ranges(requests)
        .select(
            "request_id",
            F.explode(month_sequence("first", "last")).alias("month_start"),
        )
        .select("request_id", month_label("month_start").alias("month"), "month_start")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's first validation error, or 'ok' and the number of files requested."""
    month_count = (month_index("last") - month_index("first") + 1).cast("bigint")
    file_count = F.when(
        F.col("status") == "ok", month_count * F.size(F.array_distinct("services"))
    )
    return (
        _with_month_range(requests)
        .withColumn("status", _status())
        .select("request_id", "status", file_count.alias("file_count"))
    )


def explode_requested_files(
    requests: DataFrame, earliest: date | None, latest: date | None
) -> DataFrame:
    """Return one row per valid request, service and month from `earliest` through `latest`."""
    clamped_range = {
        "first": F.greatest("first", F.lit(earliest)),
        "last": F.least("last", F.lit(latest)),
    }
    return (
        _with_month_range(requests)
        .where(_status() == "ok")
        .withColumns(clamped_range)
        .where("first <= last")
        .withColumn("service", F.explode(F.array_distinct("services")))
        .withColumn("month_start", F.explode(month_sequence("first", "last")))
        .select("request_id", "requested_at", *FILE)
    )


def compute_file_coverage(
    requests: DataFrame, trips: DataFrame, late_rows: DataFrame
) -> DataFrame:
    """Classify the file for each requested service and month as 'delivered', 'late' or 'missing'.

    `trips` holds the initial deliveries; `late_rows` has `service`, `month_start` and
    `delivered_at`. Identical ranges are aggregated before they are exploded into months.
    """
    known_services = F.array_intersect("services", F.lit(list(SERVICE_NAMES)))
    requested_files = (
        _filter_valid_ranges(requests)
        .select(F.explode(known_services).alias("service"), "first", "last")
        .groupBy("service", "first", "last")
        .count()
        .withColumn("month_start", F.explode(month_sequence("first", "last")))
        .groupBy(*FILE)
        .agg(F.sum("count").alias("requests"))
    )
    initial_row_counts = trips.groupBy(*FILE).agg(F.count("*").alias("first_rows"))
    late_file_counts = late_rows.groupBy(*FILE).agg(
        F.count_distinct("delivered_at").alias("later_files")
    )
    status = (
        F.when(F.col("first_rows") > 0, "delivered")
        .when(F.col("later_files") > 0, "late")
        .otherwise("missing")
    )
    return (
        requested_files.join(initial_row_counts, list(FILE), "left")
        .join(late_file_counts, list(FILE), "left")
        .fillna(0, ["first_rows", "later_files"])
        .select(
            "service",
            month_label("month_start").alias("month"),
            "requests",
            "first_rows",
            "later_files",
            status.alias("status"),
        )
    )


def _status() -> Column:
    has_unknown_service = F.exists(
        "services", lambda name: name.isNull() | ~name.isin(*SERVICE_NAMES)
    )
    return (
        F.when(F.expr("first IS NULL OR last IS NULL"), "bad_date")
        .when(F.expr("last < first"), "reversed")
        .when(F.expr("services IS NULL OR size(services) = 0"), "no_service")
        .when(has_unknown_service, "unknown_service")
        .otherwise("ok")
    )


def _with_month_range(requests: DataFrame) -> DataFrame:
    """Add the `first` and `last` month of the range, each null if its date is invalid."""
    return requests.withColumns(
        {
            "first": month_of(parse_day_first_date(F.col("date_start"))),
            "last": month_of(parse_day_first_date(F.col("date_end"))),
        }
    )


def _filter_valid_ranges(requests: DataFrame) -> DataFrame:
    return _with_month_range(requests).where("first <= last")
