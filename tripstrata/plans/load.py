"""Pipeline orchestration: load a date range, reload individual months, and roll back a version."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Collection, Iterable, Sequence
from functools import partial
from urllib.parse import quote

from tripstrata.functions.clock import month_label
from tripstrata.months import month_range
from tripstrata.plans.extract import ExtractResult, extract_months
from tripstrata.plans.setup import run_setup
from tripstrata.plans.transform import run_transform
from tripstrata.plans.trusted import refresh_trusted
from tripstrata.services import SERVICES, Service, resolve_services
from tripstrata.session import run_concurrently
from tripstrata.sources.files import Folder
from tripstrata.sources.lake import Lake
from tripstrata.sources.landing import (
    SelectedDeliveries,
    Delivery,
    Landing,
    count_rows_by_month,
)

logger = logging.getLogger(__name__)

# Extract batch size: the maximum number of months per service that a resumed load must re-extract.
MONTHS_PER_STEP = 12


def run_load(
    lake: Lake,
    landing: Landing,
    date_start: str,
    date_end: str,
    services: Iterable[str | Service],
    run_id: str | None = None,
    extra_columns: Sequence[str] = (),
) -> list[str]:
    """Run `load_months` for the months in a date range (`dd/MM/yyyy`)."""
    months = month_range(date_start, date_end)
    return load_months(lake, landing, services, months, run_id, extra_columns)


def load_months(
    lake: Lake,
    landing: Landing,
    services: Iterable[str | Service],
    months: Sequence[str] | None = None,
    run_id: str | None = None,
    extra_columns: Sequence[str] = (),
) -> list[str]:
    """Load the landing files for `months` (default: all) through the three layers.

    The tasks are setup, extract, one transform per service, and trusted. Each reads only persisted
    data and is idempotent; a failure stops the downstream tasks. With a `run_id`, the load writes a
    completion marker to the lake for each task and extracted month, and skips those when rerun
    with the same ID and arguments. Returns the names of the tasks that ran.
    """
    resolved_services = resolve_services(services)
    extract, marker_dir = extract_months, None
    if run_id is not None:
        arguments = [
            *(months or ["all"]),
            *sorted(s.name for s in resolved_services),
            *extra_columns,
        ]
        digest = hashlib.sha256(" ".join(arguments).encode()).hexdigest()[:16]
        marker_dir = lake.progress / "loads" / f"{quote(run_id, safe='')}_{digest}"
        extract = partial(_extract_in_batches, notes=marker_dir)
    transform = partial(run_transform, lake, months=months, extra_columns=extra_columns)
    tasks: dict[str, Callable[[], object]] = {
        "setup": partial(run_setup, lake),
        "extract": partial(extract, lake, landing, resolved_services, months),
        **{f"transform_{s.name}": partial(transform, [s]) for s in resolved_services},
        "trusted": partial(refresh_trusted, lake),
    }
    completed = marker_dir.names() if marker_dir else []
    pending = [name for name in tasks if name not in completed]
    for name in pending:
        logger.info("starting task %s", name)
        tasks[name]()
        if marker_dir:
            marker_dir.mark(name)
    return pending


def run_reload(
    lake: Lake,
    landing: Landing,
    service: str | Service,
    months: Sequence[str] | None = None,
    least_share: float = 0,
    extra_columns: Sequence[str] = (),
) -> ExtractResult:
    """Overwrite the raw folders and refined partitions of redelivered or late-arriving months.

    `months` defaults to every month in `landing`. Files of other months or services are not read
    or written. If a file has less than `least_share` of the rows it would replace, it is treated
    as truncated and nothing is written. Call `refresh_trusted` after the reload.
    """
    (resolved_service,) = resolve_services([service])
    if least_share:
        _check_for_truncated_files(lake, landing, resolved_service, months, least_share)
    (result,) = extract_months(lake, landing, [resolved_service], months)
    if result.loaded:
        run_transform(lake, [resolved_service], result.loaded, extra_columns)
    return result


def load_selected_deliveries(
    lake: Lake,
    data_dir: str,
    deliveries: Collection[Delivery],
    services: Sequence[Service] = SERVICES,
) -> None:
    """Load `deliveries` from a data folder, overwriting their months in a single version."""
    with lake.one_version() as staging_lake:
        for service in services:
            run_reload(
                staging_lake,
                SelectedDeliveries(lake.spark, data_dir, deliveries),
                service,
            )


def roll_back(lake: Lake, version: int | None = None) -> None:
    """Roll back a version of the refined table (default: the latest) and refresh the indicators.

    No trip data is rewritten, and later versions remain in effect. The raw layer is unchanged, so
    transforming these months again would restore the rolled-back trips.
    """
    lake.history.withdraw(version or lake.history.newest())
    refresh_trusted(lake)


def _extract_in_batches(
    lake: Lake,
    landing: Landing,
    services: Sequence[Service],
    months: Sequence[str] | None,
    notes: Folder,
) -> None:
    """Extract the months that have no completion marker in the `notes` folder.

    Services run concurrently, and markers are written after each batch.
    """
    completed = set(notes.names())

    def extract(service: Service) -> None:
        target_months = (
            sorted(count_rows_by_month(landing.read(service)))
            if months is None
            else months
        )
        marker_by_month = {
            month: f"extract_{service.name}_{month}" for month in target_months
        }
        pending = [
            month
            for month, marker in marker_by_month.items()
            if marker not in completed
        ]
        for start in range(0, len(pending), MONTHS_PER_STEP):
            batch = pending[start : start + MONTHS_PER_STEP]
            (result,) = extract_months(lake, landing, [service], batch)
            for month in result.loaded:
                notes.mark(marker_by_month[month])

    run_concurrently(lake.spark, extract, services)


def _check_for_truncated_files(
    lake: Lake,
    landing: Landing,
    service: Service,
    months: Sequence[str] | None,
    least_share: float,
) -> None:
    incoming_counts = count_rows_by_month(landing.read(service, months))
    raw_counts_df = (
        lake.raw.read(service, list(incoming_counts))
        .groupBy(month_label("month_start"))
        .count()
    )
    truncated = [
        f"{month} ({incoming_counts[month]} rows in place of {raw_count})"
        for month, raw_count in sorted(raw_counts_df.collect())
        if incoming_counts[month] < least_share * raw_count
    ]
    if truncated:
        raise ValueError(
            f"{service.name} files seem to be cut short: {', '.join(truncated)}"
        )
