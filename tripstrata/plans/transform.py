"""The transform job: build the refined table from the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from tripstrata.operators.quality import get_rejected_trips
from tripstrata.operators.refine import refine
from tripstrata.operators.unify import FILE
from tripstrata.services import Service
from tripstrata.sources.lake import Lake

logger = logging.getLogger(__name__)

QUARANTINE_COLUMNS = (
    *FILE,
    "vendor_id",
    "pickup_ts",
    "dropoff_ts",
    "passenger_count",
    "total_amount",
    "reasons",
)


def run_transform(
    lake: Lake,
    services: Iterable[str | Service],
    months: Sequence[str] | None = None,
    extra_columns: Sequence[str] = (),
) -> None:
    """Transform the services' raw data for `months` (default: all) into the refined table.

    Only the partitions written are replaced. `extra_columns` are raw fields to pass through. Any
    that the table lacks are added to its schema, and later runs include them whenever they are
    present in the raw data.
    """
    trips_df = lake.raw.read_trips(services, months)
    evolved_columns = [
        name
        for name in lake.extra_columns()
        if name in map(str.lower, trips_df.columns)
    ]
    write_refined(
        lake,
        trips_df,
        list(dict.fromkeys([*evolved_columns, *map(str.lower, extra_columns)])),
    )


def run_quarantine(
    lake: Lake, services: Iterable[str | Service], months: Sequence[str] | None = None
) -> None:
    """Quarantine the raw rows that the transform job rejects, with their rejection reasons."""
    write_quarantine(lake, lake.raw.read_trips(services, months))


def write_refined(
    lake: Lake, trips_df: DataFrame, extra_columns: Sequence[str] = ()
) -> None:
    """Overwrite the refined partition of every source file that has valid trips in `trips_df`.

    A file with no valid trips leaves its partition unchanged, so a bad delivery can't empty a
    month. Rows are already grouped by file, so the write needs no shuffle, and a large month is
    spread over as many tasks as it has input splits.
    """
    lake.trips.overwrite(refine(trips_df, extra_columns))
    logger.info("wrote %s", lake.trips.full_name)


def write_quarantine(lake: Lake, trips_df: DataFrame) -> None:
    """Overwrite the quarantine partition of each file in `trips_df`, clearing it if no rows fail.

    Rejected rows are sparse and spread across all input splits. Rebalancing avoids small output
    files, and splits any month that has many rejected rows.
    """
    table = lake.quarantine
    rejected_df = get_rejected_trips(trips_df).select(*QUARANTINE_COLUMNS)
    is_rerun = table.attach()
    table.overwrite(rejected_df.hint("rebalance", *FILE))
    if is_rerun:
        clean_files_df = (
            trips_df.select(*FILE)
            .distinct()
            .subtract(rejected_df.select(*FILE).distinct())
        )
        table.clear(clean_files_df.collect())
