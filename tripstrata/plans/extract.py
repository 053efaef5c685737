"""The extract job: load landing files into the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tripstrata.months import first_day, month_range
from tripstrata.operators.conform import conform_with_bad_fields
from tripstrata.operators.unify import union_all
from tripstrata.services import Service, resolve_services
from tripstrata.session import run_concurrently
from tripstrata.sources.lake import Lake
from tripstrata.sources.landing import Landing, count_rows_by_month

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractResult:
    """The result of an extract for one service.

    `missing` lists the requested months that have no rows; their raw folders, if any, are left
    unchanged. `damaged_rows` counts the loaded rows in which an unparseable value was set to null.
    """

    service: str
    loaded: list[str]
    missing: list[str]
    damaged_rows: int


def run_extract(
    lake: Lake,
    landing: Landing,
    date_start: str,
    date_end: str,
    services: Iterable[str | Service],
) -> list[ExtractResult]:
    """Load the months from `date_start` through `date_end` (`dd/MM/yyyy`) into the raw layer.

    Malformed dates, a reversed range and unknown services are rejected before anything is written.
    """
    return extract_months(lake, landing, services, month_range(date_start, date_end))


def extract_months(
    lake: Lake,
    landing: Landing,
    services: Iterable[str | Service],
    months: Sequence[str] | None = None,
) -> list[ExtractResult]:
    """Overwrite the raw folders of `months` (default: all landed months) with conformed data.

    Columns added to the refined table by schema evolution are treated as part of the declared
    schema when present in a file.
    """
    for month in months or ():
        first_day(month)
    evolved_columns = lake.extra_columns()
    return run_concurrently(
        lake.spark,
        lambda service: _extract_service(
            lake, landing, service, months, evolved_columns
        ),
        resolve_services(services),
    )


def _extract_service(
    lake: Lake,
    landing: Landing,
    service: Service,
    months: Sequence[str] | None,
    evolved_columns: Mapping[str, str],
) -> ExtractResult:
    landing_dfs = landing.read(service, months)
    loaded_months = list(count_rows_by_month(landing_dfs))
    missing_months = [month for month in months or () if month not in loaded_months]
    if missing_months:
        logger.warning("no %s file for %s", service.name, ", ".join(missing_months))
    if not loaded_months:
        return ExtractResult(
            service.name, loaded_months, missing_months, damaged_rows=0
        )

    undeclared = {name.lower() for df in landing_dfs for name in df.columns} - set(
        service.fields
    )
    evolved_service = service.with_fields(
        **{c: evolved_columns[c] for c in evolved_columns if c in undeclared}
    )
    conformed_df = union_all(
        conform_with_bad_fields(df, evolved_service, keep=["file_month"])
        for df in landing_dfs
    )
    observation = Observation()
    observed_df = conformed_df.observe(
        observation, F.expr("count_if(bad_fields != '') AS rows")
    )
    lake.raw.overwrite(service, loaded_months, observed_df.drop("bad_fields"))
    malformed_count = observation.get["rows"]
    logger.info("extracted %s for %s", service.name, ", ".join(loaded_months))
    if malformed_count:
        logger.warning(
            "%d %s rows had unreadable cells, now null", malformed_count, service.name
        )
    return ExtractResult(service.name, loaded_months, missing_months, malformed_count)
