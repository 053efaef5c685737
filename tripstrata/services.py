"""Taxi service definitions and the declared schemas of their monthly files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Service:
    """A taxi service that delivers monthly trip files.

    `fields` maps lower-case field names to Spark types, in schema order. `pickup` and `dropoff`
    name the trip's timestamp fields. Timestamps are wall-clock (`timestamp_ntz`), so results don't
    depend on the time zone of the session that writes or reads them.
    """

    name: str
    pickup: str
    dropoff: str
    fields: Mapping[str, str] = field(hash=False)

    @property
    def schema(self) -> str:
        """The declared schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )

    def with_fields(self, **fields: str) -> Service:
        """Return a copy with additional schema fields, such as a newly introduced charge."""
        return replace(self, fields={**self.fields, **fields})


# Field names, types and order match each service's trip record files.
YELLOW = Service(
    name="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    fields={
        "vendorid": "bigint",
        "tpep_pickup_datetime": "timestamp_ntz",
        "tpep_dropoff_datetime": "timestamp_ntz",
        "passenger_count": "double",
        "trip_distance": "double",
        "ratecodeid": "double",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "bigint",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "congestion_surcharge": "double",
        "airport_fee": "double",
    },
)
GREEN = Service(
    name="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    fields={
        "vendorid": "bigint",
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string",
        "ratecodeid": "double",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "double",
        "trip_distance": "double",
        "fare_amount": "double",
        "extra": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "ehail_fee": "double",
        "improvement_surcharge": "double",
        "total_amount": "double",
        "payment_type": "double",
        "trip_type": "double",
        "congestion_surcharge": "double",
    },
)

SERVICES = (GREEN, YELLOW)
SERVICE_NAMES = tuple(service.name for service in SERVICES)


def resolve_services(services: Iterable[str | Service]) -> list[Service]:
    """Resolve service names or custom `Service` instances to a list deduplicated by name."""
    registry = dict(zip(SERVICE_NAMES, SERVICES))
    resolved: dict[str, Service] = {}
    for entry in services:
        service = entry if isinstance(entry, Service) else registry.get(entry)
        if service is None:
            raise ValueError(
                f"unknown service {entry!r}; expected one of {', '.join(registry)}"
            )
        resolved[service.name] = service
    if not resolved:
        raise ValueError("at least one service is needed")
    return list(resolved.values())
