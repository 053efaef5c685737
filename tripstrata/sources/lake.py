"""The data lake's raw, refined and trusted layers and their tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from tripstrata.operators.refine import REFINED_COLUMNS
from tripstrata.operators.unify import FILE
from tripstrata.sources.catalog import SESSION_CATALOG, Database, Table
from tripstrata.sources.comments import DescriptionMap, DescriptionSource
from tripstrata.sources.files import Folder, scratch_folder
from tripstrata.sources.managed import resolve_table
from tripstrata.sources.raw import RawLayer
from tripstrata.sources.versions import VersionedTable

DEFAULT_DESCRIPTIONS = DescriptionMap(
    {
        "trips": {
            None: "Trips of all services that have passengers, a positive total and both times.",
            "vendor_id": "Maker of the meter that recorded the trip.",
            "passenger_count": "Riders, as keyed in on the meter.",
            "total_amount": "The whole bill. Tips paid in cash are not recorded.",
            "pickup_ts": "Wall-clock time of the pickup.",
            "dropoff_ts": "Wall-clock time of the drop-off.",
            "pickup_hour": "Hour of the pickup, 0 to 23.",
            "pickup_minute": "Minute of the pickup, 0 to 59.",
            "dropoff_hour": "Hour of the drop-off, 0 to 23.",
            "dropoff_minute": "Minute of the drop-off, 0 to 59.",
            "service": "Fleet that drove the trip.",
            "month_start": "Month of the file that brought the trip; the pickup may lie outside.",
        },
        "monthly_mean_amount": {
            None: "What a trip cost on average, per pickup month and service.",
            "month_start": "First day of the pickup month.",
            "service": "Fleet that drove the trips.",
            "mean_amount": "Mean of the whole bill, to two decimals.",
        },
        "hourly_mean_passengers": {
            None: "How many riders share a trip at each hour of the day, over all services.",
            "hour": "Wall-clock hour of the pickup, 0 to 23.",
            "mean_passengers": "Mean riders per trip, to two decimals.",
        },
    }
)


@dataclass(frozen=True)
class Lake:
    """Storage locations of the lake's layers.

    Jobs share no other state: each reads the output of the upstream job.

    A `versioned` lake keeps the refined table's history, so reloads are isolated from readers and
    can be rolled back. Versioning is set on the first load; later jobs detect it from storage.
    """

    spark: SparkSession
    folder: Folder
    raw: RawLayer
    refined: Database
    trusted: Database
    descriptions: DescriptionSource
    versioned: bool = False
    draft: int | None = None

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        *,
        raw_path: str | None = None,
        catalog: str = SESSION_CATALOG,
        refined_db: str = "refined",
        trusted_db: str = "trusted",
        descriptions: DescriptionSource = DEFAULT_DESCRIPTIONS,
        versioned: bool = False,
    ) -> Lake:
        """Return the lake at `root`. Nothing is created until a job runs."""
        folder = Folder(spark, str(root)).qualified()
        raw_folder = (
            Folder(spark, str(raw_path)).qualified() if raw_path else folder / "raw"
        )
        refined = Database(refined_db, folder / "refined", catalog)
        trusted = Database(trusted_db, folder / "trusted", catalog)
        if versioned and (
            catalog != SESSION_CATALOG or (refined.folder / "trips").exists()
        ):
            raise ValueError(
                f"only a new lake in {SESSION_CATALOG} can be made versioned"
            )
        raw = RawLayer(
            raw_folder, work_database=replace(refined, catalog=SESSION_CATALOG)
        )
        return cls(spark, folder, raw, refined, trusted, descriptions, versioned)

    @classmethod
    def scratch(cls, spark: SparkSession, root: str | None = None, **options) -> Lake:
        """Return a lake with unique database names, at `root` or in a new scratch folder."""
        suffix = uuid.uuid4().hex
        db_names = {
            "refined_db": f"refined_{suffix}",
            "trusted_db": f"trusted_{suffix}",
        }
        return cls.at(spark, root or scratch_folder(spark).path, **db_names, **options)

    @property
    def progress(self) -> Folder:
        """The checkpoint folder used to resume interrupted loads and streams."""
        return self.folder / "progress"

    @property
    def trips(self) -> Table | VersionedTable:
        """The refined trips table.

        Nearly every file has a few pickups from other months. Sorting clusters them at either end,
        so a query on one pickup month can skip almost all data in the other months' files.
        """
        options = {"sort_by": ["pickup_ts"], "descriptions": self.descriptions}
        backing_table = Table(
            self.refined, "trip_versions", ("version", *FILE), **options
        )
        if self.versioned or backing_table.folder.exists():
            return VersionedTable(
                "trips", replace(backing_table, described_as="trips"), self.draft
            )
        return resolve_table(self.refined, "trips", FILE, **options)

    @property
    def history(self) -> VersionedTable:
        """The versioned trips table. Raises ValueError if the lake is not versioned."""
        if not isinstance(trips := self.trips, VersionedTable):
            raise ValueError(f"the lake at {self.folder.path} keeps no versions")
        return trips

    @contextmanager
    def one_version(self) -> Iterator[Lake]:
        """Yield a lake whose versioned writes are published together if the block succeeds."""
        if not isinstance(trips := self.trips, VersionedTable):
            yield self
            return
        version = trips.begin()
        yield replace(self, draft=version)
        if trips.is_staged(version):
            trips.publish(version)

    def extra_columns(self) -> dict[str, str]:
        """Return the names and types of columns added to the refined table by schema evolution."""
        columns = self.trips.read().dtypes if self.trips.attach() else []
        return {
            name.lower(): dtype
            for name, dtype in columns
            if name not in REFINED_COLUMNS
        }

    @property
    def quarantine(self) -> Table:
        """The table of rows rejected by the quality filter."""
        return resolve_table(self.refined, "quarantine", FILE)

    @property
    def monthly_mean_amount(self) -> Table:
        """The indicator table of mean total amount per pickup month and service."""
        return resolve_table(
            self.trusted, "monthly_mean_amount", descriptions=self.descriptions
        )

    @property
    def hourly_mean_passengers(self) -> Table:
        """The indicator table of mean passenger count per pickup hour."""
        return resolve_table(
            self.trusted, "hourly_mean_passengers", descriptions=self.descriptions
        )
