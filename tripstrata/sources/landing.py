"""Landing zone readers that supply monthly source files to the extract job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_label, to_micros
from tripstrata.operators.deliveries import get_latest_deliveries
from tripstrata.operators.unify import union_all
from tripstrata.services import Service
from tripstrata.session import run_concurrently
from tripstrata.sources.data_folder import read_table
from tripstrata.sources.files import Folder, list_monthly_entries


@dataclass(frozen=True)
class Landing(ABC):
    """Base class for a landing folder that receives each service's monthly files."""

    spark: SparkSession
    path: str

    @abstractmethod
    def read(
        self, service: Service, months: Sequence[str] | None = None
    ) -> list[DataFrame]:
        """Read the current files for `months` (default: all) as delivered, with `file_month`.

        Returns one DataFrame per distinct source schema.
        """


class MonthlyFiles(Landing):
    """Reads one Parquet file or folder per month, named `<service>_tripdata_<month>.parquet`."""

    def read(
        self, service: Service, months: Sequence[str] | None = None
    ) -> list[DataFrame]:
        folder = Folder(self.spark, str(self.path))
        if not folder.exists():
            raise FileNotFoundError(f"there is no landing folder {self.path}")
        files = list_monthly_entries(
            folder, f"{service.name}_tripdata_", ".parquet", months
        )

        def read_month(month: str) -> DataFrame:
            return self.spark.read.parquet(files[month].path).withColumn(
                "file_month", F.lit(month)
            )

        dfs_by_schema = defaultdict(list)
        for df in run_concurrently(self.spark, read_month, files):
            dfs_by_schema[df.schema].append(df)
        return [union_all(dfs) for dfs in dfs_by_schema.values()]


class FirstDeliveries(Landing):
    """Reads a data folder's `<service>_trips` tables, where each `file_month` is one file."""

    def read(
        self, service: Service, months: Sequence[str] | None = None
    ) -> list[DataFrame]:
        trips_df = read_table(
            self.spark, self.path, f"{service.name}_trips", as_declared=False
        )
        return [_filter_by_months(trips_df, months)]


class LaterDeliveries(Landing):
    """Reads each month's latest delivery from a data folder's `<service>_updates` tables."""

    def read(
        self, service: Service, months: Sequence[str] | None = None
    ) -> list[DataFrame]:
        updates_df = read_table(self.spark, self.path, f"{service.name}_updates")
        return [get_latest_deliveries(_filter_by_months(updates_df, months))]


class NewestDeliveries(Landing):
    """Reads each month's latest update from a data folder, falling back to its initial delivery."""

    def read(
        self, service: Service, months: Sequence[str] | None = None
    ) -> list[DataFrame]:
        (trips_df,) = FirstDeliveries(self.spark, self.path).read(service, months)
        updates = LaterDeliveries(self.spark, self.path).read(service, months)
        return [
            trips_df.where(~F.col("file_month").isin(*count_rows_by_month(updates))),
            *updates,
        ]


class Delivery(NamedTuple):
    """Key of a delivered file. `micros` is its `delivered_at`, or None for an initial delivery."""

    service: str
    month: str
    micros: int | None

    @staticmethod
    def columns() -> list[Column]:
        """Return the key columns, derived from `service`, `month_start` and `delivered_at`."""
        return [F.col("service"), month_label("month_start"), to_micros("delivered_at")]


@dataclass(frozen=True)
class SelectedDeliveries(Landing):
    """Reads only the `chosen` deliveries. Expects at most one per service and month."""

    chosen: Collection[Delivery]

    def read(
        self, service: Service, months: Sequence[str] | None = None
    ) -> list[DataFrame]:
        deliveries = [
            delivery for delivery in self.chosen if delivery.service == service.name
        ]
        dfs = []
        if initial_months := [
            delivery.month for delivery in deliveries if delivery.micros is None
        ]:
            dfs += FirstDeliveries(self.spark, self.path).read(service, initial_months)
        if updates := [
            delivery for delivery in deliveries if delivery.micros is not None
        ]:
            updates_df = read_table(self.spark, self.path, f"{service.name}_updates")
            dfs.append(filter_by_deliveries(updates_df, updates))
        return [_filter_by_months(df, months) for df in dfs]


LAYOUTS = {
    "files": MonthlyFiles,
    "trips": FirstDeliveries,
    "updates": LaterDeliveries,
    "newest": NewestDeliveries,
}


def count_rows_by_month(dfs: Sequence[DataFrame]) -> dict[str, int]:
    """Return the row count per month, sorted by month. Only `file_month` is scanned."""
    counts = (df.groupBy("file_month").count().collect() for df in dfs)
    return dict(sorted(chain.from_iterable(counts)))


def filter_by_deliveries(
    updates_df: DataFrame, deliveries: Collection[Delivery]
) -> DataFrame:
    """Filter a service's raw updates to the given deliveries."""
    key = F.concat_ws("/", "file_month", to_micros("delivered_at"))
    filtered_df = _filter_by_months(
        updates_df, [delivery.month for delivery in deliveries]
    )
    return filtered_df.where(
        key.isin([f"{month}/{micros}" for _, month, micros in deliveries])
    )


def _filter_by_months(df: DataFrame, months: Sequence[str] | None) -> DataFrame:
    return df if months is None else df.where(F.col("file_month").isin(*months))
