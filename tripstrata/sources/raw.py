"""The raw layer: one Parquet folder per service and month, `<service>_tripdata_<month>-01`."""

from __future__ import annotations

import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.operators.conform import require_timestamp_columns
from tripstrata.operators.unify import unify, union_all
from tripstrata.services import Service, resolve_services
from tripstrata.session import run_concurrently
from tripstrata.sources.catalog import Database, Table
from tripstrata.sources.files import Folder, list_monthly_entries

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"

# SQL expression that extracts the raw folder name from a row's input file path.
FOLDER_NAME_EXPR = (
    "substring_index(substring_index(input_file_name(), '/', -2), '/', 1)"
)


@dataclass(frozen=True)
class RawLayer:
    """The raw layer rooted at `folder`. Writes register a staging table in `work_database`."""

    folder: Folder
    work_database: Database

    def month_folders(
        self, service: Service, months: Sequence[str] | None = None
    ) -> dict[str, Folder]:
        """Return the service's existing folders by month, optionally filtered to `months`."""
        return list_monthly_entries(
            self.folder, f"{service.name}_tripdata_", "-01", months
        )

    def overwrite(self, service: Service, months: Sequence[str], df: DataFrame) -> None:
        """Overwrite the folders for `months`, which must equal the `file_month` values in `df`.

        The folders are written as table partitions, the only way Spark can write to many custom
        locations in a single pass. The input is read once with no shuffle, and the existing
        folders stay intact until all tasks have succeeded.
        """
        if not months:
            return
        folders = {
            month: self.folder / f"{service.name}_tripdata_{month}-01"
            for month in months
        }
        name = f"raw_write_{uuid.uuid4().hex}"
        table = Table(
            self.work_database, name, ["file_month"], location=self.folder / "_staging"
        )
        try:
            table.register(df.dtypes)
            table.place_partitions(folders)
            table.overwrite(df)
        finally:
            table.detach()
        metadata = json.dumps({"schema": df.drop("file_month").schema.jsonValue()})
        for folder in folders.values():
            folder.mark(_SUCCESS_MARKER, metadata)

    def read(self, service: Service, months: Sequence[str] | None = None) -> DataFrame:
        """Read the service's raw data, optionally filtered to `months`.

        Raises if a folder is partially written or lacks the timestamp columns. Each distinct schema
        gets its own scan, because a single scan would fail on conflicting types and silently
        return null for a column that is missing from one folder.
        """
        spark = self.folder.spark
        folders = list(self.month_folders(service, months).values())
        if not folders:
            logger.warning(
                "found no %s month to read in %s", service.name, self.folder.path
            )
            fields = {
                **service.fields,
                "service": "string",
                "month_start": "date",
            }.items()
            return spark.range(0).select(
                *(F.lit(None).cast(t).alias(name) for name, t in fields)
            )
        by_schema = defaultdict(list)
        for folder, schema in zip(
            folders, run_concurrently(spark, _read_stored_schema, folders)
        ):
            by_schema[schema].append(folder.path)
        dfs = [
            spark.read.schema(schema).parquet(*paths)
            for schema, paths in by_schema.items()
        ]
        for df in dfs:
            require_timestamp_columns(df, service)
        return union_all(dfs)

    def read_trips(
        self, services: Iterable[str | Service], months: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the services into the unified trip schema, opening only the requested folders."""
        resolved = resolve_services(services)
        return union_all(
            unify(self.read(service, months), service) for service in resolved
        )


def _read_stored_schema(folder: Folder) -> StructType:
    """Read the schema from the success marker (saves a Spark job per month), or else infer it."""
    metadata = folder.note(_SUCCESS_MARKER)
    if metadata is None:
        raise RuntimeError(f"extract this half-written folder again: {folder.path}")
    if schema_json := json.loads(metadata or "{}").get("schema"):
        return StructType.fromJson(schema_json)
    return folder.spark.read.parquet(folder.path).schema
