"""Parquet tables in the session catalog: creation, schema evolution, comments and overwrites.

Tables are external, so their files are the source of truth and outlive any catalog entry. There
is no transaction log, so only one job should write to a partition at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.names import quoted
from tripstrata.operators.unify import union_all
from tripstrata.sources.comments import DescriptionSource, Comments, resolve_comments
from tripstrata.sources.files import Folder

SESSION_CATALOG = "spark_catalog"
_OVERWRITE_MODE = "partitionOverwriteMode"

# Each task keeps up to this many partition writers open, then falls back to a sort-based write.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32

# Schema file in the table folder, so a new catalog does not have to read every Parquet footer.
_COLUMNS_FILE = "_COLUMNS"

# An unpartitioned table points to its latest numbered edition folder that has this marker.
_EDITION_PATTERN = re.compile(r"edition-\d{8}")
_PUBLISHED_MARKER = "_PUBLISHED"

# Column names and types, as returned by `DataFrame.dtypes`.
Columns = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class Database:
    """A database whose tables are stored under `folder`. Its catalog must be configured."""

    name: str
    folder: Folder
    catalog: str = SESSION_CATALOG

    def __post_init__(self) -> None:
        conf_key = f"spark.sql.catalog.{self.catalog}"
        if self.catalog != SESSION_CATALOG and not self.spark.conf.get(conf_key, None):
            raise ValueError(f"unknown catalog {self.catalog!r}: {conf_key} is not set")

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    def full_name(self, table: str) -> str:
        """Return the fully qualified name (catalog.database.table) of a table or view."""
        return ".".join(map(quoted, (self.catalog, self.name, table)))

    def create(self) -> None:
        """Create the database if it does not exist."""
        name = f"{quoted(self.catalog)}.{quoted(self.name)}"
        if self.catalog != SESSION_CATALOG:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
        elif not self.spark.catalog.databaseExists(name):
            statement = f"CREATE DATABASE IF NOT EXISTS {name} LOCATION :path"
            self.spark.sql(statement, args={"path": self.folder.path})


class PartitionReaderMixin:
    """Partition-level reads for any class that provides `partition_by` and `read`."""

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions `df` would be written to, each as its values joined by "/"."""
        partitions_df = df.select(F.concat_ws("/", *self.partition_by)).distinct()
        return sorted(name for (name,) in partitions_df.collect())

    def read_partitions(self, names: Sequence[str]) -> DataFrame:
        """Read the given partitions. All others are pruned before the scan."""
        return self.read().where(F.concat_ws("/", *self.partition_by).isin(*names))

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the partitions `df` would be written to."""
        return self.read_partitions(self.partitions_of(df))


@dataclass(frozen=True)
class Table(PartitionReaderMixin):
    """A table that is created on first write and supports additive schema evolution.

    Writes match columns by name and fill missing columns with null. Rows are sorted by `sort_by`
    within each file to enable data skipping on those columns. If `descriptions` is set, every
    write also updates the table and column comments.
    """

    database: Database
    name: str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    descriptions: DescriptionSource | None = None
    location: Folder | None = None
    described_as: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.database.spark

    @property
    def full_name(self) -> str:
        return self.database.full_name(self.name)

    @property
    def folder(self) -> Folder:
        """The table's root folder: `location` if set, otherwise `<database folder>/<name>`."""
        return self.location or self.database.folder / self.name

    def attach(self) -> bool:
        """Register a stored table in this session's catalog. Return False if it was never written.

        This lets separate tasks share tables without a persistent metastore. Raises an error if
        a catalog entry with the same name points to different storage.
        """
        if self.spark.catalog.tableExists(self.full_name):
            self._require_own()
            return True
        columns = self._stored_columns()
        if columns:
            self.register(columns)
        return bool(columns)

    def refresh(self) -> bool:
        """Pick up writes from other sessions. Return False if the table does not exist."""
        if not self.attach():
            return False
        self._follow_storage()
        self.spark.catalog.refreshTable(self.full_name)
        return True

    def read(self) -> DataFrame:
        """Refresh the table and read it through the catalog by its fully qualified name."""
        if not self.refresh():
            raise FileNotFoundError(
                f"no job has written a table at {self.folder.path} yet"
            )
        return self.spark.table(self.full_name)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned.

        New files are staged and committed only after all tasks succeed, so a failed write leaves
        the existing data readable and needs no cleanup.
        """
        if self.partition_by:
            self._insert(df, overwrite=True)
        else:
            self.prepare(df)()

    def prepare(self, df: DataFrame) -> Callable[[], None]:
        """Stage an overwrite of an unpartitioned table and return a callback that commits it.

        Data is written to a new folder, and the commit adds a marker that identifies it as current
        to any catalog. The previous folder is retained so that running queries can finish.
        """
        edition = self.folder / f"edition-{self._last_edition() + 1:08d}"
        dtypes = self._column_types() if self.attach() else {}
        cast_cols = (
            F.col(quoted(c)).cast(dtypes.get(c.lower(), dtype))
            for c, dtype in df.dtypes
        )
        df.select(*cast_cols).write.parquet(edition.path)

        def commit() -> None:
            self._make_room_for(df.dtypes)
            edition.mark(_PUBLISHED_MARKER)
            self._follow_storage()

        return commit

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table as new files."""
        self._insert(df, overwrite=False)

    def clear(self, partitions: Iterable[Sequence]) -> None:
        """Truncate the partitions with the given values, skipping any that do not exist.

        `overwrite` cannot do this, because it only replaces partitions present in its input.
        """
        clause = ", ".join(f"{quoted(name)} = ?" for name in self.partition_by)
        nulls = ", ".join("NULL" for _ in self.read().drop(*self.partition_by).columns)
        statement = f"INSERT OVERWRITE {self.full_name} PARTITION ({clause}) SELECT {nulls} LIMIT 0"
        for values in {tuple(map(str, values)) for values in partitions} & set(
            self.partitions()
        ):
            self.spark.sql(statement, args=list(values))

    def create(self, columns: Columns) -> None:
        """Create the table with these columns, unless it exists in the catalog or in storage."""
        if not self.attach():
            self.register(columns)
            self._note_columns()

    def register(self, columns: Columns) -> None:
        """Register the table in the catalog with these columns and recover its partitions.

        Dynamic partition overwrite is set as a table option. If it were a session setting, another
        thread could disable it mid-job, and the job would then overwrite the whole table.
        """
        self.folder.create()
        storage_clause = (
            f"USING parquet OPTIONS ({_OVERWRITE_MODE} 'dynamic') LOCATION :path"
        )
        self._declare(columns, storage_clause, self._data_folder())
        if self.partition_by:
            self._recover_partitions()

    def place_partitions(self, locations: Mapping[str, Folder]) -> None:
        """Add partitions at custom locations. The table must have exactly one partition column."""
        (column,) = self.partition_by
        clauses, params = [], {}
        for index, (value, folder) in enumerate(locations.items()):
            clauses.append(
                f"PARTITION ({quoted(column)} = :value{index}) LOCATION :path{index}"
            )
            params |= {f"value{index}": value, f"path{index}": folder.path}
        self.spark.sql(
            f"ALTER TABLE {self.full_name} ADD {' '.join(clauses)}", args=params
        )

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the values of each partition, as reported by `SHOW PARTITIONS`."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
        return [
            tuple(part.partition("=")[2] for part in row[0].split("/")) for row in rows
        ]

    def stored_partitions(self) -> list[tuple[str, ...]]:
        """Return the values of each partition that has a folder in storage."""
        partitions = [()]
        for column in self.partition_by:
            partitions = [
                (*values, name.partition("=")[2])
                for values in partitions
                for name in self.partition_folder(values).names()
                if name.startswith(f"{column}=")
            ]
        return partitions

    def partition_folder(self, values: Sequence[str]) -> Folder:
        """Return the folder for the given values of the leading partition columns."""
        return self.folder / "/".join(map("=".join, zip(self.partition_by, values)))

    def files(self) -> DataFrame:
        """List each data file's partition columns, `path` and `length` without opening it."""
        # An empty listing has no partition columns, so take them from the table schema.
        empty_df = self.read().select(*self.partition_by).limit(0)
        files_df = self.spark.read.load(self.folder.path, "binaryFile")
        return union_all([files_df, empty_df]).select(
            *self.partition_by, "path", "length"
        )

    def is_stream_sink(self) -> bool:
        """Return whether this is a streaming file sink, where Spark reads only logged files."""
        return (self.folder / "_spark_metadata").exists()

    def comments(self) -> Comments:
        """Return the catalog's table comment (keyed by None) and column comments; '' if unset."""
        fields = self.spark.table(self.full_name).schema
        by_column = {
            field.name.lower(): field.metadata.get("comment", "") for field in fields
        }
        return {
            None: self.spark.catalog.getTable(self.full_name).description or "",
            **by_column,
        }

    def detach(self) -> None:
        """Drop the table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name}")

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        self._make_room_for(df.dtypes)
        input_cols = {c.lower() for c in df.columns}
        aligned_df = df.selectExpr(
            *(
                (
                    quoted(c)
                    if c.lower() in input_cols
                    else f"CAST(NULL AS {dtype}) AS {quoted(c)}"
                )
                for c, dtype in self.spark.table(self.full_name).dtypes
            )
        )
        if self.sort_by:
            aligned_df = aligned_df.sortWithinPartitions(
                *self.partition_by, *self.sort_by
            )
        self._write(aligned_df, overwrite)
        if df.sparkSession is not self.spark:
            # Streaming micro-batches run in a cloned session with its own cached file listings.
            self.spark.catalog.refreshTable(self.full_name)

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        if self.partition_by and not self.sort_by:
            _enable_concurrent_writers(df.sparkSession)
        df.write.insertInto(self.full_name, overwrite=overwrite)

    def _declare(self, columns: Columns, storage_clause: str, folder: Folder) -> None:
        """Run CREATE TABLE with bound parameters to preserve quotes, backslashes and `${...}`."""
        self.database.create()
        comments = self._wanted_comments(columns)
        fields = []
        params = {"table": comments.get(None, ""), "path": folder.path}
        for index, (name, dtype) in enumerate(columns):
            fields.append(f"{quoted(name)} {dtype} COMMENT :column{index}")
            params[f"column{index}"] = comments.get(name.lower(), "")
        partition_cols = ", ".join(map(quoted, self.partition_by))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({', '.join(fields)}) {storage_clause}"
            + (f" PARTITIONED BY ({partition_cols})" if partition_cols else "")
            + " COMMENT :table",
            args=params,
        )

    def _make_room_for(self, columns: Columns) -> None:
        """Create the table or add any missing columns, without rewriting data files."""
        missing = set(self.partition_by) - {name.lower() for name, _ in columns}
        if missing:
            raise ValueError(
                f"rows for {self.full_name} lack {', '.join(sorted(missing))}"
            )
        if not self.refresh():
            self.register(columns)
            self._note_columns()
            return
        if self._add_columns(columns):
            self._note_columns()
        if self.descriptions is not None:
            self._update_comments(self.comments())

    def _add_columns(self, columns: Columns) -> bool:
        existing = self._column_types()
        new_cols = [
            f"{quoted(c)} {dtype}" for c, dtype in columns if c.lower() not in existing
        ]
        if new_cols:
            self.spark.sql(
                f"ALTER TABLE {self.full_name} ADD COLUMNS ({', '.join(new_cols)})"
            )
        return bool(new_cols)

    def _column_types(self) -> dict[str, str]:
        return {
            name.lower(): dtype
            for name, dtype in self.spark.table(self.full_name).dtypes
        }

    def _follow_storage(self) -> None:
        """Sync the catalog entry with storage, updating only stale metadata."""
        self._add_columns(self._noted_columns())
        if self.partition_by:
            self._recover_partitions()
        elif (path := self._data_folder().path) != self._definition()["location"]:
            self.spark.sql(
                f"ALTER TABLE {self.full_name} SET LOCATION :path", args={"path": path}
            )

    def _recover_partitions(self) -> None:
        stored = set(self.stored_partitions())
        if stored and not self.is_stream_sink() and stored - set(self.partitions()):
            self.spark.catalog.recoverPartitions(self.full_name)

    def _require_own(self) -> None:
        """Validate the overwrite mode, location and partitioning of the existing catalog entry.

        Streaming sinks skip the partitioning check: Spark infers their partitions from the
        metadata log and finds none while it is empty.
        """
        metadata = self._definition()
        location = re.sub(
            f"/{_EDITION_PATTERN.pattern}$", "", metadata.get("location", "")
        )
        options = metadata.get("storage_properties", {})
        mode = {name.lower(): value for name, value in options.items()}.get(
            _OVERWRITE_MODE.lower()
        )
        partition_cols = metadata.get("partition_columns", [])
        partitioning_matches = (
            partition_cols == list(self.partition_by) or self.is_stream_sink()
        )
        if (mode, location) != (
            "dynamic",
            self.folder.path,
        ) or not partitioning_matches:
            raise ValueError(
                f"{self.full_name} exists with another overwrite mode, partitioning or location:"
                f" {mode}, {partition_cols}, {location}"
            )

    def _update_comments(self, current: Comments) -> None:
        columns = self.spark.table(self.full_name).dtypes
        desired = self._wanted_comments(columns)
        changed = {
            name: desired.get(name, "")
            for name in {*current, *desired}
            if current.get(name, "") != desired.get(name, "")
        }
        if changed.keys() & set(self.partition_by):
            # Spark cannot alter a partition column, so re-register the table over the same files.
            self.detach()
            self.register(columns)
            return
        for name, comment in changed.items():
            statement = (
                f"COMMENT ON TABLE {self.full_name} IS :text"
                if name is None
                else f"ALTER TABLE {self.full_name} ALTER COLUMN {quoted(name)} COMMENT :text"
            )
            self.spark.sql(statement, args={"text": comment})

    def _wanted_comments(self, columns: Columns) -> Comments:
        if self.descriptions is None:
            return {}
        return resolve_comments(
            self.descriptions, self.described_as or self.name, list(dict(columns))
        )

    def _definition(self) -> dict:
        return get_table_metadata(self.spark, self.full_name)

    def _note_columns(self) -> None:
        self.folder.mark(
            _COLUMNS_FILE, json.dumps(self.spark.table(self.full_name).dtypes)
        )

    def _noted_columns(self) -> Columns:
        return json.loads(self.folder.note(_COLUMNS_FILE) or "[]")

    def _stored_columns(self) -> Columns:
        """Return the columns from the schema file, or infer them from externally written files."""
        if saved_columns := self._noted_columns():
            return saved_columns
        folder = self._data_folder()
        visible = {name for name in folder.names() if name[0] not in "_."} - set(
            self._editions()
        )
        if (
            not visible
            or not self.spark.read.load(folder.path, "binaryFile").inputFiles()
        ):
            return []
        return self.spark.read.option("mergeSchema", True).parquet(folder.path).dtypes

    def _editions(self) -> list[str]:
        return list(filter(_EDITION_PATTERN.fullmatch, self.folder.names()))

    def _last_edition(self) -> int:
        return max(
            (int(name.partition("-")[2]) for name in self._editions()), default=0
        )

    def _data_folder(self) -> Folder:
        editions = (self.folder / name for name in reversed(self._editions()))
        return next(
            (folder for folder in editions if (folder / _PUBLISHED_MARKER).exists()),
            self.folder,
        )


def get_table_metadata(spark: SparkSession, full_name: str) -> dict:
    """Return the session catalog's metadata for a table or view."""
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {full_name} AS JSON").collect()[0][0]
    )


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures them.

    Without them, each task buffers all its rows to sort by partition, at roughly ten times their
    Parquet size. The setting is never reset, because that would break any write that another
    thread has planned in the meantime.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, str(_OPEN_FILES))
