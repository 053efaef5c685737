"""A partitioned table with snapshot isolation, so analysts can query it during overwrites.

Overwriting a Parquet partition deletes files that a running query may still need, and is not
atomic across partitions. Here a write only adds files, under a new version number. Analysts query
a view, which switches from one complete version to the next in a single catalog update.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.functions.names import quoted
from tripstrata.sources.catalog import PartitionReaderMixin, Table, get_table_metadata
from tripstrata.sources.comments import Comments
from tripstrata.sources.files import Folder

# The version that wrote a partition, then its partition values, formatted as in the folder names.
StoredPartition = tuple[str, ...]


@dataclass(frozen=True)
class VersionedTable(PartitionReaderMixin):
    """A view `name` backed by the table `stored`, whose first partition column is `version`.

    A version stores only the partitions that it replaces or adds. Superseded ones are retained, so
    running queries can finish and earlier versions stay readable until they expire. Supports a
    single writer and concurrent readers. If `draft` is set, writes go to that unpublished version.
    """

    name: str
    stored: Table
    draft: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.stored.spark

    @property
    def full_name(self) -> str:
        return self.stored.database.full_name(self.name)

    @property
    def folder(self) -> Folder:
        return self.stored.folder

    @property
    def partition_by(self) -> tuple[str, ...]:
        return tuple(self.stored.partition_by[1:])

    def attach(self) -> bool:
        """Register the backing table in the catalog. Return False if nothing is published."""
        return self.stored.attach() and bool(self.versions())

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of `version` (default: latest). Later writes don't affect it."""
        if version is not None:
            return self.spark.sql(self._select(version))
        self._point_view()
        return self.spark.table(self.full_name)

    def files(self) -> DataFrame:
        """Return the partition columns, `path` and `length` of each file in the latest version."""
        is_current = self._condition(self.partitions_in(self.newest()))
        return self.stored.files().where(is_current).drop("version")

    def comments(self) -> Comments:
        """Return the table comment (keyed by None) and column comments, which the view shares."""
        return self.stored.comments()

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in `df` by writing a new version."""
        version = self.stage(df)
        if self.draft is None:
            self.publish(version)

    def begin(self) -> int:
        """Allocate the next version number."""
        version = 1 + max(self._reached("begun"), default=0)
        self._mark("begun", version)
        self.stored.partition_folder([str(version)]).create_own()
        return version

    def stage(self, df: DataFrame) -> int:
        """Write `df` to an unpublished version and return the version number."""
        version = self.draft or self.begin()
        self.stored.overwrite(df.withColumn("version", F.lit(version)))
        self._mark("written", version)
        return version

    def is_staged(self, version: int) -> bool:
        """Return whether a write to this version has succeeded."""
        return version in self._reached("written")

    def publish(self, version: int) -> None:
        """Atomically publish a staged version. An empty one is skipped unless it is the first."""
        if not self.is_staged(version):
            raise ValueError(f"version {version} was not staged, or its load failed")
        if not self.versions() or self.stored.partition_folder([str(version)]).names():
            self._mark("published", version)
            self._point_view()

    def withdraw(self, version: int) -> None:
        """Permanently roll back a version, atomically reverting its partitions."""
        if version not in self.versions()[1:]:
            raise ValueError(
                f"version {version} is not published on top of an earlier one"
            )
        self._mark("withdrawn", version)
        self._point_view()

    def versions(self) -> list[int]:
        """Return the readable versions, oldest first."""
        return sorted(self._in_force() - self._reached("expired"))

    def newest(self) -> int:
        """Return the latest readable version."""
        if not self.attach():
            raise FileNotFoundError(
                f"no job has written a table at {self.folder.path} yet"
            )
        return self.versions()[-1]

    def partitions_in(self, version: int) -> set[StoredPartition]:
        """Return the most recent copy of each partition as of `version`."""
        if version not in self.versions():
            raise ValueError(
                f"version {version} has expired or is not among the published ones:"
                f" {self.versions()}"
            )
        visible_versions = {v for v in self._in_force() if v <= version}
        partitions = (
            p for p in self.stored.stored_partitions() if int(p[0]) in visible_versions
        )
        oldest_first = sorted(partitions, key=lambda p: int(p[0]))
        return set({p[1:]: p for p in oldest_first}.values())

    def expire(self, keep: int) -> list[Folder]:
        """Expire all but the latest `keep` versions and clean up unreferenced partitions.

        The library deletes only partitions written by the current run. The folders of any other
        unreferenced partitions are returned for a storage administrator to remove.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        for version in self.versions()[:-keep]:
            self._mark("expired", version)
        referenced = set().union(*map(self.partitions_in, self.versions()))
        published = self._reached("published")
        unreferenced = [
            self.stored.partition_folder(partition)
            for partition in self.stored.stored_partitions()
            if int(partition[0]) in published and partition not in referenced
        ]
        remaining = [folder for folder in unreferenced if not folder.remove_if_own()]
        self.stored.refresh()
        return remaining

    def _in_force(self) -> set[int]:
        return self._reached("published") - self._reached("withdrawn")

    def _mark(self, state: str, version: int) -> None:
        """Record a version's state as an empty marker file, so any catalog can restore the view."""
        (self.folder / "_versions" / state).mark(str(version))

    def _reached(self, state: str) -> set[int]:
        return set(map(int, (self.folder / "_versions" / state).names()))

    def _point_view(self) -> None:
        query = self._select(self.newest())
        if not self.spark.catalog.tableExists(self.full_name):
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.full_name} AS {query}")
        elif (
            view_sql := get_table_metadata(self.spark, self.full_name).get("view_text")
        ) == query:
            return
        elif view_sql is None:
            raise ValueError(
                f"{self.full_name} exists, but is not a view of {self.folder.path}"
            )
        else:
            # CREATE OR REPLACE would drop the view first, and a reader could find it missing.
            self.spark.sql(f"ALTER VIEW {self.full_name} AS {query}")
        statement = f"ALTER VIEW {self.full_name} SET TBLPROPERTIES ('comment' = :text)"
        self.spark.sql(statement, args={"text": self.comments()[None]})

    def _select(self, version: int) -> str:
        """Build the SQL query for `version`. All other partitions are pruned before the scan."""
        condition = self._condition(self.partitions_in(version))
        self.stored.refresh()
        return (
            f"SELECT * EXCEPT (version) FROM {self.stored.full_name} WHERE {condition}"
        )

    def _condition(self, partitions: Iterable[StoredPartition]) -> str:
        columns = ", ".join(map(quoted, self.stored.partition_by))
        in_list = ", ".join(f"'{'/'.join(values)}'" for values in sorted(partitions))
        return f"concat_ws('/', {columns}) IN ({in_list})" if in_list else "false"
