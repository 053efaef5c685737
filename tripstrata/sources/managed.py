"""Managed tables in a non-session catalog, which handles their storage and commits."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.session import checkpoint
from tripstrata.sources.catalog import SESSION_CATALOG, Columns, Database, Table

# Table property that identifies the lake that owns the table.
_OWNER_PROPERTY = "tripstrata.folder"


def resolve_table(database: Database, name: str, *layout, **options) -> Table:
    """Return a `Table` or `ManagedTable` depending on the catalog. Arguments match `Table`."""
    table_cls = Table if database.catalog == SESSION_CATALOG else ManagedTable
    return table_cls(database, name, *layout, **options)


class ManagedTable(Table):
    """A table in its catalog's default format and location. `folder` only identifies its owner."""

    def register(self, columns: Columns) -> None:
        self._declare(
            columns, f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = :path)", self.folder
        )

    def prepare(self, df: DataFrame) -> Callable[[], None]:
        return partial(self._insert, checkpoint(df), overwrite=True)

    def partitions(self) -> list[tuple[str, ...]]:
        return [tuple(name.split("/")) for name in self.partitions_of(self.read())]

    def files(self) -> DataFrame:
        """List data files by scanning only the partition columns, as the catalog lists no files."""
        block_end = F.input_file_block_start() + F.input_file_block_length()
        df = self.read().withColumns({"path": F.input_file_name(), "length": block_end})
        return df.groupBy(*self.partition_by, "path").agg(
            F.max("length").alias("length")
        )

    def _write(self, df: DataFrame, overwrite: bool) -> None:
        writer = df.writeTo(self.full_name)
        if not overwrite:
            writer.append()
        elif self.partition_by:
            writer.overwritePartitions()
        else:
            writer.overwrite(F.lit(True))

    def _require_own(self) -> None:
        owner = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name}").collect()
        ).get(_OWNER_PROPERTY)
        if owner != self.folder.path:
            raise ValueError(f"{self.full_name} belongs to another location: {owner}")

    def _follow_storage(self) -> None:
        """No-op: every write goes through the catalog, so its metadata is never stale."""

    def _note_columns(self) -> None:
        """No-op: the catalog persists across sessions, so no schema file is needed."""

    def _stored_columns(self) -> Columns:
        return []
