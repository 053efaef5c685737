"""Table and column descriptions, stored as data and applied to tables as catalog comments."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEMA = "table_name string, column_name string, description string"

# Unicode whitespace. Excludes four control characters that Python's `\s` also matches.
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")

# Comments keyed by lowercase column name. The table comment is keyed by None.
Comments = Mapping[str | None, str]


class DescriptionSource(Protocol):
    """Interface for looking up table and column descriptions."""

    def of(self, table: str, columns: Sequence[str]) -> Comments:
        """Return the available descriptions for the table and columns. Names must be lowercase."""


@dataclass(frozen=True)
class DescriptionMap:
    """Descriptions defined in code, keyed by table name."""

    tables: Mapping[str, Comments]

    def of(self, table: str, columns: Sequence[str]) -> Comments:
        comments = self.tables.get(table, {})
        return {name: comments[name] for name in (None, *columns) if name in comments}


@dataclass(frozen=True)
class DescriptionTable:
    """Descriptions as rows of `table_name`, `column_name` (null for the table) and `description`.

    Name matching ignores ASCII case, and duplicates resolve to the lexicographically smallest
    description. At most one row per column is collected, regardless of the size of `entries`.
    """

    entries: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> DescriptionTable:
        """Load descriptions from a Parquet table or a `.json` file containing an array of rows."""
        reader = spark.read.schema(_SCHEMA)
        if path.endswith(".json"):
            return cls(reader.json(path, multiLine=True, mode="FAILFAST"))
        return cls(reader.parquet(path))

    def of(self, table: str, columns: Sequence[str]) -> Comments:
        column = _ascii_lower("column_name")
        is_match = (_ascii_lower("table_name") == table) & (
            column.isNull() | column.isin(*columns)
        )
        descriptions_df = (
            self.entries.where(is_match & F.col("description").isNotNull())
            .groupBy(column)
            .agg(F.min("description"))
        )
        return dict(descriptions_df.collect())


def resolve_comments(
    descriptions: DescriptionSource, table: str, columns: Sequence[str]
) -> Comments:
    """Return the table comment unchanged and the column comments with whitespace collapsed."""
    comments = descriptions.of(table.lower(), [name.lower() for name in columns])
    return {
        name: comment if name is None else _WHITE_SPACE.sub(" ", comment).strip(" ")
        for name, comment in comments.items()
    }


def _ascii_lower(col_name: str) -> Column:
    return F.translate(col_name, string.ascii_uppercase, string.ascii_lowercase)
