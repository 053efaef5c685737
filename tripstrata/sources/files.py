"""Folder and marker file utilities for any Hadoop-compatible file system.

Only folders created by the current run can be deleted.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripstrata.months import MONTH_PATTERN
from tripstrata.session import shared_folder

_made_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """A folder path that may not exist yet. `folder / "name"` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> Folder:
        """Return this folder with a scheme and absolute path, as required by catalogs."""
        fs, path = self._hadoop()
        return Folder(self.spark, fs.makeQualified(path).toString())

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        fs, path = self._hadoop()
        if not fs.mkdirs(path):
            raise OSError(f"cannot create the folder {self.path}")

    def create_own(self) -> None:
        """Create a folder that this run owns and may delete. Raise if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        self.create()
        _made_in_this_run.add(self.path)

    def remove_if_own(self) -> bool:
        """Delete the folder only if this run created it or an ancestor with `create_own`."""
        parts = self.path.split("/")
        parents = {"/".join(parts[:depth]) for depth in range(1, len(parts) + 1)}
        if ".." in parts or parents.isdisjoint(_made_in_this_run):
            return False
        fs, path = self._hadoop()
        return fs.delete(path, True)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def mark(self, name: str, content: str = "") -> None:
        """Write a small marker file with optional text content to the folder."""
        fs, path = (self / name)._hadoop()
        with closing(fs.create(path)) as stream:
            stream.write(content.encode())

    def note(self, name: str) -> str | None:
        """Return the content of a file written by `mark`, or None if it does not exist."""
        fs, path = (self / name)._hadoop()
        if not fs.exists(path):
            return None
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def rename_to(self, target: Folder) -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        fs, path = self._hadoop()
        if target.exists() or not fs.rename(path, target._hadoop()[1]):
            raise FileExistsError(f"cannot rename {self.path} to {target.path}")

    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a unique scratch path under the cluster's shared folder."""
    return Folder(spark, shared_folder(spark)) / f"tripstrata-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it recursively on exit."""
    folder = scratch_folder(spark)
    folder.create_own()
    try:
        yield folder
    finally:
        folder.remove_if_own()


def list_monthly_entries(
    folder: Folder, prefix: str, suffix: str, months: Sequence[str] | None
) -> dict[str, Folder]:
    """Return `<prefix><yyyy-MM><suffix>` entries keyed by month, limited to `months` if given."""
    pattern = re.compile(f"{re.escape(prefix)}({MONTH_PATTERN}){re.escape(suffix)}")
    matches = filter(None, map(pattern.fullmatch, folder.names()))
    return {
        match[1]: folder / match[0]
        for match in matches
        if months is None or match[1] in months
    }
