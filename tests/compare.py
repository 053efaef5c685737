"""Test helpers for comparing results and inspecting data files and physical plans."""

from __future__ import annotations

import io
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import DataFrame

from tripstrata.sources.files import Folder

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a 1e-9 tolerance."""
    actual_rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(expected_rows), (actual_rows[:5], expected_rows[:5])
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or row == tuple(map(_approx_if_float, expected_row))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running `sql` in DuckDB on `data_dir`."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        expected = conn.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(actual, expected.fetchall())


def local_path(folder: Folder) -> Path:
    return Path(urlparse(folder.path).path)


def list_data_files(folder: Folder) -> set[str]:
    """Recursively list the Parquet files in `folder`. Each write generates new file names."""
    root = local_path(folder)
    return {str(path.relative_to(root)) for path in root.rglob("part-*.parquet")}


def find_changed_folders(files_before: set[str], folder: Folder) -> set[str]:
    """Return subfolders with files added or removed since a `list_data_files(folder)` snapshot."""
    return {str(Path(name).parent) for name in files_before ^ list_data_files(folder)}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: tuple) -> list:
    rounded = (
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded]


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
