"""Reference SQL (DuckDB dialect) defining each query's result, for documentation and tests.

Each statement is stored as `sql/<query name>.sql` next to the query's module. All statements may
use the relations defined in `sources/sql/trip_relations.sql`.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_TRIP_RELATIONS_PATH = Path(__file__).parent / "sources" / "sql" / "trip_relations.sql"


def plain_sql(query: Callable) -> str | None:
    """Return the query's self-contained SQL over the data folder's tables, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    relations, statement = (
        file.read_text(encoding="utf-8") for file in (_TRIP_RELATIONS_PATH, path)
    )
    return f"{relations}SELECT * FROM (\n{statement})"
