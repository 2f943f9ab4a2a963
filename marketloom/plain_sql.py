"""Reference SQL for the named queries, used to cross-check their results in DuckDB.

Each query's SQL is in ``sql/<query>.sql`` next to its module. It is written for clarity rather than
scale, and may use the shared definitions in ``sources/sql/readings.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATH = Path(__file__).parent / "sources" / "sql" / "readings.sql"


def with_shared_sql(statement: str) -> str:
    """Prepend the shared SQL definitions so that the statement depends only on the landed tables."""
    return (
        f"{_SHARED_SQL_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
    )


def plain_sql(query: Callable) -> str | None:
    """Return self-contained SQL for a named query, or ``None`` if it has no SQL file (approximate and ML queries)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_sql(path.read_text(encoding="utf-8")) if path.exists() else None
