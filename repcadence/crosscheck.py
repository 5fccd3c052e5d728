"""Reference SQL for validating query results on another engine.

Each query's SQL is stored in ``sql/<function name>.sql`` next to its module. The statements target
DuckDB, read from views named after the source tables, and favour readability over performance.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).parent / "plans" / "sql" / "warehouse_terms.sql"


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``events``, ``monthly`` and ``rep_tiers``, to a statement."""
    return f"{_SHARED_CTES_PATH.read_text()}SELECT * FROM (\n{statement}\n)"


def load_crosscheck_sql(query_fn: Callable[..., object]) -> str | None:
    """Return a query function's reference SQL, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query_fn)).parent / "sql" / f"{query_fn.__name__}.sql"
    return with_shared_ctes(path.read_text()) if path.exists() else None
