"""DuckDB SQL that serves as an independent reference implementation of the queries.

Each statement is stored as `sql/<function name>.sql` in the query function's package.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
