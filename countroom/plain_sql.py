"""Reference DuckDB SQL for cross-checking query results in a second engine.

Each query's SQL is stored next to its code, in ``sql/<query>.sql``. It reads the input tables by
name, and a ``$other`` placeholder expands to the statement in ``other.sql`` as a subquery.
"""

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    return statement(query.__name__) if query.__name__ in _SQL_FILES else None


def statement(name: str) -> str:
    """Read ``<name>.sql`` and recursively expand its subquery placeholders."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{statement(match[1])})", template)
