"""Discovery of snapshot queries and their reference SQL definitions.

A query's definition is ``sql/NAME.sql`` in its package, in the DuckDB dialect. It favors
readability over performance, uses the query's default dates, and may use ``shared_views.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from playtally.models import queries as models
from playtally.operators import queries as operators
from playtally.plans import queries as plans
from playtally.reports import queries as reports
from playtally.streaming import queries as streaming

_SHARED_VIEWS_PATH = Path(__file__).with_name("shared_views.sql")


def get_snapshot_queries() -> dict[str, Callable]:
    """Return all public query functions by name. Each takes a session and a snapshot directory."""
    return {
        name: query
        for module in (operators, plans, reports, streaming, models)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_views(statement: str) -> str:
    """Prepend the shared view definitions to ``statement`` to make it self-contained."""
    return (
        f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{statement})"
    )


def get_sql_definition(query: Callable) -> str | None:
    """Return the SQL equivalent of ``query`` over the snapshot tables, or None if it has none."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return (
        with_shared_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )
