"""Reference SQL for validating the built-in queries against DuckDB.

A query's SQL is in ``sql/<query name>.sql`` next to its module, and reads each dataset as a view of the same name.
It can also use the shared views in this folder by declaring them on its first line: ``-- uses: a, b``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_VIEWS_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def sql_for(query: Callable) -> str | None:
    """Return a query's self-contained reference SQL, or None if it has none (e.g. estimates and model fits)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_views(path.read_text(encoding="utf-8")) if path.exists() else None


def with_views(statement: str) -> str:
    """Prepend the statement's direct and transitive view dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    views: dict[str, str] = {}
    if statement.startswith(_USES_DIRECTIVE):
        for name in (
            statement.splitlines()[0]
            .removeprefix(_USES_DIRECTIVE)
            .replace(",", " ")
            .split()
        ):
            body = (_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            views |= {**_resolve_view_dependencies(body), name: body}
    return views
