"""Discover named queries and load their reference SQL."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "warehouse",
    "plans",
    "dictionary",
    "audits",
    "history",
    "reports",
    "models",
)
_VIEWS_DIR = Path(__file__).parent / "sources" / "sql" / "views"


def discover_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    modules = (import_module(f"tallyhouse.{package}.queries") for package in _PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and [*inspect.signature(function).parameters][:2] == ["spark", "data_dir"]
    }


def load_reference_sql(query: Query) -> str | None:
    """Load a query's equivalent DuckDB SQL, or return None if it has none. Tests compare the two results.

    The SQL runs against a data folder's tables and is stored next to the query as ``sql/<name>.sql``.
    Any shared views it references are prepended as CTEs.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    sql = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Recursively load the shared views referenced by ``sql``, in dependency order."""
    views = {}
    for name in sorted(set(re.findall(r"\bv_\w+", sql))):
        view_sql = (_VIEWS_DIR / f"{name.removeprefix('v_')}.sql").read_text(
            encoding="utf-8"
        )
        views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
