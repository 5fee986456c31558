"""Catalog of named queries, discovered from the public functions of each package's ``queries`` module.

A query takes a SparkSession and a directory of tables, and returns a DataFrame. If its result can be
expressed in SQL, the package's ``sql`` directory has a reference statement in DuckDB's dialect. The
reference is written for readability rather than speed, and tests validate the query against it. For
estimates and models, the directory provides the exact baselines they are evaluated against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "operators",
    "quality",
    "analytics",
    "streaming",
    "graph",
    "sketches",
    "models",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order from loading to models."""
    modules = (import_module(f"ledgerflow.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the reference SQL for ``query``, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    return read_sql(package, query.__name__) if package else None


def read_sql(package: str, name: str) -> str | None:
    """Read a statement from a package's ``sql`` directory, or return None if the file does not exist."""
    sql_file = resources.files(package) / "sql" / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
