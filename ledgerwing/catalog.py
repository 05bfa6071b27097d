"""Registry of named queries and their equivalent SQL, where available."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("retail", "flights", "quality", "models", "plans", "streaming")


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"ledgerwing.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_equivalent_sql() -> dict[str, str]:
    """Load the equivalent DuckDB SQL over the source tables, keyed by query name.

    The SQL is written for clarity rather than scale. Tests use it as the reference implementation.
    """
    return {
        name: prepend_shared_tables(sql) for name, sql in _read_sql_files("sql").items()
    }


def prepend_shared_tables(sql: str) -> str:
    """Prepend the CTEs from ``sql/shared`` that a statement depends on."""
    shared_sql = _read_sql_files("sql/shared")

    def resolve_deps(statement: str) -> list[str]:
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement)
        return [
            dep
            for name in tables
            if name in shared_sql
            for dep in (*resolve_deps(shared_sql[name]), name)
        ]

    ctes = [
        f"{name} AS (\n{shared_sql[name]})" for name in dict.fromkeys(resolve_deps(sql))
    ]
    if not ctes:
        return sql
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})"


@cache
def _read_sql_files(folder: str) -> dict[str, str]:
    sql_dirs = [
        resources.files(f"ledgerwing.{package}") / folder for package in PACKAGES
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
