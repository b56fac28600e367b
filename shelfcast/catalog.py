"""Job registry and the reference SQL queries that define each job's output."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("shelfcast.plans", "shelfcast.streaming")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, source, ...) -> DataFrame`` functions in the job packages, keyed by name."""
    registry = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in vars(import_module(module_info.name)).items():
                if (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                    and _is_job(function)
                ):
                    registry[name] = function
    return registry


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_source = list(signature.parameters)[:2] == ["spark", "source"]
    return (
        takes_source
        and signature.return_annotation == "DataFrame"
        and not function.__name__.startswith("_")
    )


def has_sql_query(name: str) -> bool:
    return _find_sql_file(name) is not None


def load_sql_query(name: str) -> str:
    """Build a single DuckDB query over the input tables, prepending the queries it depends on as named CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte: str) -> None:
        sql = _find_sql_file(cte).read_text(encoding="utf-8").strip()
        for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if table not in ctes and has_sql_query(table):
                add_cte(table)
        ctes[cte] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte} AS (\n{sql}\n)" for cte, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _find_sql_file(name: str) -> Traversable | None:
    candidates = (
        resources.files(package) / "sql" / f"{name}.sql" for package in _JOB_PACKAGES
    )
    return next((path for path in candidates if path.is_file()), None)
