"""Catalog of the built-in queries and their reference SQL.

A query is a public function of ``(spark, data_dir)`` under `cambista.plans` or
`cambista.streaming`. Most have an adjacent ``NAME.sql`` file with an equivalent DuckDB query,
written for clarity rather than scale. The tests compare the results of the two.
"""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cambista import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by function name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
        if module_info.name != "cambista.plans.inputs"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL as one statement over the input tables, or None if absent.

    A ``-- uses: a, b`` line includes those SQL files as CTEs with the same names.
    """
    path = _find_sql_files().get(name)
    if path is None:
        return None
    sql = path.read_text(encoding="utf-8").strip()
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{get_reference_sql(dep)}\n)" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
