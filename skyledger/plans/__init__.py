"""Predefined jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Plans treat the data directory as read-only. Those that modify tables use a trial warehouse in scratch space;
to modify persistent tables, call the underlying ``loading`` or ``streaming`` function with your own ``Warehouse``.

``sql/<plan>.sql`` defines a plan's expected result in plain DuckDB SQL, and the tests check the plan against it.
"""

from __future__ import annotations

import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans, keyed by name. Every public function defined in this package's modules is a plan."""
    modules = (
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def result_sql(name: str) -> str:
    """Return a result's DuckDB query over views named after the datasets, expanding ``{{other}}`` file includes."""
    template = (
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{result_sql(match[1])})", template
    )


def list_sql_results() -> list[str]:
    """Return the sorted names of the results that have a SQL file."""
    entries = files(__name__).joinpath("sql").iterdir()
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    )
