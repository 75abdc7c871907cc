"""Query registry: discovers the `run_<name>(spark, data_dir, ...)` functions and loads their SQL definitions."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources
from typing import NamedTuple

from pyspark.sql import DataFrame

_PACKAGES = (
    "queuelens.plans",
    "queuelens.jobs",
    "queuelens.streaming",
    "queuelens.models",
)
_PREFIX = "run_"


class Query(NamedTuple):
    name: str
    run: Callable[..., DataFrame]
    purpose: str


@cache
def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name.

    A query's `purpose` is the first line of its docstring, falling back to that of `<name>` in the same module.
    """
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for function_name, function in inspect.getmembers(
                module, inspect.isfunction
            ):
                if (
                    function_name.startswith(_PREFIX)
                    and function.__module__ == module.__name__
                ):
                    name = function_name.removeprefix(_PREFIX)
                    description = inspect.getdoc(function) or inspect.getdoc(
                        getattr(module, name)
                    )
                    queries[name] = Query(name, function, description.splitlines()[0])
    return dict(sorted(queries.items()))


def sql_definition(name: str) -> str | None:
    """Return the query as a single DuckDB statement over the input tables, or None if it has no SQL equivalent.

    The statement is read from `sql/<name>.sql` in the query's package. `$other` expands to the contents of
    `other.sql`, and `$other(column)` also substitutes that column for `$1`.
    """

    def expand_include(match: re.Match) -> str:
        return "(\n{})".format(sql_definition(match[1]).replace("$1", match[2] or ""))

    for package in (*_PACKAGES, "queuelens.sources"):
        sql_file = resources.files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\$([a-z_]+)(?:\(([\w.]+)\))?",
                expand_include,
                sql_file.read_text("utf-8"),
            )
    return None
