"""The queries that run on a data folder, and the SQL statements of what they return.

A statement is in DuckDB's dialect and reads the folder's tables as views of the same names. It is
written for clarity and not for scale, and shares no logic with the job, so it makes a good test.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lanewise import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_SUFFIX = "_query"


def discover_queries() -> dict[str, Query]:
    """Find every function ``<name>_query`` of the library and return them by name."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name.removesuffix(_SUFFIX): function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if name.endswith(_SUFFIX)
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's statement, or None if SQL cannot state its result."""
    folder = Path(inspect.getfile(query)).with_name("sql")
    statement = folder / f"{query.__name__.removesuffix(_SUFFIX)}.sql"
    return statement.read_text(encoding="utf-8") if statement.is_file() else None
