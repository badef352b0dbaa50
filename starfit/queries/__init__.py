"""Predefined queries over a folder containing the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Unless documented otherwise, it uses the valid
ratings, including duplicates, and the default model parameters. Jobs that write tables use a scratch folder unless
they accept an ``output`` folder and one is provided; the functions in :mod:`starfit.plans` always require one.
A result remains readable until the enclosing ``scratch_scope`` exits or, if there is none, the application ends.

Where a result can be expressed in plain SQL, a ``..._SQL`` constant next to the query provides a DuckDB reference
implementation, written for clarity rather than scale. The library never runs these statements; the tests compare
each query against its reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if _QUERY_SIGNATURE.items() <= function.__annotations__.items()
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
