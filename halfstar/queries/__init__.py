"""Predefined queries over a data folder containing the standard tables.

Each query is a function of a Spark session and that folder. Queries that run a full job write its
output to a new folder on shared storage, then read back and return the job's main table.

Where a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant is a reference
implementation in DuckDB's dialect, written for clarity rather than scale. The tests compare the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{m.name}") for m in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
