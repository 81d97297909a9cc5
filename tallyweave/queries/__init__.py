"""Predefined queries over a directory of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that persist data write to a
new scratch directory and return the stored result. A query's accompanying ``*_SQL`` constant is the
equivalent DuckDB SQL, which the tests use as an independent reference implementation.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = (
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
