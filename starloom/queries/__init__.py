"""Predefined queries over a directory of raw Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Stateful queries run their jobs in a
fresh scratch warehouse, so they never modify `data_dir` or an existing warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

_MODULES = "builds loading staging dimensions facts streams reports history quality sales".split()


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"{__name__}.{module}") for module in _MODULES]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
