"""Predefined queries over a warehouse directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job write its output to a new subdirectory of the shared checkpoint directory and return that output.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name. A query is a public function defined in a subpackage that returns a DataFrame."""
    subpackage_names = [
        f"{__name__}.{module.name}"
        for module in pkgutil.iter_modules(__path__)
        if module.ispkg
    ]
    return {
        name: query
        for subpackage in map(importlib.import_module, subpackage_names)
        for name, query in inspect.getmembers(subpackage, inspect.isfunction)
        if query.__module__ == subpackage.__name__ and not name.startswith("_")
        if query.__annotations__["return"] == "DataFrame"
    }
