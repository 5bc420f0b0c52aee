"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, sf_dir)``, runs a job or report with its default config, and returns the
result. Job output is written to a workspace in shared storage. Each ``_SQL`` constant is the DuckDB
SQL equivalent of the query above it, and the tests compare their results.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package's modules, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
