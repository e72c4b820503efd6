"""The ready-made queries by name. Each takes a session and the location of a source."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("jobs", "reports", "quality", "analytics", "learning")


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """The public functions that a ``queries`` module defines."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    modules = (import_module(f"tallyhouse.{package}.queries") for package in _PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
