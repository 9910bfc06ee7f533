"""Registry of the queries that run against a data folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "streaming",
    "quality",
    "history",
    "analytics",
    "network",
    "estimates",
    "steps",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"headsign.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
