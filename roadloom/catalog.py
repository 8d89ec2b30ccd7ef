"""Registry of named queries: the public functions in each package's `queries` module. Each takes (spark, source)."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "feeds",
    "lake",
    "warehouse",
    "plans",
    "quality",
    "congestion",
    "incidents",
    "spatial",
    "streaming",
    "models",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """Return one package's queries, keyed by name."""
    module = importlib.import_module(f"roadloom.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
