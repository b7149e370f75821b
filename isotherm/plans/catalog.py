"""Discovery of named queries for the CLI and tests."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from isotherm.plans import (
    archive,
    climate,
    estimates,
    maintenance,
    means,
    models,
    network,
    quality,
    streams,
)

QUERY_MODULES = (
    archive,
    means,
    maintenance,
    quality,
    climate,
    network,
    streams,
    estimates,
    models,
)


class Query(NamedTuple):
    """A query function taking ``(spark, tables)`` and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a ``Query`` for each public function in the query modules, keyed by name."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
