"""Named queries: functions that take a SparkSession and an input directory and return a DataFrame.

Queries that publish tables, quarantined rows or reports write them to a new workspace in the
session's shared directory. To choose the output location, call the underlying job directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airshed.queries import exchange, exposure, feed, geography, models, stages, streams

Query = Callable[[SparkSession, str], DataFrame]


def get_query_registry() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (stages, exchange, streams, feed, geography, exposure, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
