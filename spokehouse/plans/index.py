"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans import (
    dashboard,
    demand,
    feeds,
    geography,
    marts,
    quality,
    storage,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            marts,
            feeds,
            storage,
            streams,
            dashboard,
            quality,
            geography,
            demand,
            weather,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
