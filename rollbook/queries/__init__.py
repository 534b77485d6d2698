"""Query entry points for every library result. Each takes a SparkSession and a directory of raw tables.

These are thin wrappers that run the plans, models, jobs and streams on that directory with default settings.
Any writes go to scratch storage. To customize thresholds or output paths, call the underlying modules directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries import (
    cleaning,
    insights,
    models,
    quality,
    registration,
    reports,
    review,
    runs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (
        cleaning,
        reports,
        review,
        insights,
        quality,
        registration,
        models,
        streams,
        runs,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
