"""Registry of all public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adtally.queries import (
    applications,
    audience,
    clicks,
    ingestion,
    reports,
    rollups,
    storage,
    streams,
    warehouse,
)

_MODULES = (
    applications,
    ingestion,
    rollups,
    reports,
    audience,
    streams,
    warehouse,
    storage,
    clicks,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
