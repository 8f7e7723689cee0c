"""Registry of built-in queries by name. Each takes a SparkSession and a folder path."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import queries as analytics
from tallyhouse.incremental import queries as incremental
from tallyhouse.jobs import queries as jobs
from tallyhouse.learning import queries as learning
from tallyhouse.matching import queries as matching
from tallyhouse.plans import queries as plans
from tallyhouse.quality import previews
from tallyhouse.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


TOPICS: dict[str, dict[str, Query]] = {
    "tables": _discover_queries(plans),
    "analyses": _discover_queries(analytics),
    "quality": _discover_queries(quality),
    "cleaning previews": _discover_queries(previews),
    "duplicate customers": _discover_queries(matching),
    "models": _discover_queries(learning),
    "trial loads": _discover_queries(jobs),
    "trial merges": _discover_queries(incremental),
}

QUERIES: dict[str, Query] = {
    name: query for queries in TOPICS.values() for name, query in queries.items()
}
