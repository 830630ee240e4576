"""Catalogue of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plumbline.queries import (
    comparison,
    feeds,
    labels,
    listings,
    models,
    permits,
    places,
    runs,
    streams,
    survey,
    totals,
)

QUERY_MODULES = (
    feeds,
    listings,
    survey,
    permits,
    models,
    totals,
    comparison,
    places,
    labels,
    runs,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
