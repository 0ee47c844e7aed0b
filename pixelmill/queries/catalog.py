"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pixelmill.queries import (
    augmentation,
    dataset,
    feature_maps,
    history,
    inference,
    logged_scores,
    streams,
    training,
)

QUERY_MODULES = (
    dataset,
    augmentation,
    feature_maps,
    inference,
    logged_scores,
    history,
    training,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
