"""Registry of the predefined queries, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemill.plans import (
    estimates,
    evaluation,
    events,
    models,
    ranking,
    ratings,
    stored_lists,
    streams,
    training_data,
)

_QUERY_MODULES = (
    events,
    ratings,
    training_data,
    models,
    evaluation,
    ranking,
    stored_lists,
    streams,
    estimates,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
