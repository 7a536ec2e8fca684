"""Discovery of named queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pledgecast.plans import (
    cleaning,
    evaluation,
    features,
    ingest,
    models,
    profiles,
    sketches,
    steps,
    streams,
    terms,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    cleaning,
    steps,
    profiles,
    sketches,
    words,
    terms,
    features,
    models,
    evaluation,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name and in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
