"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stakemap.queries import (
    analytics,
    changes,
    dashboard,
    files,
    geocoding,
    jobs,
    maps,
    models,
    portfolios,
    quality,
    steps,
    streams,
    text,
)

_TOPICS = (
    jobs,
    files,
    dashboard,
    maps,
    geocoding,
    quality,
    changes,
    analytics,
    portfolios,
    streams,
    text,
    models,
    steps,
)


class Query(NamedTuple):
    """A query function, its description and its equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


def catalog() -> dict[str, Query]:
    """Return all queries keyed by name, in topic order."""
    return {
        name: Query(
            query_fn,
            query_fn.__doc__.splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPICS
        for name, query_fn in vars(module).items()
        if inspect.isfunction(query_fn)
        and query_fn.__module__ == module.__name__
        and name[0] != "_"
    }
