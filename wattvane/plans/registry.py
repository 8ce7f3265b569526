"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattvane.plans import (
    archives,
    correlation,
    daily,
    dashboard,
    feeds,
    hourly,
    ingestion,
    models,
    quality,
    sites,
    streams,
)

_MODULES = (
    ingestion,
    quality,
    dashboard,
    correlation,
    sites,
    archives,
    feeds,
    daily,
    hourly,
    streams,
    models,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
