"""Registry of built-in reports by name, used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.plans import (
    behaviour,
    categories,
    estimates,
    jobs,
    models,
    pages,
    preparation,
    products,
    sessions,
    skew,
    stored,
    streams,
    users,
)

_MODULES = (
    preparation,
    sessions,
    categories,
    pages,
    products,
    users,
    behaviour,
    skew,
    estimates,
    models,
    jobs,
    stored,
    streams,
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Collect this package's public functions that return a single DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] == "DataFrame"
    }
