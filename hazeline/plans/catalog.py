"""Catalog of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hazeline.plans import (
    anomalies,
    forecasts,
    ingest,
    jobs,
    network,
    quality,
    streams,
    summaries,
)

_QUERY_MODULES = (
    jobs,
    ingest,
    quality,
    summaries,
    anomalies,
    network,
    forecasts,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name and in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Callable[..., DataFrame]) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def writes_files(query: Callable[..., DataFrame]) -> bool:
    """Return whether a query accepts an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(query).parameters
