"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from fleetcast.queries import (
    features,
    forecast_checks,
    forecasts,
    panels,
    preparation,
    profiles,
    quality,
    residuals,
    streams,
    training,
)

_MODULES = (
    preparation,
    quality,
    profiles,
    features,
    panels,
    training,
    residuals,
    forecasts,
    forecast_checks,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
