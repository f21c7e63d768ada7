"""Post-processing jobs that rescale, gap-fill and publish an existing forecast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from fleetcast import schema
from fleetcast.operators import summaries
from fleetcast.operators.horizon import (
    fill_with_fallbacks,
    aggregate_draft,
    fallback_grid,
    scale_by_month,
)
from fleetcast.operators.selection import filter_horizon
from fleetcast.plans.outcome import JobPaths, ForecastResult
from fleetcast.settings import HORIZON, Horizon
from fleetcast.sources.sinks import write_forecast
from fleetcast.sources.tables import read_forecast, read_telemetry
from fleetcast.workspace import materialize


def rescale(
    spark: SparkSession, paths: JobPaths, factors: Mapping[int, float]
) -> DataFrame:
    """Write a copy of a forecast scaled by per-month factors, and report a monthly summary."""
    paths.check(spark)
    scaled = scale_by_month(read_forecast(spark, paths.source), factors)
    return ForecastResult(
        scaled, {"months": lambda: summaries.month_summary(scaled)}
    ).publish(paths)


def publish(
    spark: SparkSession, paths: JobPaths, horizon: Horizon = HORIZON
) -> DataFrame:
    """Write a draft's valid predictions within the horizon and return the written forecast."""
    paths.check(spark)
    predictions = aggregate_draft(
        filter_horizon(read_forecast(spark, paths.source), horizon)
    )
    write_forecast(predictions, paths.output, paths.single_file)
    return read_forecast(spark, paths.output)


def fill_gaps(
    spark: SparkSession, paths: JobPaths, readings_path: str, horizon: Horizon = HORIZON
) -> DataFrame:
    """Fill a draft's missing predictions from device history and write the result.

    The output covers every month of the horizon for every device in ``readings_path``.
    """
    paths.check(spark, readings_path)
    predictions = aggregate_draft(
        filter_horizon(read_forecast(spark, paths.source), horizon)
    )
    history = read_telemetry(spark, readings_path, schema.USAGE_COLUMNS)
    filled = fill_with_fallbacks(
        predictions, fallback_grid(history, horizon, seasonal=True), "draft"
    )
    result = materialize(filled.drop("fallback"))
    return ForecastResult(
        result, {"sources": lambda: summaries.cells_by(result, "source")}
    ).publish(paths)
