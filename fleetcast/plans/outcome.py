"""Paths, reporting and output handling shared by all forecasting jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fleetcast.concurrency import run_concurrently
from fleetcast.operators import summaries
from fleetcast.operators.horizon import horizon_grid
from fleetcast.settings import Horizon
from fleetcast.sources.sinks import (
    check_replaceable,
    validate_output_paths,
    write_csv,
    write_forecast,
)
from fleetcast.workspace import materialize

log = logging.getLogger("fleetcast")

# Reports are computed lazily and have at most one row per month, device type or reason.
Reports = Mapping[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class JobPaths:
    """A job's input and output paths.

    Inputs are files or directories, in Parquet or CSV with a header row.
    """

    source: str
    output: str
    devices: str | None = None
    reports: str | None = None
    single_file: bool = False

    def check(self, spark: SparkSession, *other_inputs: str) -> None:
        """Fail fast if an output would overwrite an input or unrelated files."""
        inputs = [self.source, self.devices, *other_inputs]
        validate_output_paths(spark, [self.output, self.reports], inputs)
        check_replaceable(spark, self.output)


@dataclass(frozen=True)
class ForecastResult:
    """A computed forecast and its quality reports."""

    forecast: DataFrame
    reports: Reports

    def publish(self, paths: JobPaths) -> DataFrame:
        """Write and return the forecast; log reports and save them if ``paths.reports`` is set."""
        write_task = partial(
            write_forecast, self.forecast, paths.output, paths.single_file
        )
        report_tasks = (
            partial(self._report, name, paths.reports) for name in self.reports
        )
        run_concurrently(self.forecast.sparkSession, [write_task, *report_tasks])
        return self.forecast

    def _report(self, name: str, output_dir: str | None) -> None:
        report = self.reports[name]()
        if output_dir:
            report = materialize(report)
            write_csv(report, f"{output_dir}/{name}")
        log_report(name, report)


def log_report(name: str, report: DataFrame) -> None:
    """Log every row of a summary table."""
    rows = report.orderBy(*report.columns).collect()
    log.info(
        "%s\n%s\n",
        name,
        pd.DataFrame(rows, columns=report.columns).to_string(index=False),
    )


def build_forecast_reports(
    forecast: DataFrame, devices: DataFrame, horizon: Horizon
) -> Reports:
    """Build the standard quality reports for a forecast that is expected to cover ``devices``."""
    return {
        "completeness": lambda: summaries.completeness(
            forecast, horizon_grid(devices, horizon)
        ),
        "distribution": lambda: summaries.describe(forecast),
        "months": lambda: summaries.month_summary(forecast),
    }
