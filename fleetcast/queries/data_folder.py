"""Loaders for the tables in a data directory, stored as ``<name>.parquet`` or ``<name>.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.plans.outcome import JobPaths
from fleetcast.sources import tables
from fleetcast.sources.deliveries import read_deliveries
from fleetcast.sources.storage import StoragePath
from fleetcast.workspace import create_temp_dir


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the table's Parquet path, or its CSV path if only the CSV exists."""
    parquet_path, csv_path = (
        StoragePath(spark, f"{data_dir}/{table_name}.{ext}")
        for ext in ("parquet", "csv")
    )
    return str(
        parquet_path if parquet_path.exists() or not csv_path.exists() else csv_path
    )


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_telemetry(
        spark, resolve_table_path(spark, data_dir, "hourly_readings")
    )


def load_hourly_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_hourly_as_stored(
        spark, resolve_table_path(spark, data_dir, "hourly_readings")
    )


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_raw_telemetry(
        spark, resolve_table_path(spark, data_dir, "raw_readings")
    )


def devices(
    spark: SparkSession, data_dir: str, required: bool = True
) -> DataFrame | None:
    return tables.read_devices(
        spark, resolve_table_path(spark, data_dir, "devices"), required
    )


def load_draft_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_forecast(
        spark, resolve_table_path(spark, data_dir, "draft_forecasts")
    )


def load_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_deliveries(spark, resolve_table_path(spark, data_dir, "reading_files"))


def create_job_paths(
    spark: SparkSession, data_dir: str, source: str, registry: bool = False
) -> JobPaths:
    """Create paths for a job that reads the ``source`` table and writes to a new directory."""
    return JobPaths(
        source=resolve_table_path(spark, data_dir, source),
        output=f"{create_temp_dir(spark, 'job')}/forecast.csv",
        devices=resolve_table_path(spark, data_dir, "devices") if registry else None,
    )
