"""Typed readers for Parquet and CSV with headers, resolving columns by name."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.functions import utc
from fleetcast.operators.pieces import add_row_numbers
from fleetcast.operators.selection import (
    clean_readings,
    nullify_non_finite,
    get_existing_columns,
)
from fleetcast.sources.file_order import add_file_order_row_numbers, stage_as_parquet
from fleetcast.sources.storage import StoragePath

DEVICE_ID_SETTING = "spark.fleetcast.deviceIdType"

# Malformed measurements become null. Malformed keys raise, or their rows would be silently dropped.
_KEYS = ("row_id", "device_id", "timedate", "year", "month")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, path: str, columns: Sequence[str]) -> None:
        super().__init__(f"{path} lacks mandatory columns: {', '.join(columns)}")
        self.columns = list(columns)


def get_declared_type(spark: SparkSession, column: str) -> str:
    """Return the SQL type of a known column. Set ``DEVICE_ID_SETTING`` for string device IDs."""
    default = schema.COLUMN_TYPES[column]
    return (
        spark.conf.get(DEVICE_ID_SETTING, default) if column == "device_id" else default
    )


def read_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Read ``columns`` and cast them to their declared types, without cleaning the values.

    Missing columns are skipped if listed in ``optional`` and raise an error otherwise.
    """
    # Spark skips non-partition subdirectories unless recursive lookup is enabled.
    reader = spark.read.option(
        "recursiveFileLookup", not StoragePath(spark, path).glob("*=*")
    )
    if is_csv(spark, path):
        # Spark applies an explicit schema by position, so read strings and cast by name. A file
        # with a mismatched header then fails instead of being misread.
        source_df = reader.csv(path, header=True, enforceSchema=False)
    else:
        source_df = reader.parquet(path)
    source_types = dict(source_df.dtypes)
    source_names = {
        column: name
        for column in columns
        for name in (schema.csv_name(column), column)
        if name in source_types
    }
    missing = [
        column
        for column in columns
        if column not in source_names and column not in optional
    ]
    if missing:
        raise MissingColumnsError(path, missing)
    return source_df.select(
        *(
            _cast_column(
                name, source_types[name], column, get_declared_type(spark, column)
            )
            for column, name in source_names.items()
        )
    )


def read_telemetry(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = schema.HOURLY,
    optional: Collection[str] = schema.READING_OPTIONAL_COLUMNS,
) -> DataFrame:
    """Load readings that have a device ID and timestamp, replacing NaN and infinities with null.

    Jobs that request ``row_id`` sort device histories and make multiple passes, so their input is
    loaded with :func:`read_numbered`.
    """
    read_fn = read_numbered if "row_id" in columns else read_columns
    return clean_readings(read_fn(spark, path, columns, optional))


def read_numbered(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = schema.HOURLY,
    optional: Collection[str] = schema.READING_OPTIONAL_COLUMNS,
) -> DataFrame:
    """Load uncleaned readings with a ``row_id`` that increases in arrival order.

    If the column is missing, ingested readings are numbered by source file and line, and others in
    file order. These inputs, and all CSV inputs, are staged as Parquet so that they are parsed once
    and their row IDs are stable across passes and retries.
    """
    optional = {*optional, "row_id", *schema.LINE_KEY}
    readings = read_columns(spark, path, [*columns, *schema.LINE_KEY], optional)
    selected_df = readings.select(get_existing_columns(readings, columns))
    if "row_id" in readings.columns:
        return stage_as_parquet(selected_df) if is_csv(spark, path) else selected_df
    if set(schema.LINE_KEY) <= set(readings.columns):
        numbered_df = add_row_numbers(readings, None, schema.LINE_KEY, "row_id")
        return stage_as_parquet(numbered_df.select("row_id", *selected_df.columns))
    return add_file_order_row_numbers(selected_df, "row_id")


def read_hourly_as_stored(spark: SparkSession, path: str) -> DataFrame:
    """Load hourly readings, preserving NaN and infinities, for jobs that only move or audit data."""
    return read_columns(
        spark, path, schema.HOURLY, {"row_id", *schema.READING_OPTIONAL_COLUMNS}
    )


def read_raw_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Load five-minute readings.

    Rows with no device ID or timestamp are kept because they contribute to the type codes.
    """
    return nullify_non_finite(
        read_columns(spark, path, schema.RAW_COLUMNS, schema.RAW_OPTIONAL_COLUMNS)
    )


def read_devices(
    spark: SparkSession, path: str | None, required: bool = True
) -> DataFrame | None:
    """Read the device registry, or return ``None`` if it is missing and not ``required``."""
    if path and StoragePath(spark, path).exists():
        return nullify_non_finite(read_columns(spark, path, schema.DEVICES))
    if required:
        raise FileNotFoundError(f"the device registry is required but missing: {path}")
    return None


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved forecast, preserving non-finite predictions."""
    return read_columns(spark, path, schema.FORECAST_COLUMNS)


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains CSV rather than Parquet, based on file extensions."""
    if path.lower().endswith((".csv", ".parquet")):
        return path.lower().endswith(".csv")
    name = StoragePath(spark, path).any_data_file()
    if name is None:
        raise FileNotFoundError(f"no data files at {path}")
    return ".csv" in name.lower()


def _cast_column(
    name: str, source_type: str, target_name: str, target_type: str
) -> Column | str:
    if source_type == target_type:
        return name if name == target_name else F.col(name).alias(target_name)
    if source_type != "string" and target_type != "timestamp":
        return F.col(name).cast(target_type).alias(target_name)

    text = F.trim(F.col(name).cast("string"))
    if target_type == "timestamp":
        value = utc.parse_timestamp(text)
    elif target_type == "double":
        value = text.try_cast("double")
    else:
        # pandas exports integer columns that contain nulls as floats, e.g. "19.0".
        value = F.regexp_replace(text, r"\.0+\z", "").try_cast(target_type)
    if target_name in _KEYS:
        error_message = F.concat(F.lit(f"{name} is not a {target_type}: "), text)
        value = F.coalesce(value, F.when(text != "", F.raise_error(error_message)))
    return value.alias(target_name)
