"""Hourly, daily and monthly rollups of readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.functions import utc
from fleetcast.functions.aggregates import earliest_value, means
from fleetcast.functions.numeric import cyclic_encode
from fleetcast.operators.joins import join_lookup
from fleetcast.operators.pieces import add_row_numbers
from fleetcast.operators.selection import (
    drop_null_keys,
    get_existing_columns,
    with_year_month,
)
from fleetcast.workspace import materialize

# Period boundaries: midnight Central European Summer Time on 1 May and 1 July 2025.
VALID_FROM = datetime(2025, 4, 30, 22, tzinfo=timezone.utc)
TEST_FROM = datetime(2025, 6, 30, 22, tzinfo=timezone.utc)

DAILY_VALUES = ("x2", *schema.SERIES_REGRESSORS)

# Slowly changing columns, for which rollups keep the first value instead of the mean.
_DEVICE_SETTING_COLUMNS = ("device_type", "x3")


def hourly_rollup(raw_df: DataFrame) -> DataFrame:
    """Compute sensor means and the first device type and setting per device and hour."""
    first_value_aggs = [
        earliest_value(name).alias(name)
        for name in get_existing_columns(raw_df, _DEVICE_SETTING_COLUMNS)
    ]
    with_hour = drop_null_keys(raw_df).withColumn("hour", utc.hour_start())
    return _aggregate_readings(
        with_hour, ["device_id", "hour"], first_value_aggs
    ).withColumnRenamed("hour", "timedate")


def assign_periods(
    df: DataFrame, valid_from: datetime = VALID_FROM, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Add ``period`` (training, validation or test) based on each row's timestamp."""
    timestamp = F.col("timedate")
    period = F.when(timestamp < valid_from, schema.TRAIN).when(
        timestamp < test_from, schema.VALID
    )
    return df.withColumn("period", period.otherwise(schema.TEST))


def daily_rollup(
    readings: DataFrame, value_cols: Sequence[str] = DAILY_VALUES
) -> DataFrame:
    """Compute means per device, day ``ds`` and period. A day spanning two periods has two rows."""
    return (
        readings.filter("period IS NOT NULL")
        .groupBy("device_id", utc.date().alias("ds"), "period")
        .agg(F.count("*").alias("readings"), *means(value_cols))
    )


def label_encode(df: DataFrame, column: str = "device_type") -> DataFrame:
    """Return each distinct value with its row count and 0-based code (string order, nulls last)."""
    counts = materialize(df.groupBy(column).agg(F.count("*").alias("readings")))
    string_value = F.col(column).cast("string")
    with_sort_keys = counts.withColumns(
        {"is_null": string_value.isNull(), "text": F.coalesce(string_value, F.lit(""))}
    )
    ranked = add_row_numbers(with_sort_keys, None, ["is_null", "text"], "place")
    return ranked.selectExpr(f"int(place - 1) AS {column}_enc", column, "readings")


def monthly_rollup(raw_df: DataFrame, devices: DataFrame) -> DataFrame:
    """Return sensor means, first setting, coordinates and type code per device and month.

    Coordinates and type codes are joined after the readings are aggregated.
    """
    first_value_aggs = (
        [earliest_value("x3").alias("x3")] if "x3" in raw_df.columns else []
    )
    has_device_type = "device_type" in raw_df.columns
    if has_device_type:
        # Break timestamp ties by lowest type code; codes follow string order, nulls last.
        sort_key_sql = (
            "struct(timedate, device_type IS NULL, string(device_type) AS text)"
        )
        first_value_aggs.append(
            F.expr(f"coalesce(min({sort_key_sql}).text, '') AS type_text")
        )
    monthly = _aggregate_readings(
        with_year_month(drop_null_keys(raw_df)),
        schema.DEVICE_MONTH_KEY,
        first_value_aggs,
    )
    monthly = monthly.join(devices, "device_id", "left")
    if not has_device_type:
        return monthly
    type_codes = label_encode(raw_df).selectExpr(
        "coalesce(string(device_type), '') AS type_text", "device_type_enc"
    )
    return join_lookup(monthly, type_codes, "type_text", spread_by="device_id").drop(
        "type_text"
    )


def add_cyclic_month_features(df: DataFrame) -> DataFrame:
    """Add ``month_sin`` and ``month_cos``."""
    sine, cosine = cyclic_encode(F.col("month"), 12)
    return df.withColumns({"month_sin": sine, "month_cos": cosine})


def compute_device_feature_means(
    monthly: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute feature means and month counts per device, weighting each month equally."""
    return monthly.groupBy("device_id").agg(
        *means(features),
        F.count("*").alias("month_count"),
        F.count("x2").alias("labelled_months"),
    )


def _aggregate_readings(
    raw_df: DataFrame, group_cols: Sequence[str], first_value_aggs: Sequence[Column]
) -> DataFrame:
    """Compute the row count, sensor means and ``first_value_aggs`` per group.

    ``first_value_aggs`` operate on ``_DEVICE_SETTING_COLUMNS`` and force a sort-based aggregation.
    Readings are therefore hash-aggregated by group and settings first, so only the much smaller
    set of partial aggregates is sorted.
    """
    sensor_cols = get_existing_columns(raw_df, schema.AVERAGED_SENSORS)
    subtotals = raw_df.groupBy(
        *group_cols, *get_existing_columns(raw_df, _DEVICE_SETTING_COLUMNS)
    ).agg(
        F.count("*").alias("readings"),
        F.min("timedate").alias("timedate"),
        *(
            F.expr(f"{agg}({name}) AS {agg}_{name}")
            for name in sensor_cols
            for agg in ("sum", "count")
        ),
    )
    return subtotals.groupBy(*group_cols).agg(
        F.sum("readings").alias("readings"),
        *(
            F.expr(f"try_divide(sum(sum_{name}), sum(count_{name})) AS {name}")
            for name in sensor_cols
        ),
        *first_value_aggs,
    )
