"""Data quality reports for missing, duplicate, late and out-of-range readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.functions import utc
from fleetcast.functions.numeric import finite_or_null
from fleetcast.operators.joins import join_lookup
from fleetcast.operators.pieces import ChunkPlan
from fleetcast.operators.quantiles import sketch_quantiles
from fleetcast.operators.selection import (
    filter_future_rows,
    is_future,
    drop_null_keys,
    get_existing_columns,
    train_rows,
    drop_null_device_types,
)
from fleetcast.workspace import materialize

# An HLL sketch with 2^14 buckets counts distinct devices to within about 1%, using 16 KB per day.
_SKETCH_BITS = 14


def build_missing_value_report(raw_df: DataFrame) -> DataFrame:
    """Count null, NaN, infinite and finite values per period and measurement.

    Expects readings as stored, before non-finite values are replaced with null.
    """
    measurement_cols = get_existing_columns(raw_df, schema.MEASUREMENTS)
    period_names = F.lit(["other", *schema.PERIODS])
    period_index = F.zeroifnull(
        F.array_position(F.lit(list(schema.PERIODS)), F.col("period"))
    )
    finite_value = finite_or_null("value")
    return (
        raw_df.select(
            period_index.alias("group"), F.array(*measurement_cols).alias("values")
        )
        .select("group", F.posexplode("values").alias("column", "value"))
        .groupBy("group", "column")
        .agg(
            F.get(period_names, F.col("group").cast("int")).alias("period_group"),
            F.get(F.lit(measurement_cols), "column").alias("measurement"),
            F.count("*").alias("readings"),
            F.count_if(F.isnull("value")).alias("null_count"),
            F.count_if(F.isnan("value")).alias("nan_count"),
            F.count_if(F.abs("value") == float("inf")).alias("infinite_count"),
            F.count(finite_value).alias("finite_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
        )
        .drop("group", "column")
    )


def summarize_splits(raw_df: DataFrame) -> DataFrame:
    """Report raw readings' row, label and device counts and time range per period and type."""
    return raw_df.groupBy("period", "device_type", is_future().alias("is_future")).agg(
        F.count("*").alias("readings"),
        F.count(finite_or_null("x2")).alias("labelled_rows"),
        F.count_distinct("device_id").alias("device_count"),
        F.min("timedate").alias("first_time"),
        F.max("timedate").alias("last_time"),
    )


def build_coverage_report(readings: DataFrame) -> DataFrame:
    """Report gaps, duplicates and late arrivals per device, expecting one reading per hour.

    Each reading is compared with those that follow it in event time. Their minimum hour reveals
    any gap, and their minimum row id shows whether one of them arrived before it.
    """
    chunk_plan = ChunkPlan.plan(readings, "device_id", schema.HISTORY_ORDER)
    chunked = chunk_plan.assign(readings.withColumn("hour", utc.epoch_hour()))
    lookahead_cols = ("hour", "row_id")
    with_lookahead = chunk_plan.carry(
        chunked,
        {name: F.min(name) for name in lookahead_cols},
        {f"next_{name}": F.min(name).over(chunk_plan.later) for name in lookahead_cols},
    )
    lookahead_window = chunk_plan.backward.rowsBetween(Window.unboundedPreceding, -1)
    with_gaps = with_lookahead.withColumns(
        {
            f"next_{name}": F.least(F.min(name).over(lookahead_window), f"next_{name}")
            for name in lookahead_cols
        }
    ).withColumn("gap", F.expr("greatest(next_hour - hour - 1, 0)"))
    is_duplicate_hour = F.col("next_hour").eqNullSafe(F.col("hour"))
    return with_gaps.groupBy("device_id").agg(
        F.count("*").alias("readings"),
        F.min("timedate").alias("first_time"),
        F.max("timedate").alias("last_time"),
        F.count_if(~is_duplicate_hour).alias("covered_hours"),
        F.count_if(is_duplicate_hour).alias("extra_rows"),
        F.sum("gap").alias("missing_hours"),
        F.count_if(F.col("gap") > 0).alias("gap_count"),
        F.max("gap").alias("longest_gap"),
        F.count_if(F.col("next_row_id") < F.col("row_id")).alias("late_rows"),
        F.count_distinct("device_type").alias("type_count"),
    )


def estimate_active_devices(readings: DataFrame) -> DataFrame:
    """Estimate daily and month-to-date active device counts.

    Daily HyperLogLog sketches are merged within each month, so the readings are scanned only once.
    """
    daily_sketches = (
        drop_null_keys(readings)
        .groupBy(utc.date().alias("ds"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("device_id", _SKETCH_BITS).alias("devices"),
        )
    )
    month_to_date = Window.partitionBy(F.trunc("ds", "month")).orderBy("ds")
    return daily_sketches.select(
        "ds",
        "readings",
        F.hll_sketch_estimate("devices").alias("day_devices"),
        F.hll_sketch_estimate(F.hll_union_agg("devices").over(month_to_date)).alias(
            "month_devices"
        ),
    )


def compute_range_shift(
    readings: DataFrame,
    features: Sequence[str] = schema.MODEL_INPUTS,
    tail_fraction: float = 0.01,
    rank_error: float = 0.001,
) -> DataFrame:
    """Count future values outside the training range, per device type and feature.

    The range excludes ``tail_fraction`` of the training values at each end. Its bounds are
    approximate but materialized once, so the counts against them are exact.
    """
    feature_cols = get_existing_columns(readings, features)
    typed_readings = drop_null_device_types(readings)
    sketches = (
        F.struct(
            F.count(name).alias("seen"),
            sketch_quantiles(
                name, [tail_fraction, 1 - tail_fraction], rank_error
            ).alias("ends"),
        )
        for name in feature_cols
    )
    train_ranges = materialize(
        train_rows(typed_readings)
        .groupBy("device_type")
        .agg(F.array(*sketches).alias("ranges"))
    )
    out_of_range_counts = (
        join_lookup(filter_future_rows(typed_readings), train_ranges, "device_type")
        .select(
            "device_type",
            "ranges",
            F.posexplode(F.array(*feature_cols)).alias("column", "value"),
        )
        .groupBy("device_type", "column")
        .agg(
            F.count("value").alias("future_values"),
            F.expr("count_if(value < ranges[column].ends[0]) AS below_count"),
            F.expr("count_if(value > ranges[column].ends[1]) AS above_count"),
        )
    )
    return (
        out_of_range_counts.join(train_ranges, "device_type")
        .withColumn("feature", F.get(F.lit(feature_cols), "column"))
        .selectExpr(
            "device_type",
            "feature",
            "ranges[column].seen AS train_values",
            "future_values",
            "ranges[column].ends[0] AS low",
            "ranges[column].ends[1] AS high",
            "below_count",
            "above_count",
        )
        .filter("train_values > 0 AND future_values > 0")
    )
