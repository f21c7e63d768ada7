"""Error metrics for evaluating predictions against labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.functions.numeric import clip, clip_non_negative
from fleetcast.operators.bias import apply_bias, attach_bias, residual
from fleetcast.operators.horizon import MONTH_GROUPS
from fleetcast.operators.joins import join_single_row
from fleetcast.operators.quantiles import exact_quantiles
from fleetcast.operators.selection import (
    is_future,
    is_train,
    is_valid,
    drop_null_device_types,
    with_year_month,
)
from fleetcast.workspace import materialize

# April is the last month before the horizon; May to October is the forecast season itself.
MONTH_SLICES = {"all": range(1, 13), "april": range(4, 5), "may_october": range(5, 11)}

# Errors that differ by less than this are a tie.
_ERROR_TOLERANCE = 1e-12


def error_aggregates() -> list[Column]:
    """Return count, mean, bias and MAE aggregates over ``actual`` and ``prediction``."""
    error = F.col("actual") - F.col("prediction")
    return [
        F.count("*").alias("cell_count"),
        F.avg("actual").alias("actual_mean"),
        F.avg("prediction").alias("predicted_mean"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
    ]


def fit_aggregates() -> list[Column]:
    """Return count, weighted training MSE and validation MAE aggregates for scored, labelled rows."""
    weight = F.when(is_train(), F.col("sample_weight"))
    abs_error = F.when(
        is_valid(), F.abs(F.col("x2") - clip_non_negative(F.col("prediction")))
    )
    return [
        F.count_if(is_train()).alias("train_rows"),
        F.count_if(is_valid()).alias("valid_rows"),
        (F.sum(weight * F.pow(residual(), 2)) / F.sum(weight)).alias("train_loss"),
        F.avg(abs_error).alias("valid_mae"),
    ]


def monthly_actuals(df: DataFrame) -> DataFrame:
    """Average hourly or daily labels per device-month as ``actual``, omitting unlabelled months."""
    labelled = with_year_month(df.filter("x2 IS NOT NULL"))
    return labelled.groupBy(*schema.DEVICE_MONTH_KEY).agg(F.avg("x2").alias("actual"))


def join_actuals(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner-join non-null predictions with actuals on the device-month key."""
    return forecast.filter("prediction IS NOT NULL").join(
        actuals, list(schema.DEVICE_MONTH_KEY)
    )


def split_counts(readings: DataFrame, weight: str | None = None) -> DataFrame:
    """Count training and future readings per device type, optionally weighted by ``weight``."""
    row_weight = F.col(weight) if weight else F.lit(1)
    return (
        drop_null_device_types(readings)
        .groupBy("device_type")
        .agg(
            F.sum(F.when(is_train(), row_weight).otherwise(0)).alias("train_rows"),
            F.sum(F.when(is_future(), row_weight).otherwise(0)).alias("future_rows"),
        )
    )


def row_mae(
    readings: DataFrame, predictions: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return :func:`split_counts` and the unweighted row-level MAE per device type."""
    errors = predictions.groupBy("device_type").agg(
        F.count(residual()).alias("compared_rows"),
        F.avg(F.abs(residual())).alias("mae"),
    )
    counts = split_counts(readings, weight)
    return counts.join(errors, "device_type", "left").fillna({"compared_rows": 0})


def monthly_mae(
    predictions: DataFrame,
    biases: DataFrame,
    corrections: Sequence[str],
    slices: Mapping[str, Sequence[int]] = MONTH_SLICES,
) -> DataFrame:
    """Compute the MAE of device-month means per correction and month slice, omitting empty slices.

    Biases fitted on these same rows make the corrected errors optimistic (almost zero for the
    seasonal correction). Compare models under the correction ``none`` or on later months.
    """
    df = attach_bias(predictions.filter(residual().isNotNull()), biases)
    errors = (
        F.abs(F.avg("x2") - F.avg(apply_bias(F.col("prediction"), correction))).alias(
            correction
        )
        for correction in corrections
    )
    return (
        with_year_month(df)
        .groupBy(*schema.DEVICE_MONTH_KEY)
        .agg(*errors)
        .unpivot("month", list(corrections), "correction", "error")
        .withColumn("month_slice", F.explode(_groups_of_month(slices)))
        .groupBy("correction", "month_slice")
        .agg(F.count("*").alias("cell_count"), F.avg("error").alias("mae"))
    )


def holdout_mae(forecast: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute each device's forecast MAE over the months that have an actual."""
    errors = (
        join_actuals(forecast, actuals).groupBy("device_id").agg(*error_aggregates())
    )
    return errors.withColumnRenamed("cell_count", "month_count").drop("bias")


def error_distribution(errors: DataFrame) -> DataFrame:
    """Return one row with the mean, median and 90th percentile of per-device ``mae``."""
    errors = materialize(errors.select("mae"))
    summary = errors.agg(
        F.count("mae").alias("device_count"), F.avg("mae").alias("mean_mae")
    )
    return join_single_row(
        summary, exact_quantiles(errors, "mae", {"median_mae": 0.5, "p90_mae": 0.9})
    )


def union_forecasts(forecasts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the forecasts, tagging each with its name in a ``method`` column."""
    return reduce(
        DataFrame.unionByName,
        (
            forecast.select(*schema.FORECAST_COLUMNS, F.lit(method).alias("method"))
            for method, forecast in forecasts.items()
        ),
    )


def compare_forecasts(
    forecasts: Mapping[str, DataFrame], actuals: DataFrame
) -> DataFrame:
    """Rank forecasts by MAE on device-months with an actual and a prediction from every method."""
    method_count = F.count("*").over(Window.partitionBy(*schema.DEVICE_MONTH_KEY))
    errors = (
        join_actuals(union_forecasts(forecasts), actuals)
        .withColumn("rivals", method_count)
        .filter(F.col("rivals") == len(forecasts))
        .groupBy("method")
        .agg(*error_aggregates())
    )
    methods = actuals.sparkSession.range(1).select(
        F.explode(F.lit([*forecasts])).alias("method")
    )
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("mae"), "method"))
    return (
        methods.join(errors, "method", "left")
        .fillna({"cell_count": 0})
        .select(
            "method", "cell_count", "actual_mean", "mae", "bias", rank.alias("place")
        )
    )


def score_factors(
    forecast: DataFrame, actuals: DataFrame, percents: Sequence[int] = range(50, 151)
) -> DataFrame:
    """Compute the MAE of each scaling factor per month group.

    ``is_best`` marks the lowest MAE; ties go to the factor closest to 100%.
    """
    scaled = clip(F.col("prediction") * (F.col("factor_percent") / 100), 0.0, 1.0)
    errors = (
        join_actuals(forecast, actuals)
        .withColumn("month_group", F.explode(_groups_of_month(MONTH_GROUPS)))
        .withColumn("factor_percent", F.explode(F.lit(list(percents))))
        .groupBy("month_group", "factor_percent")
        .agg(
            F.count("*").alias("cell_count"),
            F.avg(F.abs(F.col("actual") - scaled)).alias("mae"),
        )
    )
    group_window = Window.partitionBy("month_group")
    rank_window = group_window.orderBy(
        "beaten", F.abs(F.col("factor_percent") - 100), "factor_percent"
    )
    return (
        errors.withColumn(
            "beaten", F.col("mae") > F.min("mae").over(group_window) + _ERROR_TOLERANCE
        )
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
        .drop("beaten")
    )


def _groups_of_month(groups: Mapping[str, Sequence[int]]) -> Column:
    """Return an array of the names of the groups that contain the row's month."""
    month = F.col("month")
    return F.array_compact(
        F.array(*(F.when(month.isin(*months), name) for name, months in groups.items()))
    )
