"""Bias and error analysis using a linear regression on temperature per device type.

The linear model is fitted in one pass, and the same operators apply to the boosted trees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.numeric import clip_non_negative
from fleetcast.models.lines import predict_linear_by_type
from fleetcast.operators import bias, evaluation
from fleetcast.operators.census import ReadingStats
from fleetcast.operators.selection import filter_future_rows, train_rows
from fleetcast.plans.type_models import build_corrected_forecast
from fleetcast.queries import data_folder
from fleetcast.queries.sql_parts import (
    FALLBACKS_CTE,
    IS_FUTURE,
    READINGS_CTE,
    YEAR_MONTH,
    clip_at_zero,
)
from fleetcast.settings import HORIZON

_RESIDUALS = f"""{READINGS_CTE},
lines AS (
    SELECT device_type, regr_intercept(x2, temperature) AS level,
        regr_slope(x2, temperature) AS slope
    FROM train WHERE x2 IS NOT NULL GROUP BY device_type HAVING count(DISTINCT temperature) > 1
),
predicted AS (
    SELECT *, {YEAR_MONTH}, level + slope * temperature AS prediction,
        CASE WHEN period = 'train' THEN x2 - prediction END AS residual
    FROM readings LEFT JOIN lines USING (device_type)
),
biased AS (
    SELECT *, {clip_at_zero("prediction")} AS score,
        avg(residual) OVER (PARTITION BY device_id) AS dev_bias,
        avg(residual) OVER (PARTITION BY device_id, month) AS dev_month_bias
    FROM predicted
)"""


def _predict_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_linear_by_type(data_folder.hourly(spark, data_dir))


def _compute_biases(predictions: DataFrame) -> DataFrame:
    return bias.bias_table(train_rows(predictions))


def _compute_scores(predictions: DataFrame) -> DataFrame:
    scores = filter_future_rows(predictions).filter("prediction IS NOT NULL")
    return scores.withColumn("prediction", clip_non_negative(F.col("prediction")))


def device_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's mean residual, per month of year and overall."""
    return _compute_biases(_predict_readings(spark, data_dir)).filter(
        "residual_rows > 0"
    )


DEVICE_BIAS_SQL = f"""
WITH {_RESIDUALS}
SELECT device_id, month, count(*) AS residual_rows, avg(residual) AS dev_month_bias,
    first(dev_bias) AS dev_bias
FROM biased WHERE residual IS NOT NULL GROUP BY ALL
"""


def bias_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide bias mean and stddev, and count devices with a large bias."""
    return bias.summarize_bias(_compute_biases(_predict_readings(spark, data_dir)))


BIAS_SUMMARY_SQL = f"""
WITH {_RESIDUALS},
per_device AS (
    SELECT avg(residual) AS bias, count(DISTINCT month) AS months
    FROM predicted WHERE period = 'train' GROUP BY device_id
)
SELECT count(bias) AS device_count, avg(bias) AS bias_mean, stddev_samp(bias) AS bias_std,
    count(*) FILTER (abs(bias) > 0.01) AS large_bias_devices,
    coalesce(sum(months), 0)::BIGINT AS seasonal_entries
FROM per_device
"""


def bias_corrected_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score future readings with both flat and seasonal per-device bias corrections."""
    predictions = _predict_readings(spark, data_dir)
    score = F.col("prediction")
    _, bias_source = bias.chosen_bias("device_month")
    return bias.attach_bias(
        _compute_scores(predictions), _compute_biases(predictions)
    ).select(
        "row_id",
        "device_id",
        score.alias("score"),
        bias.apply_bias(score, "device").alias("flat_corrected"),
        bias.apply_bias(score, "device_month").alias("seasonal_corrected"),
        bias_source.alias("bias_source"),
    )


BIAS_CORRECTED_SCORES_SQL = f"""
WITH {_RESIDUALS}
SELECT row_id, device_id, score,
    greatest(score + coalesce(dev_bias, 0), 0) AS flat_corrected,
    greatest(score + coalesce(dev_month_bias, dev_bias, 0), 0) AS seasonal_corrected,
    CASE WHEN dev_month_bias IS NOT NULL THEN 'device_month'
         WHEN dev_bias IS NOT NULL THEN 'device' ELSE 'none' END AS bias_source
FROM biased WHERE {IS_FUTURE} AND score IS NOT NULL
"""


def bias_corrected_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast from hourly scores: correct seasonal bias, average by month, apply fallbacks."""
    readings = data_folder.hourly(spark, data_dir)
    predictions = predict_linear_by_type(readings)
    scores = _compute_scores(predictions)
    biases = _compute_biases(predictions)
    forecast = build_corrected_forecast(
        ReadingStats.take(readings), scores, biases, HORIZON, seasonal=True
    )
    return forecast.drop("fallback")


BIAS_CORRECTED_FORECAST_SQL = f"""
WITH {READINGS_CTE}, {FALLBACKS_CTE},
cells AS (
    SELECT device_id, {YEAR_MONTH}, avg(seasonal_corrected) AS mean, count(*) AS n
    FROM ({BIAS_CORRECTED_SCORES_SQL}) JOIN readings USING (row_id, device_id) GROUP BY ALL
)
SELECT device_id, year, month,
    {clip_at_zero("coalesce(mean, device_month, device_mean, fleet_median)")} AS prediction,
    CASE WHEN n > 0 THEN 'model' WHEN device_month IS NOT NULL THEN 'device_month'
         WHEN device_mean IS NOT NULL THEN 'device_mean' ELSE 'fleet_median' END AS source,
    coalesce(n, 0) AS scored_rows
FROM fallbacks LEFT JOIN cells USING (device_id, year, month)
"""


def hourly_error_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uncorrected hourly training MAE and training/future row counts per device type."""
    readings = data_folder.hourly(spark, data_dir)
    return evaluation.row_mae(readings, train_rows(predict_linear_by_type(readings)))


HOURLY_ERROR_BY_TYPE_SQL = f"""
WITH {_RESIDUALS}
SELECT device_type, count(*) FILTER (period = 'train') AS train_rows,
    count(*) FILTER ({IS_FUTURE}) AS future_rows, count(residual) AS compared_rows,
    avg(abs(residual)) AS mae
FROM predicted WHERE device_type IS NOT NULL GROUP BY ALL
"""


def monthly_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly training MAE per bias correction for all months, April and May-October."""
    predictions = _predict_readings(spark, data_dir)
    return evaluation.monthly_mae(
        train_rows(predictions), _compute_biases(predictions), [*bias.CORRECTIONS]
    )


MONTHLY_ERROR_SLICES_SQL = f"""
WITH {_RESIDUALS},
corrected AS (
    SELECT *, unnest(['none', 'device', 'device_month']) AS correction,
        unnest([0, dev_bias, dev_month_bias]) AS bias
    FROM biased WHERE residual IS NOT NULL
),
cells AS (
    SELECT correction, month, abs(avg(x2) - avg(greatest(prediction + bias, 0))) AS error
    FROM corrected GROUP BY correction, device_id, year, month
)
SELECT correction, month_slice, count(*) AS cell_count, avg(error) AS mae
FROM (SELECT *, unnest(['all', 'april', 'may_october']) AS month_slice FROM cells)
WHERE CASE month_slice WHEN 'april' THEN month = 4 WHEN 'may_october' THEN month BETWEEN 5 AND 10
           ELSE true END
GROUP BY ALL
"""
