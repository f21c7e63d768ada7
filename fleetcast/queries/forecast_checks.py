"""Quality checks and error metrics for a forecast before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.operators import evaluation, rollups, selection, summaries
from fleetcast.operators.horizon import aggregate_draft, horizon_grid, missing_months
from fleetcast.queries import data_folder
from fleetcast.queries.sql_parts import (
    DAILY_CTE,
    DRAFT_MONTHLY_CTE,
    GRID_CTE,
    READINGS_CTE,
    YEAR_MONTH,
)
from fleetcast.settings import HORIZON


def _build_expected_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return horizon_grid(
        selection.get_distinct_keys(data_folder.hourly(spark, data_dir)), HORIZON
    )


def describe_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for the draft predictions, including exact quartiles."""
    return summaries.describe(data_folder.load_draft_forecasts(spark, data_dir))


DESCRIBE_FORECAST_SQL = """
SELECT count(*) AS value_count, avg(prediction) AS mean_value,
    stddev_samp(prediction) AS std_value, min(prediction) AS min_value,
    quantile_cont(prediction, 0.25) AS p25, quantile_cont(prediction, 0.5) AS p50,
    quantile_cont(prediction, 0.75) AS p75, max(prediction) AS max_value
FROM draft_forecasts WHERE isfinite(prediction)
"""


def forecast_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, min, max and near-zero count of the draft predictions per month."""
    return summaries.month_summary(data_folder.load_draft_forecasts(spark, data_dir))


FORECAST_MONTH_SUMMARY_SQL = """
SELECT month, count(*) AS row_count, round_even(avg(v) * 1e4, 0) / 1e4 AS mean_value,
    round_even(min(v) * 1e4, 0) / 1e4 AS min_value, round_even(max(v) * 1e4, 0) / 1e4 AS max_value,
    count(*) FILTER (v < 0.001) AS near_zero_count
FROM (SELECT month, CASE WHEN isfinite(prediction) THEN prediction END AS v FROM draft_forecasts)
GROUP BY ALL
"""


def missing_forecast_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device-months in the horizon that have no valid draft prediction."""
    return missing_months(
        _build_expected_grid(spark, data_dir),
        data_folder.load_draft_forecasts(spark, data_dir),
    )


MISSING_FORECAST_MONTHS_SQL = f"""
WITH {GRID_CTE}, {DRAFT_MONTHLY_CTE}
SELECT *,
    CASE WHEN device_id NOT IN (SELECT device_id FROM draft_forecasts) THEN 'no_device'
         WHEN EXISTS (
            SELECT * FROM draft_forecasts d
            WHERE d.device_id = grid.device_id AND d.year = grid.year AND d.month = grid.month
         ) THEN 'no_value' ELSE 'no_row' END AS reason
FROM grid ANTI JOIN draft_cells USING (device_id, year, month)
"""


def forecast_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the draft forecast's row counts against the expected device-month grid."""
    draft = data_folder.load_draft_forecasts(spark, data_dir)
    return summaries.completeness(draft, _build_expected_grid(spark, data_dir))


FORECAST_COMPLETENESS_SQL = f"""
WITH {GRID_CTE}, {DRAFT_MONTHLY_CTE},
placed AS (SELECT * FROM draft_forecasts SEMI JOIN grid USING (device_id, year, month)),
counts AS (
    SELECT (SELECT count(DISTINCT device_id) FROM grid) AS device_count,
        (SELECT count(*) FROM grid) AS expected_cells,
        (SELECT count(*) FROM draft_forecasts) AS forecast_rows,
        count(*) AS in_grid, count(*) FILTER (isfinite(prediction)) AS usable,
        count(DISTINCT (device_id, month)) FILTER (isfinite(prediction)) AS covered_cells
    FROM placed
)
SELECT device_count, expected_cells, forecast_rows, forecast_rows - in_grid AS stray_rows,
    in_grid - usable AS empty_rows, covered_cells, usable - covered_cells AS extra_rows,
    expected_cells - covered_cells AS cells_to_fill,
    forecast_rows = covered_cells AND covered_cells = expected_cells AS is_complete
FROM counts
"""


def forecast_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft forecast's MAE per device for May and June.

    Actuals are the monthly means of daily values in the validation period.
    """
    validation_df = selection.valid_rows(data_folder.hourly(spark, data_dir))
    daily = rollups.daily_rollup(
        selection.filter_horizon_readings(validation_df, HORIZON.holdout), ["x2"]
    )
    predictions = aggregate_draft(data_folder.load_draft_forecasts(spark, data_dir))
    return evaluation.holdout_mae(predictions, evaluation.monthly_actuals(daily))


FORECAST_HOLDOUT_ERROR_SQL = f"""
WITH {READINGS_CTE}, {DAILY_CTE}, {DRAFT_MONTHLY_CTE},
actuals AS (
    SELECT device_id, year(ds) AS year, month(ds) AS month, avg(x2) AS actual
    FROM daily WHERE period = 'valid' AND x2 IS NOT NULL GROUP BY ALL
)
SELECT device_id, count(*) AS month_count, avg(actual) AS actual_mean,
    avg(prediction) AS predicted_mean, avg(abs(actual - prediction)) AS mae
FROM actuals JOIN draft_cells USING (device_id, year, month)
WHERE year = 2025 AND month IN (5, 6) GROUP BY ALL
"""


def holdout_error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and 90th percentile of the draft forecast's per-device MAE."""
    return evaluation.error_distribution(forecast_holdout_error(spark, data_dir))


HOLDOUT_ERROR_DISTRIBUTION_SQL = f"""
SELECT count(*) AS device_count, avg(mae) AS mean_mae, median(mae) AS median_mae,
    quantile_cont(mae, 0.9) AS p90_mae
FROM ({FORECAST_HOLDOUT_ERROR_SQL})
"""


def fit_rescale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft's MAE at scale factors from 50% to 150%, flagging the best per month group."""
    observed = selection.filter_observed_rows(data_folder.hourly(spark, data_dir))
    predictions = aggregate_draft(data_folder.load_draft_forecasts(spark, data_dir))
    return evaluation.score_factors(predictions, evaluation.monthly_actuals(observed))


FIT_RESCALE_FACTORS_SQL = f"""
WITH {READINGS_CTE}, {DRAFT_MONTHLY_CTE},
actuals AS (
    SELECT device_id, {YEAR_MONTH}, avg(x2) AS actual
    FROM readings WHERE period IN ('train', 'valid') AND x2 IS NOT NULL GROUP BY ALL
),
trials AS (
    SELECT CASE WHEN month <= 8 THEN 'may_august' ELSE 'september_october' END AS month_group,
        unnest(range(50, 151))::INT AS factor_percent, actual, prediction
    FROM actuals JOIN draft_cells USING (device_id, year, month) WHERE month BETWEEN 5 AND 10
),
errors AS (
    SELECT month_group, factor_percent, count(*) AS cell_count,
        avg(abs(actual - least(greatest(prediction * factor_percent / 100, 0), 1))) AS mae
    FROM trials GROUP BY ALL
)
SELECT * EXCLUDE (least_mae),
    row_number() OVER (
        PARTITION BY month_group
        ORDER BY mae > least_mae + 1e-12, abs(factor_percent - 100), factor_percent
    ) = 1 AS is_best
FROM (SELECT *, min(mae) OVER (PARTITION BY month_group) AS least_mae FROM errors)
"""
