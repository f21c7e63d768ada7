"""Daily and monthly panel data used as input to the per-device and monthly models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast import schema
from fleetcast.models.series import route_devices
from fleetcast.operators import rollups
from fleetcast.operators.imputation import impute_from_history
from fleetcast.operators.selection import filter_future_rows
from fleetcast.plans import device_series, monthly_model
from fleetcast.queries import data_folder
from fleetcast.queries.features import TYPE_TARGET_ENCODING_SQL
from fleetcast.queries.sql_parts import (
    RAW_READINGS_CTE,
    DAILY_CTE,
    HISTORY_WINDOW,
    IS_FUTURE,
    MEAN_TEMPLATE,
    READINGS_CTE,
    REGISTRY_CTE,
    YEAR_MONTH,
    format_select_list,
)
from fleetcast.settings import HORIZON, SERIES_MODEL

_MONTH_CYCLE = (
    "sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos"
)


def device_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device type label encoding used by the monthly model."""
    return rollups.label_encode(data_folder.raw(spark, data_dir))


DEVICE_TYPE_CODES_SQL = """
SELECT (row_number() OVER (ORDER BY device_type::VARCHAR NULLS LAST) - 1)::INT AS device_type_enc,
    device_type, count(*) AS readings
FROM raw_readings GROUP BY device_type
"""


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate five-minute readings by device and month, adding coordinates and encoded type."""
    raw = data_folder.raw(spark, data_dir)
    devices = data_folder.devices(spark, data_dir)
    return rollups.monthly_rollup(raw, devices)


MONTHLY_PANEL_SQL = f"""
WITH {RAW_READINGS_CTE}, {REGISTRY_CTE}
SELECT device_id, {YEAR_MONTH}, count(*) AS readings, {format_select_list(MEAN_TEMPLATE, schema.AVERAGED_SENSORS)},
    first(x3 ORDER BY timedate, x3) FILTER (x3 IS NOT NULL) AS x3,
    {format_select_list("first(@) AS @", schema.COORDINATES)},
    first(device_type_enc ORDER BY timedate, device_type_enc) AS device_type_enc
FROM captures
LEFT JOIN registry USING (device_id)
JOIN ({DEVICE_TYPE_CODES_SQL}) codes ON codes.device_type IS NOT DISTINCT FROM captures.device_type
GROUP BY ALL
"""


def monthly_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled device-months and 20 features used to train the monthly model."""
    return monthly_model.training_table(monthly_panel(spark, data_dir))


MONTHLY_TRAINING_TABLE_SQL = f"""
SELECT device_id, year, month, x2, {_MONTH_CYCLE},
    {format_select_list("@::DOUBLE AS @", monthly_model.DEVICE_FEATURES)}
FROM ({MONTHLY_PANEL_SQL}) WHERE x2 IS NOT NULL
"""


def device_scoring_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly model's scoring input: each device's mean features per forecast month."""
    grid = monthly_model.scoring_grid(monthly_panel(spark, data_dir), HORIZON)
    return grid.drop(*monthly_model.MONTH_COUNTS)


DEVICE_SCORING_GRID_SQL = f"""
WITH usual AS (
    SELECT device_id, {format_select_list(MEAN_TEMPLATE, monthly_model.DEVICE_FEATURES)}
    FROM ({MONTHLY_PANEL_SQL}) GROUP BY ALL
)
SELECT device_id, 2025 AS year, month, {_MONTH_CYCLE}, {format_select_list("@", monthly_model.DEVICE_FEATURES)}
FROM (SELECT *, unnest([5, 6, 7, 8, 9, 10]) AS month FROM usual)
"""


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly readings into the daily target and regressors for the per-device models."""
    return rollups.daily_rollup(data_folder.hourly(spark, data_dir))


DAILY_PANEL_SQL = f"WITH {READINGS_CTE}, {DAILY_CTE} SELECT * FROM daily"


def daily_panel_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily panel with temperature delta and target-encoded type as extra regressors."""
    return device_series.extended_panel(data_folder.hourly(spark, data_dir))


DAILY_PANEL_PLUS_SQL = f"""
WITH {READINGS_CTE},
changed AS (
    SELECT *, coalesce(temperature - lag(temperature, 12) OVER ({HISTORY_WINDOW}), 0) AS temp_delta_12h
    FROM readings
)
SELECT device_id, timedate::DATE AS ds, period, count(*) AS readings, avg(x2) AS x2,
    {format_select_list(MEAN_TEMPLATE, schema.SERIES_PLUS_REGRESSORS)}
FROM changed JOIN ({TYPE_TARGET_ENCODING_SQL}) USING (row_id)
WHERE period IS NOT NULL GROUP BY ALL
"""


def future_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return future daily regressors, imputing nulls with each device's training mean."""
    imputed_df = impute_from_history(
        daily_panel(spark, data_dir), schema.SERIES_REGRESSORS
    )
    return filter_future_rows(imputed_df).drop("readings", "x2")


FUTURE_REGRESSORS_SQL = f"""
WITH {READINGS_CTE}, {DAILY_CTE},
usual AS (
    SELECT device_id, {format_select_list(MEAN_TEMPLATE, schema.SERIES_REGRESSORS)}
    FROM daily WHERE period = 'train' GROUP BY ALL
)
SELECT device_id, ds, period, {format_select_list("coalesce(d.@, u.@) AS @", schema.SERIES_REGRESSORS)},
    list_count([{format_select_list("CASE WHEN d.@ IS NULL THEN u.@ END", schema.SERIES_REGRESSORS)}])::INT
        AS filled_count
FROM daily d JOIN usual u USING (device_id) WHERE {IS_FUTURE}
"""


def series_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each device to a per-device model or a constant fallback, and report the reason."""
    daily = daily_panel(spark, data_dir)
    return route_devices(daily, schema.SERIES_REGRESSORS, SERIES_MODEL.min_days)


SERIES_ROUTING_SQL = f"""
WITH {READINGS_CTE}, {DAILY_CTE}
SELECT device_id, count(*) FILTER (period = 'train') AS train_days,
    count(x2) FILTER (period = 'train') AS labelled_days,
    count(*) FILTER ({IS_FUTURE}) AS future_days,
    avg(x2) FILTER (period = 'train') AS fallback,
    CASE WHEN train_days < 14 THEN 'short_history' WHEN future_days = 0 THEN 'no_future'
         WHEN labelled_days < 2 THEN 'few_labels'
         WHEN count(x2 + t1 + x1 + temperature) FILTER (period = 'train') < labelled_days
         THEN 'missing_regressor' ELSE 'fitted' END AS status
FROM daily GROUP BY device_id HAVING train_days > 0
"""
