"""Common table expressions and SQL fragments shared by the DuckDB queries."""

from __future__ import annotations

from collections.abc import Iterable

from fleetcast import schema


def format_select_list(template: str, columns: Iterable[str]) -> str:
    """Build a select list by substituting each column name for ``@`` in ``template``."""
    return ", ".join(template.replace("@", name) for name in columns)


def clip_at_zero(expr: str) -> str:
    """Return SQL that clips negative values of ``expr`` to 0 and preserves nulls."""
    return f"CASE WHEN {expr} < 0 THEN 0 ELSE {expr} END"


FINITE_TEMPLATE = "CASE WHEN isfinite(@) THEN @ END AS @"
MEAN_TEMPLATE = "avg(@) AS @"
UTC_TIME = "make_timestamp(epoch_us(timedate)) AS timedate"
YEAR_MONTH = "year(timedate)::INT AS year, month(timedate)::INT AS month"
IS_FUTURE = "period IN ('valid', 'test')"
HISTORY_WINDOW = "PARTITION BY device_id ORDER BY timedate, row_id"

READINGS_CTE = f"""
readings AS (
    SELECT row_id, device_id, {UTC_TIME}, period, device_type, {format_select_list(FINITE_TEMPLATE, schema.MEASUREMENTS)}
    FROM hourly_readings
),
train AS (SELECT * FROM readings WHERE period = 'train')"""

RAW_READINGS_CTE = f"""
captures AS (
    SELECT device_id, {UTC_TIME}, device_type, {format_select_list(FINITE_TEMPLATE, schema.SENSORS)}
    FROM raw_readings
    WHERE device_id IS NOT NULL AND timedate IS NOT NULL
)"""

REGISTRY_CTE = f"""
registry AS (SELECT device_id, {format_select_list(FINITE_TEMPLATE, schema.COORDINATES)} FROM devices)"""

DAILY_CTE = f"""
daily AS (
    SELECT device_id, timedate::DATE AS ds, period, count(*) AS readings,
        avg(x2) AS x2, {format_select_list(MEAN_TEMPLATE, schema.SERIES_REGRESSORS)}
    FROM readings WHERE period IS NOT NULL GROUP BY ALL
)"""

DRAFT_MONTHLY_CTE = """
draft_cells AS (
    SELECT device_id, year, month, avg(prediction) AS prediction
    FROM draft_forecasts WHERE isfinite(prediction) GROUP BY ALL
)"""

GRID_CTE = """
grid AS (
    SELECT device_id, 2025 AS year, unnest([5, 6, 7, 8, 9, 10]) AS month
    FROM (SELECT DISTINCT device_id FROM hourly_readings)
)"""

FALLBACKS_CTE = f"""{GRID_CTE},
device_means AS (SELECT device_id, avg(x2) AS device_mean FROM train GROUP BY ALL),
fallbacks AS (
    SELECT *, (SELECT median(device_mean) FROM device_means) AS fleet_median
    FROM grid
    LEFT JOIN device_means USING (device_id)
    LEFT JOIN (
        SELECT device_id, month(timedate)::INT AS month, avg(x2) AS device_month
        FROM train GROUP BY ALL
    ) USING (device_id, month)
)"""
