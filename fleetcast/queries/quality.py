"""Data quality queries for readings: gaps, invalid values, outages and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast import schema
from fleetcast.operators import quality
from fleetcast.operators.quantiles import QUARTILES, approximate_quantiles
from fleetcast.operators.selection import (
    train_rows,
    drop_null_device_types,
    with_year_month,
)
from fleetcast.queries import data_folder
from fleetcast.queries.sql_parts import READINGS_CTE, format_select_list


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-finite values per period and measurement."""
    return quality.build_missing_value_report(
        data_folder.load_hourly_as_stored(spark, data_dir)
    )


READING_QUALITY_REPORT_SQL = f"""
WITH measured AS (
    SELECT CASE WHEN period IN ('train', 'valid', 'test') THEN period ELSE 'other' END
            AS period_group,
        unnest({list(schema.MEASUREMENTS)}) AS measurement,
        unnest([{format_select_list("@", schema.MEASUREMENTS)}]) AS v
    FROM hourly_readings
)
SELECT period_group, measurement, count(*) AS readings,
    count(*) FILTER (v IS NULL) AS null_count, count(*) FILTER (isnan(v)) AS nan_count,
    count(*) FILTER (isinf(v)) AS infinite_count, count(*) FILTER (isfinite(v)) AS finite_count,
    min(v) FILTER (isfinite(v)) AS min_value, max(v) FILTER (isfinite(v)) AS max_value,
    avg(v) FILTER (isfinite(v)) AS mean_value
FROM measured GROUP BY ALL
"""


def reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's gaps, duplicates and late arrivals, which distort row-based windows."""
    return quality.build_coverage_report(data_folder.hourly(spark, data_dir))


READING_COVERAGE_SQL = f"""
WITH {READINGS_CTE},
arrivals AS (
    SELECT *, max(timedate) OVER (PARTITION BY device_id ORDER BY row_id) AS newest FROM readings
),
totals AS (
    SELECT device_id, count(*) AS readings, min(timedate) AS first_time,
        max(timedate) AS last_time, count(*) FILTER (newest > timedate) AS late_rows,
        count(DISTINCT device_type) AS type_count
    FROM arrivals GROUP BY ALL
),
gaps AS (
    SELECT device_id,
        coalesce(date_diff('hour', lag(h) OVER (PARTITION BY device_id ORDER BY h), h) - 1, 0)
            AS gap
    FROM (SELECT DISTINCT device_id, date_trunc('hour', timedate) AS h FROM readings)
),
hours AS (
    SELECT device_id, count(*) AS covered_hours, sum(gap)::BIGINT AS missing_hours,
        count(*) FILTER (gap > 0) AS gap_count, max(gap) AS longest_gap
    FROM gaps GROUP BY ALL
)
SELECT device_id, readings, first_time, last_time, covered_hours,
    readings - covered_hours AS extra_rows, missing_hours, gap_count, longest_gap, late_rows,
    type_count
FROM totals JOIN hours USING (device_id)
"""


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and month-to-date active device counts to detect outages early."""
    return quality.estimate_active_devices(data_folder.raw(spark, data_dir))


def approx_device_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's training usage quartiles in a single pass, within 1% rank error."""
    train = train_rows(data_folder.hourly(spark, data_dir))
    return approximate_quantiles(train, "x2", QUARTILES, ["device_id"], rank_error=0.01)


def approx_target_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly usage quantiles per device type and month, within 0.1% rank error."""
    readings = with_year_month(
        drop_null_device_types(data_folder.hourly(spark, data_dir))
    )
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    group_columns = ["device_type", "year", "month"]
    return approximate_quantiles(
        readings, "x2", quantiles, group_columns, rank_error=0.001
    )


def feature_range_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often future inputs fall outside the training range; trees cannot extrapolate."""
    return quality.compute_range_shift(data_folder.hourly(spark, data_dir))
