"""Training-set statistics per device and device type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.models.lines import fit_lad_lines
from fleetcast.operators import profiles
from fleetcast.operators.selection import train_rows
from fleetcast.queries import data_folder
from fleetcast.queries.sql_parts import READINGS_CTE


def _load_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_rows(data_folder.hourly(spark, data_dir))


def device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy usage, compressor signal and outdoor sensor statistics per device."""
    return profiles.compute_device_stats(_load_train_rows(spark, data_dir))


DEVICE_STATS_SQL = f"""
WITH {READINGS_CTE}
SELECT device_id, count(*) AS train_rows, avg(x2) AS dev_mean_x2,
    coalesce(stddev_samp(x2), 0) AS dev_std_x2, median(x2) AS dev_median_x2,
    min(x2) AS dev_min_x2, max(x2) AS dev_max_x2,
    dev_std_x2 / nullif(dev_mean_x2 + 1e-9, 0) AS dev_cv_x2,
    avg(x1) AS dev_mean_x1, avg(t1) AS dev_mean_t1, stddev_samp(t1) AS dev_std_t1
FROM train GROUP BY device_id
"""


def device_type_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of energy usage per device type."""
    return profiles.compute_device_type_stats(_load_train_rows(spark, data_dir))


DEVICE_TYPE_STATS_SQL = f"""
WITH {READINGS_CTE}
SELECT device_type, count(*) AS train_rows, count(DISTINCT device_id) AS device_count,
    avg(x2) AS dt_mean_x2, stddev_samp(x2) AS dt_std_x2
FROM train WHERE device_type IS NOT NULL GROUP BY ALL
"""


def device_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage mean and stddev, and mean temperature, per device and month of year."""
    return profiles.compute_month_profile(_load_train_rows(spark, data_dir))


DEVICE_MONTH_PROFILE_SQL = f"""
WITH {READINGS_CTE}
SELECT device_id, month(timedate)::INT AS month, count(*) AS train_rows, avg(x2) AS dev_month_x2,
    coalesce(stddev_samp(x2), 0) AS dev_month_x2_std, avg(temperature) AS dev_month_temp_mean
FROM train GROUP BY ALL
"""


def device_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's load profile by hour of day."""
    return profiles.hour_profile(_load_train_rows(spark, data_dir))


DEVICE_HOUR_PROFILE_SQL = f"""
WITH {READINGS_CTE}
SELECT device_id, hour(timedate)::INT AS hour, count(x2) AS labelled_rows, avg(x2) AS dev_hour_x2
FROM train GROUP BY ALL
"""


def device_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's load profile by day of week."""
    return profiles.compute_weekday_profile(_load_train_rows(spark, data_dir))


DEVICE_WEEKDAY_PROFILE_SQL = f"""
WITH {READINGS_CTE}
SELECT device_id, (isodow(timedate) - 1)::INT AS dayofweek, count(x2) AS labelled_rows,
    avg(x2) AS dev_dow_x2
FROM train GROUP BY ALL
"""


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's slope of usage against temperature, overall and in warm weather."""
    return profiles.compute_response_slopes(_load_train_rows(spark, data_dir))


TEMPERATURE_RESPONSE_SQL = f"""
WITH {READINGS_CTE},
paired AS (
    SELECT device_id, x2, CASE WHEN x2 IS NOT NULL THEN temperature END AS x,
        CASE WHEN x > 10 THEN x END AS warm
    FROM train
)
SELECT device_id, count(x) AS pairs, count(warm) AS warm_pairs,
    CASE WHEN pairs >= 100 AND count(DISTINCT x) > 1 THEN regr_slope(x2, x) ELSE 0 END
        AS dev_temp_slope,
    CASE WHEN pairs >= 100 AND warm_pairs > 30 AND count(DISTINCT warm) > 1
         THEN regr_slope(x2, warm) ELSE dev_temp_slope END AS dev_temp_warm_slope
FROM paired GROUP BY device_id
"""


def robust_temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each device's temperature response with absolute loss for robustness to meter spikes."""
    return fit_lad_lines(_load_train_rows(spark, data_dir))
