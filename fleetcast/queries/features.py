"""Feature queries over hourly readings: individual feature groups and full feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetcast import schema
from fleetcast.operators import profiles, row_features, windows
from fleetcast.operators.imputation import impute_median
from fleetcast.operators.joins import join_lookup, join_stats
from fleetcast.operators.row_features import ZERO_FILL_COLUMNS
from fleetcast.operators.selection import (
    get_existing_columns,
    train_rows,
    with_year_month,
)
from fleetcast.plans.features import (
    BASIC,
    EXTENDED,
    FeatureSet,
    TrainingStatistics,
    build_feature_table,
)
from fleetcast.queries import data_folder
from fleetcast.queries.profiles import (
    DEVICE_HOUR_PROFILE_SQL,
    DEVICE_MONTH_PROFILE_SQL,
    DEVICE_STATS_SQL,
    DEVICE_TYPE_STATS_SQL,
    DEVICE_WEEKDAY_PROFILE_SQL,
    TEMPERATURE_RESPONSE_SQL,
)
from fleetcast.queries.sql_parts import (
    HISTORY_WINDOW,
    READINGS_CTE,
    REGISTRY_CTE,
    YEAR_MONTH,
    format_select_list,
    clip_at_zero,
)

_CORE_SIGNALS = ("temperature", "t1", "t2", "t10", "x1")

_SIGNALS = f"""{READINGS_CTE},
signals AS (
    SELECT * REPLACE ({format_select_list("coalesce(@, 0) AS @", ["t10", "sunshine_duration", "rain"])}),
        apparent_temperature - temperature AS t_app_diff, t1 - t2 AS delta_t_out,
        (t3 - t5) * (t4 - t6) AS hex_cross
    FROM readings
)"""


def _last(rows: int) -> str:
    return f"OVER ({HISTORY_WINDOW} ROWS {rows - 1} PRECEDING)"


def _select_window_features(
    readings: DataFrame,
    features: Sequence[windows.WindowFeature],
    position: str | None = None,
) -> DataFrame:
    columns = [*filter(None, [position]), *(feature.name for feature in features)]
    features_df = windows.add_window_features(readings, features, position)
    return features_df.select(
        "row_id", "device_id", *get_existing_columns(features_df, columns)
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return UTC date parts, their cyclical encodings, and night and weekend flags."""
    timestamps = data_folder.hourly(spark, data_dir).select("row_id", "timedate")
    return row_features.add_calendar_features(timestamps).drop("timedate")


CALENDAR_FEATURES_SQL = f"""
WITH {READINGS_CTE},
parts AS (
    SELECT row_id, timedate::DATE AS ds, {YEAR_MONTH}, day(timedate)::INT AS day,
        hour(timedate)::INT AS hour, (isodow(timedate) - 1)::INT AS dayofweek,
        dayofyear(timedate)::INT AS day_of_year
    FROM readings
)
SELECT *,
    sin(2 * pi() * hour / 24) AS sin_hour, cos(2 * pi() * hour / 24) AS cos_hour,
    sin(2 * pi() * month / 12) AS sin_month, cos(2 * pi() * month / 12) AS cos_month,
    sin(2 * pi() * dayofweek / 7) AS sin_dow, cos(2 * pi() * dayofweek / 7) AS cos_dow,
    sin(2 * pi() * day_of_year / 365) AS sin_doy, cos(2 * pi() * day_of_year / 365) AS cos_doy,
    (hour NOT BETWEEN 7 AND 21)::INT AS is_night, (dayofweek IN (5, 6))::INT AS is_weekend
FROM parts
"""


def sensor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor features for each reading.

    Includes sensor deltas, heating and cooling demand, the heat exchanger interaction term and
    zero-filled measurements.
    """
    features_df = row_features.add_sensor_features(data_folder.hourly(spark, data_dir))
    return features_df.select(
        "row_id",
        *row_features.SENSOR_FEATURES,
        *get_existing_columns(features_df, ZERO_FILL_COLUMNS),
    )


SENSOR_FEATURES_SQL = f"""
WITH {READINGS_CTE}
SELECT row_id, t1 - t2 AS delta_t_out, t5 - t6 AS delta_load_hex, t3 - t4 AS delta_source_hex,
    t12 - t13 AS delta_load_3_4, temperature - t2 AS delta_weather_internal,
    apparent_temperature - temperature AS t_app_diff,
    {clip_at_zero("0.7 - t2")} AS heating_demand, {clip_at_zero("t2 - 0.7")} AS cooling_demand,
    (t3 - t5) * (t4 - t6) AS hex_cross, {format_select_list("coalesce(@, 0) AS @", ZERO_FILL_COLUMNS)}
FROM readings
"""


def temperature_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warm and cold hinge features, device type indicators and temperature interactions."""
    calendar_df = row_features.add_calendar_features(
        data_folder.hourly(spark, data_dir)
    )
    return row_features.add_temperature_features(calendar_df).select(
        "row_id", *row_features.TEMPERATURE_FEATURES
    )


TEMPERATURE_FEATURES_SQL = f"""
WITH {READINGS_CTE}
SELECT row_id, temperature * temperature AS temperature_sq,
    {clip_at_zero("temperature - 10")} AS temp_warm, {clip_at_zero("10 - temperature")} AS temp_cold,
    temperature * (hour(timedate) NOT BETWEEN 7 AND 21)::INT AS temp_x_night,
    {format_select_list("(device_type IS NOT DISTINCT FROM @)::INT AS is_dtype_@", ["7", "11", "19"])},
    {format_select_list("temperature * is_dtype_@ AS temp_x_dtype_@", ["7", "11", "19"])}
FROM readings
"""


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basic and extended sample weights, which favour months nearest the forecast season."""
    return with_year_month(data_folder.hourly(spark, data_dir)).select(
        "row_id",
        "year",
        "month",
        BASIC.weights.column().alias("basic_weight"),
        EXTENDED.weights.column().alias("extended_weight"),
    )


SAMPLE_WEIGHTS_SQL = f"""
WITH {READINGS_CTE}
SELECT row_id, {YEAR_MONTH},
    CASE WHEN month IN (12, 1, 2) THEN 0.7 WHEN month IN (4, 10) THEN 2 ELSE 1 END::DOUBLE
        AS basic_weight,
    CASE WHEN month IN (12, 1, 2) THEN 0.6 WHEN month IN (3, 11) THEN 1.5 WHEN month = 4 THEN 3
         WHEN month = 10 THEN 2 ELSE 1 END::DOUBLE * CASE WHEN year = 2025 THEN 1.5 ELSE 1 END
        AS extended_weight
FROM readings
"""


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequence numbers, short rolling means and rolling temperature standard deviation."""
    return _select_window_features(
        data_folder.hourly(spark, data_dir), windows.SHORT_WINDOWS, position="seq"
    )


ROLLING_FEATURES_SQL = f"""
WITH {_SIGNALS}
SELECT row_id, device_id, row_number() OVER ({HISTORY_WINDOW}) AS seq,
    {format_select_list(f"avg(@) {_last(6)} AS @_roll6h, avg(@) {_last(24)} AS @_roll24h", _CORE_SIGNALS)},
    coalesce(stddev_samp(temperature) {_last(24)}, 0) AS temp_roll_std_24h
FROM signals
"""


def long_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-day and weekly rolling means.

    Also includes rolling aggregates of the sunshine, rain, compressor and heat exchanger signals.
    """
    return _select_window_features(
        data_folder.hourly(spark, data_dir), windows.LONG_WINDOWS
    )


LONG_ROLLING_FEATURES_SQL = f"""
WITH {_SIGNALS}
SELECT row_id, device_id, {format_select_list(f"avg(@) {_last(48)} AS @_roll48h", _CORE_SIGNALS)},
    avg(temperature) {_last(168)} AS temperature_roll168h,
    avg(x1) {_last(3)} AS x1_rolling_3h,
    avg(sunshine_duration) {_last(6)} AS sunshine_rolling_6h,
    avg(sunshine_duration) {_last(24)} AS sunshine_rolling_24h,
    avg(hex_cross) {_last(6)} AS hex_cross_rolling_6h,
    sum(rain) {_last(24)} AS rain_last_24h
FROM signals
"""


def lag_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backfilled lags for thermal inertia, and short-term deltas and means of four signals."""
    return _select_window_features(
        data_folder.hourly(spark, data_dir), windows.LAGS_AND_TRENDS
    )


_TREND = (
    f"coalesce(@ - lag(@, 5) OVER w, 0) AS @_delta_5h, avg(@) {_last(5)} AS @_rmean_5h"
)

LAG_TREND_FEATURES_SQL = f"""
WITH {_SIGNALS},
lagged AS (
    SELECT *, lag(t2, 1) OVER w AS t2_lag_1h, lag(t2, 3) OVER w AS t2_lag_3h,
        lag(x1, 1) OVER w AS x1_lag_1h
    FROM signals WINDOW w AS ({HISTORY_WINDOW})
)
SELECT row_id, device_id,
    {format_select_list("first(@ IGNORE NULLS) OVER onward AS @", ["t2_lag_1h", "t2_lag_3h", "x1_lag_1h"])},
    coalesce(temperature - lag(temperature, 12) OVER w, 0) AS temp_delta_12h,
    {format_select_list(_TREND, ["t_app_diff", "temperature", "delta_t_out", "hex_cross"])}
FROM lagged
WINDOW w AS ({HISTORY_WINDOW}), onward AS ({HISTORY_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device's mean usage for each reading's month, hour and weekday.

    Also includes the temperature's deviation from the device's monthly mean.
    """
    readings = data_folder.hourly(spark, data_dir)
    train_df = train_rows(readings)
    usage_stats = train_df.groupBy("device_id").agg(*profiles.usage_aggregates())
    joined_df = join_stats(
        readings, usage_stats.join(profiles.build_profile_maps(train_df), "device_id")
    )
    features_df = profiles.unpack_profile_maps(joined_df)
    return features_df.select("row_id", "device_id", *profiles.PROFILE_FEATURES)


PROFILE_FEATURES_SQL = f"""
WITH {READINGS_CTE}
SELECT row_id, r.device_id,
    coalesce(m.dev_month_x2, dev_mean_x2) AS dev_month_x2,
    coalesce(m.dev_month_x2_std, dev_std_x2) AS dev_month_x2_std,
    coalesce(m.dev_month_temp_mean, temperature) AS dev_month_temp_mean,
    temperature - coalesce(m.dev_month_temp_mean, temperature) AS temp_dev_from_monthly,
    coalesce(h.dev_hour_x2, dev_mean_x2) AS dev_hour_x2,
    coalesce(w.dev_dow_x2, dev_mean_x2) AS dev_dow_x2
FROM readings r
LEFT JOIN ({DEVICE_STATS_SQL}) s ON s.device_id = r.device_id
LEFT JOIN ({DEVICE_MONTH_PROFILE_SQL}) m ON m.device_id = r.device_id AND m.month = month(timedate)
LEFT JOIN ({DEVICE_HOUR_PROFILE_SQL}) h ON h.device_id = r.device_id AND h.hour = hour(timedate)
LEFT JOIN ({DEVICE_WEEKDAY_PROFILE_SQL}) w
    ON w.device_id = r.device_id AND w.dayofweek = isodow(timedate) - 1
"""


def imputed_device_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join device and device type statistics to readings, imputing nulls with fleet-wide medians."""
    readings = data_folder.hourly(spark, data_dir)
    statistics = TrainingStatistics.fit(readings)
    joined_df = join_lookup(
        join_lookup(readings, statistics.types, "device_type"), statistics.devices
    )
    return impute_median(joined_df, statistics.medians).select(
        "row_id", "device_id", *profiles.DEVICE_STATS, *profiles.TYPE_STATS
    )


IMPUTED_DEVICE_STATS_SQL = f"""
SELECT row_id, device_id,
    {format_select_list("coalesce(@, median(@) OVER ()) AS @", (*profiles.DEVICE_STATS, *profiles.TYPE_STATS))}
FROM hourly_readings
LEFT JOIN ({DEVICE_STATS_SQL}) USING (device_id)
LEFT JOIN ({DEVICE_TYPE_STATS_SQL}) USING (device_type)
"""


def type_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode device type as mean training usage, using the global mean for unseen types."""
    readings = data_folder.hourly(spark, data_dir)
    return profiles.target_encode(readings.select("row_id", "device_type"), readings)


TYPE_TARGET_ENCODING_SQL = f"""
WITH {READINGS_CTE}
SELECT row_id, device_type,
    coalesce(dt_mean_x2, (SELECT avg(x2) FROM train)) AS devicetype_mean_x2,
    dt_mean_x2 IS NULL AS used_global
FROM readings LEFT JOIN ({DEVICE_TYPE_STATS_SQL}) USING (device_type)
"""


def _feature_table_sql(
    feature_set: FeatureSet, weight: str, feature_queries: Sequence[str]
) -> str:
    return f"""
WITH {READINGS_CTE}, {REGISTRY_CTE},
joined AS (
    SELECT * REPLACE ({format_select_list("coalesce(@, 0) AS @", (*profiles.SLOPES, *schema.COORDINATES))})
    FROM (SELECT * EXCLUDE ({format_select_list("@", ZERO_FILL_COLUMNS)}) FROM readings)
    LEFT JOIN ({TEMPERATURE_RESPONSE_SQL}) USING (device_id)
    LEFT JOIN registry USING (device_id)
    {" ".join(f"JOIN ({query}) USING (row_id)" for query in feature_queries)}
)
SELECT row_id, device_id, timedate, period, x2, {weight} AS sample_weight,
    {format_select_list("@", feature_set.names)}
FROM joined
"""


_BASIC_FAMILIES = (
    CALENDAR_FEATURES_SQL,
    SENSOR_FEATURES_SQL,
    TEMPERATURE_FEATURES_SQL,
    SAMPLE_WEIGHTS_SQL,
    ROLLING_FEATURES_SQL,
    PROFILE_FEATURES_SQL,
    IMPUTED_DEVICE_STATS_SQL,
)


def basic_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 81 features and the sample weight used to train the squared-loss models."""
    return build_feature_table(data_folder.hourly(spark, data_dir), BASIC)


BASIC_FEATURE_TABLE_SQL = _feature_table_sql(BASIC, "basic_weight", _BASIC_FAMILIES)


def extended_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 118 features and the sample weight used to train the absolute-loss ensemble."""
    devices = data_folder.devices(spark, data_dir, required=False)
    return build_feature_table(data_folder.hourly(spark, data_dir), EXTENDED, devices)


EXTENDED_FEATURE_TABLE_SQL = _feature_table_sql(
    EXTENDED,
    "extended_weight",
    (*_BASIC_FAMILIES, LONG_ROLLING_FEATURES_SQL, LAG_TREND_FEATURES_SQL),
)
