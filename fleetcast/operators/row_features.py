"""Row-level features computed from a single reading. None requires a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.functions import utc
from fleetcast.functions.numeric import cyclic_encode, lookup_factor, clip_non_negative
from fleetcast.operators.selection import fill_constant

DEVICE_TYPES = (7, 11, 19)
# Scaled indoor temperature at which neither heating nor cooling is needed.
COMFORT_LEVEL = 0.7
# Outdoor temperature, in degrees Celsius, above which the weather counts as warm.
WARM_TEMPERATURE_THRESHOLD = 10.0

# Maps each sine/cosine column suffix to its calendar column and cycle length.
CYCLES = {
    "hour": ("hour", 24),
    "month": ("month", 12),
    "dow": ("dayofweek", 7),
    "doy": ("day_of_year", 365),
}

# SQL expressions for features derived from two or more sensors.
SENSOR_DELTAS = {
    "delta_t_out": "t1 - t2",
    "delta_load_hex": "t5 - t6",
    "delta_source_hex": "t3 - t4",
    "delta_load_3_4": "t12 - t13",
    "delta_weather_internal": "temperature - t2",
    "t_app_diff": "apparent_temperature - temperature",
}
EXCHANGER_INTERACTION_SQL = "(t3 - t5) * (t4 - t6)"

SENSOR_FEATURES = (*SENSOR_DELTAS, "heating_demand", "cooling_demand", "hex_cross")
TEMPERATURE_FEATURES = (
    "temperature_sq",
    "temp_warm",
    "temp_cold",
    "temp_x_night",
    *(f"is_dtype_{device_type}" for device_type in DEVICE_TYPES),
    *(f"temp_x_dtype_{device_type}" for device_type in DEVICE_TYPES),
)

# Measurements that many devices lack; missing values are filled with 0.
ZERO_FILL_COLUMNS = (
    "t7",
    "t8",
    "t9",
    "t10",
    "t11",
    "t12",
    "t13",
    "x3",
    *schema.OPTIONAL_WEATHER,
)


@dataclass(frozen=True)
class SeasonWeights:
    """Sample weights by calendar month, with an extra multiplier for the most recent year."""

    by_month: Mapping[int, float]
    recent_year: int = 2025
    recent_factor: float = 1.0

    def column(self) -> Column:
        """Return the sample weight expression. Requires ``year`` and ``month`` columns."""
        recency_factor = lookup_factor(
            F.col("year"), {self.recent_year: self.recent_factor}
        )
        return lookup_factor(F.col("month"), self.by_month) * recency_factor


# Months adjacent to the forecast season get the highest weights, and midwinter the lowest.
BASIC_WEIGHTS = SeasonWeights({1: 0.7, 2: 0.7, 4: 2.0, 10: 2.0, 12: 0.7})
EXTENDED_WEIGHTS = SeasonWeights(
    {1: 0.6, 2: 0.6, 3: 1.5, 4: 3.0, 10: 2.0, 11: 1.5, 12: 0.6}, recent_factor=1.5
)


def add_calendar_parts(readings: DataFrame) -> DataFrame:
    """Add the UTC date ``ds``, its date parts and the hour."""
    date = utc.date()
    return readings.withColumns(
        {
            "ds": date,
            "year": F.year(date),
            "month": F.month(date),
            "day": F.dayofmonth(date),
            "hour": utc.hour(),
            "dayofweek": F.weekday(date),
            "day_of_year": F.dayofyear(date),
        }
    )


def add_cyclic_features(
    df: DataFrame, cycles: Mapping[str, tuple[str, int]] = CYCLES
) -> DataFrame:
    """Add ``sin_*`` and ``cos_*`` encodings of the calendar columns."""
    columns = {}
    for suffix, (input_col, cycle_length) in cycles.items():
        columns[f"sin_{suffix}"], columns[f"cos_{suffix}"] = cyclic_encode(
            F.col(input_col), cycle_length
        )
    return df.withColumns(columns)


def add_time_flags(df: DataFrame) -> DataFrame:
    """Add ``is_night`` (22:00 to 06:59) and ``is_weekend`` as 0/1 indicators."""
    return df.selectExpr(
        "*",
        "int(hour <= 6 OR hour >= 22) AS is_night",
        "int(dayofweek >= 5) AS is_weekend",
    )


def add_sensor_deltas(
    df: DataFrame, sql_exprs: Mapping[str, str] = SENSOR_DELTAS
) -> DataFrame:
    return df.withColumns(
        {name: F.expr(sql_expr) for name, sql_expr in sql_exprs.items()}
    )


def add_comfort_demand(
    df: DataFrame, indoor_temp_col: str = "t2", comfort_level: float = COMFORT_LEVEL
) -> DataFrame:
    """Add heating and cooling demand: how far indoor temperature is below or above comfort level."""
    return df.withColumns(
        {
            "heating_demand": clip_non_negative(comfort_level - F.col(indoor_temp_col)),
            "cooling_demand": clip_non_negative(F.col(indoor_temp_col) - comfort_level),
        }
    )


def add_exchanger_interaction(df: DataFrame) -> DataFrame:
    """Add the product of the two temperature lifts between the source and load heat exchangers."""
    return df.withColumn("hex_cross", F.expr(EXCHANGER_INTERACTION_SQL))


def add_temperature_regimes(
    df: DataFrame, warm_threshold: float = WARM_TEMPERATURE_THRESHOLD
) -> DataFrame:
    """Add the squared temperature and hinge features above and below ``warm_threshold``."""
    temperature = F.col("temperature")
    return df.withColumns(
        {
            "temperature_sq": temperature * temperature,
            "temp_warm": clip_non_negative(temperature - warm_threshold),
            "temp_cold": clip_non_negative(warm_threshold - temperature),
        }
    )


def one_hot_encode(
    df: DataFrame, column: str, categories: Sequence[int], prefix: str
) -> DataFrame:
    """Add a 0/1 indicator per category. Null and unlisted values are encoded as all zeros."""
    value = F.col(column)
    return df.withColumns(
        {f"{prefix}{c}": value.eqNullSafe(c).cast("int") for c in categories}
    )


def add_interactions(df: DataFrame, column: str, flags: Mapping[str, str]) -> DataFrame:
    """Add the product of ``column`` and each flag. ``flags`` maps output names to flag columns."""
    return df.withColumns(
        {name: F.expr(f"{column} * {flag}") for name, flag in flags.items()}
    )


def add_calendar_features(readings: DataFrame) -> DataFrame:
    """Add calendar parts, their cyclic encodings and the night and weekend flags."""
    return add_time_flags(add_cyclic_features(add_calendar_parts(readings)))


def add_sensor_features(readings: DataFrame) -> DataFrame:
    """Add derived sensor features. Inputs are zero-filled last, so nulls propagate to features."""
    return fill_constant(
        add_exchanger_interaction(add_comfort_demand(add_sensor_deltas(readings))),
        ZERO_FILL_COLUMNS,
    )


def add_temperature_features(
    df: DataFrame, types: Sequence[int] = DEVICE_TYPES
) -> DataFrame:
    """Add temperature regimes and night and device type interactions. Needs calendar features."""
    flags = {
        "temp_x_night": "is_night",
        **{f"temp_x_dtype_{t}": f"is_dtype_{t}" for t in types},
    }
    encoded = one_hot_encode(
        add_temperature_regimes(df), "device_type", types, "is_dtype_"
    )
    return add_interactions(encoded, "temperature", flags)
