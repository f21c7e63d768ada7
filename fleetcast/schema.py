"""Names and types of the columns that the library reads."""

TRAIN = "train"
VALID = "valid"
TEST = "test"
PERIODS = (TRAIN, VALID, TEST)
FUTURE_PERIODS = (VALID, TEST)

# t1 is the outdoor and t2 the indoor sensor; t3/t4, t5/t6 and t12/t13 are heat-exchanger pairs.
TEMPERATURE_SENSORS = tuple(f"t{number}" for number in range(1, 14))
# x1 is the compressor signal, x2 is energy usage (the forecast target) and x3 is a heating setting.
AVERAGED_SENSORS = (*TEMPERATURE_SENSORS, "x1", "x2")
SENSORS = (*AVERAGED_SENSORS, "x3")
OPTIONAL_WEATHER = (
    "cloud_cover",
    "wind_speed_10m",
    "relative_humidity_2m",
    "dew_point_2m",
    "surface_pressure",
    "sunshine_duration",
    "rain_sum",
    "rain",
    "showers",
    "weather_code",
    "uv_index_max",
    "precipitation_probability",
)
WEATHER = ("temperature", "apparent_temperature", *OPTIONAL_WEATHER)
MEASUREMENTS = (*SENSORS, *WEATHER)
MODEL_INPUTS = tuple(name for name in MEASUREMENTS if name != "x2")

# Hourly reading schema. No formula uses the optional columns, so jobs can run without them.
READING_COLUMNS = ("device_id", "timedate", "period", "device_type", *MEASUREMENTS)
READING_OPTIONAL_COLUMNS = ("t7", "t8", "t9", "t10", "t11", "x3", *OPTIONAL_WEATHER)
READING_REQUIRED_COLUMNS = tuple(
    name for name in READING_COLUMNS if name not in READING_OPTIONAL_COLUMNS
)
HOURLY = ("row_id", *READING_COLUMNS)

# Raw five-minute reading schema.
RAW_COLUMNS = ("device_id", "timedate", "device_type", *SENSORS)
RAW_OPTIONAL_COLUMNS = ("device_type", *TEMPERATURE_SENSORS, "x1", "x3")

# Subsets of the hourly columns read by the lightweight jobs.
USAGE_COLUMNS = ("device_id", "timedate", "period", "x2")
SERIES_REGRESSORS = ("t1", "x1", "temperature")
SERIES_INPUT = (*USAGE_COLUMNS, *SERIES_REGRESSORS)
SERIES_PLUS_REGRESSORS = (*SERIES_REGRESSORS, "temp_delta_12h", "devicetype_mean_x2")
SERIES_PLUS_INPUT = ("row_id", *SERIES_INPUT, "device_type")

COORDINATES = ("latitude", "longitude")
DEVICES = ("device_id", *COORDINATES)
WEATHER_SITE_COLUMNS = ("site_id", *COORDINATES)
HOURLY_WEATHER_COLUMNS = ("site_id", "timedate", *WEATHER)
DELIVERY_COLUMNS = ("file_id", "file_name", "content")
# Source file and line of a delivered reading; sorting by this key gives arrival order.
LINE_KEY = ("file_id", "line_no")

# A forecast has one prediction per device-month.
DEVICE_MONTH_KEY = ("device_id", "year", "month")
FORECAST_COLUMNS = (*DEVICE_MONTH_KEY, "prediction")

# Sort order for a device's history; row_id breaks timestamp ties.
HISTORY_ORDER = ("timedate", "row_id")

COLUMN_TYPES = {
    "row_id": "bigint",
    "device_id": "bigint",
    "timedate": "timestamp",
    "period": "string",
    "device_type": "int",
    "site_id": "bigint",
    "year": "int",
    "month": "int",
    "file_id": "bigint",
    "line_no": "bigint",
    "file_name": "string",
    "content": "string",
    **dict.fromkeys((*MEASUREMENTS, *COORDINATES, "prediction"), "double"),
}

_CSV_NAMES = {"device_id": "deviceId", "device_type": "deviceType"}


def csv_name(column: str) -> str:
    """Return the CSV header name for a column."""
    return _CSV_NAMES.get(column, column)
