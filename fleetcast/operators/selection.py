"""Row filters, column selection and missing value handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.functions import utc
from fleetcast.functions.numeric import finite_or_null
from fleetcast.settings import Horizon


def is_train() -> Column:
    """Return a predicate for training rows. Period matching is case- and whitespace-sensitive."""
    return F.col("period") == schema.TRAIN


def is_valid() -> Column:
    return F.col("period") == schema.VALID


def is_future() -> Column:
    return F.col("period").isin(*schema.FUTURE_PERIODS)


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_train())


def valid_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_valid())


def filter_future_rows(df: DataFrame) -> DataFrame:
    """Return the rows to predict: those in the validation and test periods."""
    return df.filter(is_future())


def filter_observed_rows(df: DataFrame) -> DataFrame:
    """Return labelled training and validation rows, i.e. all energy usage observed so far."""
    return labelled_rows(df.filter(is_train() | is_valid()))


def labelled_rows(df: DataFrame, target_col: str = "x2") -> DataFrame:
    return df.filter(F.col(target_col).isNotNull())


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``device_id`` or ``timedate``."""
    return df.filter("device_id IS NOT NULL AND timedate IS NOT NULL")


def drop_null_device_types(df: DataFrame) -> DataFrame:
    return df.filter("device_type IS NOT NULL")


def filter_by_device_type(df: DataFrame, device_type: int) -> DataFrame:
    return df.filter(F.col("device_type") == device_type)


def filter_finite_pairs(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    return df.filter(
        finite_or_null(x_col).isNotNull() & finite_or_null(y_col).isNotNull()
    )


def get_existing_columns(df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """Return the candidates present in ``df``, preserving order. Optional columns may be absent."""
    columns = set(df.columns)
    return [name for name in candidates if name in columns]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all double columns so aggregates skip them."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def clean_readings(df: DataFrame) -> DataFrame:
    """Drop rows with null keys and nullify non-finite values, as the operators expect."""
    return nullify_non_finite(drop_null_keys(df))


def fill_constant(
    df: DataFrame, columns: Iterable[str], value: float = 0.0
) -> DataFrame:
    """Fill nulls in ``columns`` with ``value``, skipping columns that do not exist."""
    fill_values = dict.fromkeys(get_existing_columns(df, columns), value)
    return df.fillna(fill_values) if fill_values else df


def with_year_month(df: DataFrame) -> DataFrame:
    """Add the UTC ``year`` and ``month`` to hourly rows (``timedate``) or daily rows (``ds``)."""
    date = utc.date() if "timedate" in df.columns else F.col("ds")
    return df.withColumns({"year": F.year(date), "month": F.month(date)})


def filter_horizon(df: DataFrame, horizon: Horizon) -> DataFrame:
    """Return rows whose ``year`` and ``month`` fall within the forecast horizon."""
    return df.filter(
        (F.col("year") == horizon.year) & F.col("month").isin(*horizon.months)
    )


def filter_horizon_readings(readings: DataFrame, horizon: Horizon) -> DataFrame:
    """Return readings within the forecast horizon, with ``year`` and ``month`` added.

    The timestamp range filter is pushed down to the scan.
    """
    timestamp = F.col("timedate")
    in_range = readings.filter((timestamp >= horizon.start) & (timestamp < horizon.end))
    return filter_horizon(with_year_month(in_range), horizon)


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], limit: int = 1
) -> DataFrame:
    """Return the last ``limit`` rows per key according to ``order_by``.

    Spark also applies the window group limit before the shuffle, so a skewed key shuffles few rows.
    """
    window = Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_by))
    ranked = df.withColumn("_from_end", F.row_number().over(window))
    return ranked.filter(f"_from_end <= {limit}").drop("_from_end")


def get_distinct_keys(df: DataFrame, key: str = "device_id") -> DataFrame:
    return df.select(key).dropna().distinct()


def select_forecast_columns(
    df: DataFrame, prediction_col: str = "prediction"
) -> DataFrame:
    """Select the four forecast columns, casting year and month to integers."""
    return df.selectExpr(
        "device_id",
        "int(year) AS year",
        "int(month) AS month",
        f"`{prediction_col}` AS prediction",
    )


def sort_forecast(forecast: DataFrame) -> DataFrame:
    return forecast.orderBy(*schema.FORECAST_COLUMNS)
