"""Build a complete forecast from model scores, with one prediction per device and month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.functions import utc
from fleetcast.functions.numeric import (
    clip,
    lookup_factor,
    finite_or_null,
    coalesce_with_label,
    clip_non_negative,
)
from fleetcast.operators.joins import join_single_row
from fleetcast.operators.profiles import (
    compute_mean_usage_by_slot,
    pooled_mean,
    collect_slot_map,
)
from fleetcast.operators.quantiles import exact_quantiles
from fleetcast.operators.selection import (
    get_distinct_keys,
    filter_horizon,
    is_train,
    with_year_month,
)
from fleetcast.settings import Horizon
from fleetcast.workspace import materialize

# The two month groups of the season that are scaled separately, and their default factors.
MONTH_GROUPS = {"may_august": (5, 6, 7, 8), "september_october": (9, 10)}
SEASON_FACTORS = {"may_august": 1.1, "september_october": 0.9}

FALLBACK_SOURCES = ("device_month", "device_mean", "fleet_median")


def horizon_grid(devices: DataFrame, horizon: Horizon) -> DataFrame:
    """Explode a per-device table into one row per ``year`` and ``month`` of the horizon."""
    months = F.explode(F.lit(list(horizon.months)))
    return devices.select("*", F.lit(horizon.year).alias("year"), months.alias("month"))


def monthly_forecast(
    scored: DataFrame, horizon: Horizon, value_col: str = "prediction"
) -> DataFrame:
    """Return the mean and count of hourly or daily scores per device-month in the horizon."""
    return (
        filter_horizon(with_year_month(scored), horizon)
        .groupBy(*schema.DEVICE_MONTH_KEY)
        .agg(
            F.avg(value_col).alias("prediction"),
            F.count(value_col).alias("scored_rows"),
        )
        .filter("scored_rows > 0")
    )


def aggregate_draft(draft: DataFrame) -> DataFrame:
    """Average a draft's finite predictions per device-month, omitting those with none."""
    finite_df = draft.withColumn("prediction", finite_or_null("prediction")).filter(
        "prediction IS NOT NULL"
    )
    return finite_df.groupBy(*schema.DEVICE_MONTH_KEY).agg(
        F.avg("prediction").alias("prediction")
    )


def fallback_grid(readings: DataFrame, horizon: Horizon, seasonal: bool) -> DataFrame:
    """Return every device-month in the horizon with a ``fallback`` for missing predictions.

    The fallback is the device's mean training usage in the same calendar month (only if
    ``seasonal``), else its overall mean, else the median of all device means.
    """
    labels = readings.withColumn("x2", F.when(is_train(), F.col("x2")))
    return fallback_grid_from_monthly(
        compute_mean_usage_by_slot(labels, utc.month().alias("month"), "use"),
        horizon,
        seasonal,
    )


def fallback_grid_from_monthly(
    monthly_usage: DataFrame, horizon: Horizon, seasonal: bool
) -> DataFrame:
    """Build a :func:`fallback_grid` from the mean ``use`` and ``labelled_rows`` per device-month."""
    device_stats = materialize(
        monthly_usage.groupBy("device_id").agg(
            collect_slot_map("month", "use").alias("by_month"),
            pooled_mean("use", "labelled_rows").alias("device_mean"),
        )
    )
    fleet_median = exact_quantiles(device_stats, "device_mean", {"fleet_median": 0.5})
    grid = horizon_grid(join_single_row(device_stats, fleet_median), horizon)
    sources = FALLBACK_SOURCES if seasonal else FALLBACK_SOURCES[1:]
    value, source = coalesce_with_label({name: F.col(name) for name in sources})
    return grid.withColumn(
        "device_month", F.try_element_at("by_month", "month")
    ).select(
        *schema.DEVICE_MONTH_KEY,
        clip_non_negative(value).alias("fallback"),
        source.alias("fallback_source"),
    )


def fill_with_fallbacks(
    forecast: DataFrame, fallbacks: DataFrame, source: str
) -> DataFrame:
    """Fill missing monthly predictions from a :func:`fallback_grid`, recording each value's source."""
    has_prediction = F.col("prediction").isNotNull()
    filled = fallbacks.join(forecast, list(schema.DEVICE_MONTH_KEY), "left").select(
        *schema.DEVICE_MONTH_KEY,
        clip_non_negative(F.coalesce("prediction", "fallback")).alias("prediction"),
        F.when(has_prediction, source)
        .otherwise(F.col("fallback_source"))
        .alias("source"),
        *(name for name in forecast.columns if name not in schema.FORECAST_COLUMNS),
        "fallback",
    )
    return (
        filled.fillna({"scored_rows": 0})
        if "scored_rows" in forecast.columns
        else filled
    )


def missing_months(grid: DataFrame, draft: DataFrame) -> DataFrame:
    """Return device-months in ``grid`` with no finite prediction in ``draft``, and the ``reason``."""
    finite_counts = draft.groupBy(*schema.DEVICE_MONTH_KEY).agg(
        F.count(finite_or_null("prediction")).alias("usable")
    )
    draft_devices = get_distinct_keys(draft).withColumn("listed", F.lit(True))
    reason = (
        F.when(F.col("listed").isNull(), "no_device")
        .when(F.col("usable").isNull(), "no_row")
        .otherwise("no_value")
    )
    return (
        grid.join(finite_counts, list(schema.DEVICE_MONTH_KEY), "left")
        .filter("coalesce(usable, 0) = 0")
        .join(draft_devices, "device_id", "left")
        .select(*schema.DEVICE_MONTH_KEY, reason.alias("reason"))
    )


def season_factors(
    group_factors: Mapping[str, float] = SEASON_FACTORS,
) -> dict[int, float]:
    """Expand the scaling factors of the month groups into a month-to-factor mapping."""
    return {
        month: group_factors[group]
        for group, months in MONTH_GROUPS.items()
        for month in months
    }


def scale_by_month(forecast: DataFrame, factors: Mapping[int, float]) -> DataFrame:
    """Multiply predictions by their month's factor, if it has one, and clip all to [0, 1]."""
    scaled = F.col("prediction") * lookup_factor(F.col("month"), factors)
    return forecast.withColumn("prediction", clip(scaled, 0.0, 1.0))
