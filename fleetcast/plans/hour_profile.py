"""Baseline forecast from each device's hour-of-day usage profile, with no fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.concurrency import run_concurrently
from fleetcast.functions import utc
from fleetcast.functions.numeric import clip_non_negative
from fleetcast.operators import evaluation, profiles, selection, summaries
from fleetcast.operators.horizon import fill_with_fallbacks, fallback_grid
from fleetcast.plans.outcome import JobPaths, ForecastResult, build_forecast_reports
from fleetcast.settings import HORIZON, Horizon
from fleetcast.sources.tables import read_telemetry
from fleetcast.workspace import materialize


def run(spark: SparkSession, paths: JobPaths, horizon: Horizon = HORIZON) -> DataFrame:
    """Read hourly readings, then compute and publish the forecast and its reports."""
    paths.check(spark)
    return forecast(
        read_telemetry(spark, paths.source, schema.USAGE_COLUMNS), horizon
    ).publish(paths)


def forecast(readings: DataFrame, horizon: Horizon = HORIZON) -> ForecastResult:
    """Score each future reading with its device's mean training usage for that hour of day."""
    monthly_scores, fallbacks = run_concurrently(
        readings.sparkSession,
        [
            lambda: materialize(_compute_monthly_scores(readings, horizon)),
            lambda: fallback_grid(readings, horizon, seasonal=False),
        ],
    )
    result = materialize(
        fill_with_fallbacks(monthly_scores, fallbacks, "profile").drop("fallback")
    )
    reports = build_forecast_reports(
        result, selection.get_distinct_keys(readings), horizon
    )
    return ForecastResult(
        result, {**reports, "sources": lambda: summaries.cells_by(result, "source")}
    )


def backtest(readings: DataFrame) -> DataFrame:
    """Compute monthly forecast error, predicting each month from earlier months only.

    Readings are pre-aggregated to one row per device, month and hour, so the expanding window
    only needs running totals over those few rows.
    """
    hourly_totals = (
        selection.with_year_month(selection.filter_observed_rows(readings))
        .groupBy(*schema.DEVICE_MONTH_KEY, utc.hour().alias("hour"))
        .agg(F.sum("x2").alias("total"), F.count("*").alias("rows"))
    )
    month_index = F.col("year") * 12 + F.col("month")
    historical_means = []
    for partition_keys in (["device_id", "hour"], ["device_id"]):
        history_window = Window.partitionBy(partition_keys).orderBy(month_index)
        history_window = history_window.rangeBetween(Window.unboundedPreceding, -1)
        historical_means.append(
            F.sum("total").over(history_window) / F.sum("rows").over(history_window)
        )
    return (
        hourly_totals.repartition("device_id")
        .withColumn("score", clip_non_negative(F.coalesce(*historical_means)))
        .filter("score IS NOT NULL")
        .groupBy(*schema.DEVICE_MONTH_KEY)
        .agg(
            (F.sum("total") / F.sum("rows")).alias("actual"),
            profiles.pooled_mean("score", "rows").alias("prediction"),
        )
        .groupBy("year", "month")
        .agg(*evaluation.error_aggregates())
        .drop("predicted_mean")
    )


def _compute_monthly_scores(readings: DataFrame, horizon: Horizon) -> DataFrame:
    """Compute the mean score per device and month.

    Scores depend only on device and hour, so future readings are reduced to counts before the join.
    """
    device_profiles = (
        profiles.hour_profile(selection.train_rows(readings))
        .groupBy("device_id")
        .agg(
            profiles.collect_slot_map("hour", "dev_hour_x2").alias("by_hour"),
            profiles.pooled_mean("dev_hour_x2", "labelled_rows").alias("overall"),
        )
        .filter("overall IS NOT NULL")
    )
    score = clip_non_negative(
        F.coalesce(F.try_element_at("by_hour", "hour"), "overall")
    )
    return (
        selection.filter_horizon_readings(
            selection.filter_future_rows(readings), horizon
        )
        .groupBy(*schema.DEVICE_MONTH_KEY, utc.hour().alias("hour"))
        .agg(F.count("*").alias("rows"))
        .join(device_profiles, "device_id")
        .withColumn("score", score)
        .groupBy(*schema.DEVICE_MONTH_KEY)
        .agg(
            profiles.pooled_mean("score", "rows").alias("prediction"),
            F.sum("rows").alias("scored_rows"),
        )
    )
