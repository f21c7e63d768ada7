"""Streaming aggregations. Each micro-batch emits only the groups it updated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.functions import utc
from fleetcast.functions.aggregates import means
from fleetcast.operators import profiles, rollups, selection
from fleetcast.operators.horizon import aggregate_draft
from fleetcast.operators.selection import clean_readings
from fleetcast.settings import HORIZON, Horizon
from fleetcast.streaming.day_log import DayLog
from fleetcast.streaming.job import StreamJob
from fleetcast.workspace import cached, materialize


class HourlyRollup(StreamJob):
    """Compute hourly means of deduplicated five-minute readings.

    The query is stateless. Rows are logged by day and each batch recomputes the affected hours,
    so late rows and duplicates are handled no matter how late they arrive.
    """

    columns = schema.RAW_COLUMNS
    key = ("device_id", "timedate")

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._log = DayLog(spark, f"{path}/readings")

    def changes(self, stream: DataFrame) -> DataFrame:
        return clean_readings(stream)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        group_keys = ["device_id", "hour"]
        with cached(batch.distinct()) as incoming_df:
            self._log.append(incoming_df)
            days = {
                day for (day,) in incoming_df.select(utc.date()).distinct().collect()
            }
            affected_hours = incoming_df.select(
                "device_id", utc.hour_start().alias("hour")
            ).distinct()
            # Aggregate before joining to avoid skew on the join key.
            self.table.merge(
                self._log.read(incoming_df.schema, lambda day: day in days)
                .distinct()
                .withColumn("hour", utc.hour_start())
                .groupBy(group_keys)
                .agg(F.count("*").alias("readings"), *means(schema.AVERAGED_SENSORS))
                .join(affected_hours, group_keys, "left_semi")
                .withColumnRenamed("hour", "timedate")
            )


class DailyPanel(StreamJob):
    """Maintain the daily panel for the per-device models. Late readings update their day's row."""

    columns = schema.SERIES_INPUT
    key = ("device_id", "ds", "period")

    def changes(self, stream: DataFrame) -> DataFrame:
        return rollups.daily_rollup(clean_readings(stream))


class DeviceStats(StreamJob):
    """Compute per-device training statistics and temperature slope from running moments."""

    columns = (*schema.USAGE_COLUMNS, "temperature")
    key = ("device_id",)

    def changes(self, stream: DataFrame) -> DataFrame:
        response_aggs = profiles.response_aggregates()
        slope_aggs = (
            response_aggs[name].alias(name) for name in ("pairs", "dev_temp_slope")
        )
        train_df = selection.train_rows(clean_readings(stream))
        return train_df.groupBy("device_id").agg(
            *profiles.usage_aggregates(), *slope_aggs
        )


class ForecastTracking(StreamJob):
    """Compare each device's month-to-date usage with a fixed forecast for each horizon month."""

    columns = ("device_id", "timedate", "x2")
    key = schema.DEVICE_MONTH_KEY

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        forecast: DataFrame,
        horizon: Horizon = HORIZON,
    ) -> None:
        super().__init__(spark, path)
        self._horizon = horizon
        self._cells = materialize(
            aggregate_draft(selection.filter_horizon(forecast, horizon))
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        labelled_df = selection.labelled_rows(clean_readings(stream))
        return (
            selection.filter_horizon_readings(labelled_df, self._horizon)
            .groupBy(*schema.DEVICE_MONTH_KEY)
            .agg(
                F.count("*").alias("labelled_rows"),
                F.max("timedate").alias("last_time"),
                F.avg("x2").alias("actual"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        joined_df = batch.join(self._cells, list(schema.DEVICE_MONTH_KEY), "left")
        self.table.merge(
            joined_df.withColumn("error", F.col("actual") - F.col("prediction"))
        )
