"""Hourly feature tables for training the per-type models."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetcast import schema
from fleetcast.concurrency import run_concurrently
from fleetcast.operators import profiles, row_features, windows
from fleetcast.operators.census import ReadingStats
from fleetcast.operators.imputation import impute_median, weighted_medians
from fleetcast.operators.joins import join_lookup
from fleetcast.operators.selection import (
    fill_constant,
    get_existing_columns,
    train_rows,
)
from fleetcast.sources.storage import StoragePath
from fleetcast.workspace import materialize

ROW_COLUMNS = ("row_id", "device_id", "timedate", "period", "x2", "sample_weight")


@dataclass(frozen=True)
class FeatureSet:
    """The features and training sample weights for one kind of model."""

    names: tuple[str, ...]
    windows: tuple[windows.WindowFeature, ...]
    weights: row_features.SeasonWeights
    profile_cycles: tuple[str, ...]


BASIC = FeatureSet(
    names=(
        *schema.MODEL_INPUTS,
        "device_type",
        *("hour", "month", "dayofweek", "is_night", "is_weekend"),
        *(
            f"{trig_func}_{cycle}"
            for cycle in ("hour", "month", "dow")
            for trig_func in ("sin", "cos")
        ),
        *row_features.SENSOR_FEATURES,
        *row_features.TEMPERATURE_FEATURES,
        *(feature.name for feature in windows.SHORT_WINDOWS),
        *(
            f"dev_{statistic}_x2"
            for statistic in ("mean", "std", "median", "min", "max", "hour")
        ),
        *profiles.TYPE_STATS,
        *profiles.SLOPES,
    ),
    windows=windows.SHORT_WINDOWS,
    weights=row_features.BASIC_WEIGHTS,
    profile_cycles=("hour",),
)

_EXTENDED_WINDOWS = (*windows.LONG_WINDOWS, *windows.LAGS_AND_TRENDS)

EXTENDED = FeatureSet(
    names=(
        *BASIC.names,
        *("day_of_year", "sin_doy", "cos_doy"),
        *(feature.name for feature in _EXTENDED_WINDOWS),
        *(
            n
            for n in (*profiles.DEVICE_STATS, *profiles.PROFILE_FEATURES)
            if n not in BASIC.names
        ),
        *schema.COORDINATES,
    ),
    windows=(*BASIC.windows, *_EXTENDED_WINDOWS),
    weights=row_features.EXTENDED_WEIGHTS,
    profile_cycles=tuple(profiles.CYCLES),
)


@dataclass(frozen=True)
class TrainingStatistics:
    """All label-derived feature inputs: per-device and per-type statistics, and fleet medians."""

    devices: DataFrame
    types: DataFrame
    medians: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        feature_set: FeatureSet | None = None,
        census: ReadingStats | None = None,
    ) -> TrainingStatistics:
        """Compute training statistics, including slopes and profiles if given a ``feature_set``."""
        train, census = train_rows(readings), census or ReadingStats.take(readings)

        def add_reading_counts(join_key: str, stats: DataFrame) -> DataFrame:
            return materialize(
                stats.join(census.readings_per(join_key), join_key).drop("train_rows")
            )

        def build_device_stats() -> DataFrame:
            if feature_set is None:
                return add_reading_counts(
                    "device_id",
                    profiles.compute_device_stats(train, {}, census.train_rows),
                )
            stats = profiles.compute_device_stats(
                train, profiles.response_aggregates(), census.train_rows
            )
            profile_maps = profiles.build_profile_maps(
                train, feature_set.profile_cycles
            )
            return add_reading_counts(
                "device_id", stats.join(profile_maps, "device_id")
            )

        stats_tables = run_concurrently(
            readings.sparkSession,
            [
                build_device_stats,
                lambda: add_reading_counts("device_type", census.type_stats()),
            ],
        )
        columns_to_impute = (*profiles.DEVICE_STATS, *profiles.TYPE_STATS)
        medians = weighted_medians(stats_tables, columns_to_impute, "readings")
        return cls(*(table.drop("readings") for table in stats_tables), medians)

    def save(self, path: str) -> None:
        """Write the statistics to a new directory."""
        self.devices.write.parquet(f"{path}/devices")
        self.types.write.parquet(f"{path}/types")
        medians_path = StoragePath(self.devices.sparkSession, path) / "medians.json"
        medians_path.write_text(json.dumps(self.medians))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrainingStatistics:
        return cls(
            spark.read.parquet(f"{path}/devices"),
            spark.read.parquet(f"{path}/types"),
            json.loads((StoragePath(spark, path) / "medians.json").read_text()),
        )


def build_feature_table(
    readings: DataFrame,
    feature_set: FeatureSet,
    devices: DataFrame | None = None,
    statistics: TrainingStatistics | None = None,
    census: ReadingStats | None = None,
) -> DataFrame:
    """Return one row per reading with ``ROW_COLUMNS`` and the features its input columns support.

    Statistics are fitted on ``readings`` unless precomputed ones are passed. The readings are
    shuffled once: the windows and the per-device join share that partitioning, and row-level
    features are added afterwards to keep the shuffled rows narrow.
    """
    if statistics is None and census is None:
        census = ReadingStats.take(readings)
    chunk_plan, statistics = run_concurrently(
        readings.sparkSession,
        [
            lambda: windows.plan_history_chunks(
                readings, feature_set.windows, census and census.rows
            ),
            lambda: statistics or TrainingStatistics.fit(readings, feature_set, census),
        ],
    )
    device_features = statistics.devices
    if devices is not None:
        device_features = device_features.join(devices, "device_id", "full")

    df = chunk_plan.join(
        windows.add_chunked_window_features(readings, feature_set.windows, chunk_plan),
        device_features,
    )
    df = join_lookup(df, statistics.types, "device_type")
    # Profiles fall back to the device's own mean, so unpack them before imputing that mean.
    df = impute_median(profiles.unpack_profile_maps(df), statistics.medians)
    df = fill_constant(df, (*profiles.SLOPES, *schema.COORDINATES))
    df = (
        df.transform(row_features.add_calendar_features)
        .transform(row_features.add_sensor_features)
        .transform(row_features.add_temperature_features)
        .withColumn("sample_weight", feature_set.weights.column())
    )
    return df.select(*ROW_COLUMNS, *get_existing_columns(df, feature_set.names))
