"""Forecasts from hourly boosted tree models per device type, with per-device bias correction."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.concurrency import run_concurrently
from fleetcast.models import segments
from fleetcast.models.segments import Models, Variant
from fleetcast.models.store import ModelStore, fingerprint
from fleetcast.models.training_set import TrainingSet, find_segments
from fleetcast.operators import bias, evaluation, selection, summaries
from fleetcast.operators.census import ReadingStats
from fleetcast.operators.horizon import (
    fill_with_fallbacks,
    fallback_grid_from_monthly,
    monthly_forecast,
)
from fleetcast.plans.features import (
    BASIC,
    EXTENDED,
    FeatureSet,
    TrainingStatistics,
    build_feature_table,
)
from fleetcast.plans.outcome import JobPaths, ForecastResult, build_forecast_reports
from fleetcast.schema import FUTURE_PERIODS
from fleetcast.settings import (
    ENSEMBLE_SEEDS,
    ENSEMBLE_TREE_SETTINGS,
    HORIZON,
    TYPE_TREE_SETTINGS,
    Horizon,
    TreeSettings,
)
from fleetcast.sources.tables import read_devices, read_telemetry
from fleetcast.workspace import materialize, temporary_folder


@dataclass(frozen=True)
class ForecastConfig:
    """Configuration for a per-type forecast.

    If ``seasonal`` is set, a device's biases and fallbacks are per calendar month where available.
    """

    features: FeatureSet
    trees: TreeSettings
    seeds: tuple[int, ...]
    seasonal: bool

    @property
    def scoring_variants(self) -> list[Variant]:
        """The model variants used to score future readings."""
        return segments.seed_variants(self.trees, self.seeds)

    @property
    def variants(self) -> list[Variant]:
        """The scoring variants plus the fold variants whose out-of-fold residuals estimate bias."""
        return [*self.scoring_variants, *segments.fold_variants(self.trees)]

    def with_trees(self, trees: TreeSettings) -> ForecastConfig:
        return replace(self, trees=trees)


TYPE_MODEL_CONFIG = ForecastConfig(
    BASIC, TYPE_TREE_SETTINGS, seeds=(TYPE_TREE_SETTINGS.seed,), seasonal=False
)
ENSEMBLE_CONFIG = ForecastConfig(
    EXTENDED, ENSEMBLE_TREE_SETTINGS, seeds=ENSEMBLE_SEEDS, seasonal=True
)


def run(
    spark: SparkSession,
    paths: JobPaths,
    horizon: Horizon = HORIZON,
    config: ForecastConfig = TYPE_MODEL_CONFIG,
    store: str | None = None,
) -> DataFrame:
    """Read hourly readings and the optional device registry; publish the forecast and reports."""
    paths.check(spark)
    readings = read_telemetry(spark, paths.source)
    devices = read_devices(spark, paths.devices, required=False)
    return forecast(readings, config, devices, horizon, store).publish(paths)


def forecast(
    readings: DataFrame,
    config: ForecastConfig,
    devices: DataFrame | None = None,
    horizon: Horizon = HORIZON,
    store: str | None = None,
) -> ForecastResult:
    """Fit models, score future readings, apply bias correction and fill gaps.

    If ``store`` is set, an interrupted run resumes from its saved models.
    """
    census = ReadingStats.take(readings)
    if store:
        dataset, models = train_missing_models(
            store, readings, config, devices, census=census
        )
        return _build_forecast_result(census, config, horizon, dataset, models.load())
    with training_set(readings, config.features, devices, census) as dataset:
        models = segments.fit_segment_models(dataset, config.variants)
        return _build_forecast_result(census, config, horizon, dataset, models)


def write_training_set(
    readings: DataFrame,
    feature_set: FeatureSet,
    devices: DataFrame | None,
    path: str,
    statistics: TrainingStatistics | None = None,
    census: ReadingStats | None = None,
    scored: Sequence[str] = FUTURE_PERIODS,
) -> TrainingSet:
    """Compute features from ``readings`` and write them for the training and ``scored`` periods.

    Readings from other periods still contribute to window features and fleet medians.
    """
    census = census or ReadingStats.take(readings)
    feature_table, training_segments = run_concurrently(
        readings.sparkSession,
        [
            lambda: build_feature_table(
                readings, feature_set, devices, statistics, census
            ),
            lambda: find_segments(census),
        ],
    )
    feature_columns = selection.get_existing_columns(feature_table, feature_set.names)
    return TrainingSet.write(
        feature_table, feature_columns, training_segments, path, scored
    )


@contextmanager
def training_set(
    readings: DataFrame,
    feature_set: FeatureSet,
    devices: DataFrame | None = None,
    census: ReadingStats | None = None,
    scored: Sequence[str] = FUTURE_PERIODS,
) -> Iterator[TrainingSet]:
    """Yield a temporary training set. Materialize any results that must outlive the context."""
    with temporary_folder(readings.sparkSession, "training") as temp_dir:
        yield write_training_set(
            readings, feature_set, devices, temp_dir, None, census, scored
        )


def train_missing_models(
    store: str,
    readings: DataFrame,
    config: ForecastConfig,
    devices: DataFrame | None = None,
    budget: int | None = None,
    census: ReadingStats | None = None,
) -> tuple[TrainingSet, ModelStore]:
    """Fit up to ``budget`` of the configured models that are missing from ``store``.

    The model directory is keyed by a fingerprint of the inputs and config, so stale models are
    never reused when either changes.
    """
    inputs = [df for df in (readings, devices) if df is not None]
    model_store = ModelStore(
        readings.sparkSession, f"{store}/{fingerprint(inputs, config)}"
    )
    build_dataset = partial(
        write_training_set, readings, config.features, devices, census=census
    )
    dataset = model_store.training_set(build_dataset)
    model_store.fit_missing(dataset, config.variants, budget)
    return dataset, model_store


def score_future(
    readings: DataFrame, config: ForecastConfig, devices: DataFrame | None = None
) -> DataFrame:
    """Score all future readings whose device type has models, without bias correction."""
    with training_set(readings, config.features, devices) as dataset:
        models = segments.fit_segment_models(dataset, config.scoring_variants)
        future_rows = selection.filter_future_rows(dataset.rows).drop(
            "x2", "sample_weight", "fold"
        )
        return materialize(segments.score_segments(future_rows, models, config.seeds))


def score_out_of_fold(
    readings: DataFrame, config: ForecastConfig, devices: DataFrame | None = None
) -> DataFrame:
    """Return each labelled training reading with its out-of-fold prediction."""
    with training_set(readings, config.features, devices, scored=()) as dataset:
        models = segments.fit_segment_models(
            dataset, segments.fold_variants(config.trees)
        )
        return materialize(segments.out_of_fold(dataset, models))


def compute_feature_importance(
    readings: DataFrame, config: ForecastConfig, devices: DataFrame | None = None
) -> DataFrame:
    """Return the split count of every feature in each device type's first scoring model."""
    with training_set(readings, config.features, devices, scored=()) as dataset:
        models = segments.fit_segment_models(dataset, config.scoring_variants[:1])
        return segments.feature_importance(dataset, models, config.seeds[0])


def build_corrected_forecast(
    census: ReadingStats,
    scores: DataFrame,
    biases: DataFrame,
    horizon: Horizon,
    seasonal: bool,
) -> DataFrame:
    """Bias-correct non-negative hourly scores, average by month and fill gaps with fallbacks."""
    scores_with_bias, fallbacks = run_concurrently(
        scores.sparkSession,
        [
            lambda: bias.attach_bias(scores, biases),
            lambda: fallback_grid_from_monthly(
                census.labels_per("device_id", "month"), horizon, seasonal
            ),
        ],
    )
    corrected = bias.apply_bias(F.col("prediction"), _get_correction_level(seasonal))
    monthly_scores = monthly_forecast(
        scores_with_bias.withColumn("prediction", corrected), horizon
    )
    return fill_with_fallbacks(monthly_scores, fallbacks, "model")


def _get_correction_level(seasonal: bool) -> str:
    return "device_month" if seasonal else "device"


def _build_forecast_result(
    census: ReadingStats,
    config: ForecastConfig,
    horizon: Horizon,
    dataset: TrainingSet,
    models: Models,
) -> ForecastResult:
    future_rows = selection.filter_horizon_readings(
        selection.filter_future_rows(dataset.rows), horizon
    )
    oof_predictions, scores = run_concurrently(
        future_rows.sparkSession,
        [
            lambda: materialize(segments.out_of_fold(dataset, models)),
            lambda: segments.score_segments(future_rows, models, config.seeds),
        ],
    )
    biases = materialize(bias.bias_table(oof_predictions))
    result = materialize(
        build_corrected_forecast(census, scores, biases, horizon, config.seasonal)
    )
    correction_levels = ["none", _get_correction_level(config.seasonal)]
    reports = {
        "hourly_error": lambda: evaluation.row_mae(
            census.cells, oof_predictions, weight="readings"
        ),
        "monthly_error": lambda: evaluation.monthly_mae(
            oof_predictions, biases, correction_levels
        ),
        "top_features": lambda: segments.top_features_by_split_count(
            segments.feature_importance(dataset, models, config.seeds[0])
        ),
        "bias": lambda: bias.summarize_bias(biases),
        "sources": lambda: summaries.cells_by(result, "source"),
        **build_forecast_reports(
            result, selection.get_distinct_keys(census.cells), horizon
        ),
    }
    return ForecastResult(result, reports)
