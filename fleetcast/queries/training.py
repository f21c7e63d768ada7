"""Model training, scoring and evaluation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.models import segments, series
from fleetcast.models.training_set import assign_folds
from fleetcast.operators import evaluation, rollups
from fleetcast.operators.bias import residual
from fleetcast.operators.selection import train_rows
from fleetcast.plans import (
    ablation,
    device_series,
    monthly_model,
    staged_training,
    type_models,
    validation,
)
from fleetcast.plans.outcome import log_report
from fleetcast.queries import data_folder
from fleetcast.queries.sizes import PREVIEW, ModelSizes
from fleetcast.settings import HORIZON
from fleetcast.sources.sinks import write_table
from fleetcast.workspace import create_temp_dir

_SCORED_READING = ("row_id", "device_id", "timedate", "period", "device_type")


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled training reading to a pseudo-random fold that is stable across runs."""
    return assign_folds(data_folder.hourly(spark, data_dir)).select(
        "row_id", "device_type", "fold"
    )


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Compute the out-of-fold prediction and residual for each training reading."""
    readings = data_folder.hourly(spark, data_dir)
    oof_predictions = type_models.score_out_of_fold(readings, sizes.type_model)
    log_report("hourly_error", evaluation.row_mae(readings, oof_predictions))
    return oof_predictions.select(
        "row_id",
        "device_id",
        "device_type",
        "x2",
        "fold",
        F.col("prediction").alias("oof_pred"),
        residual().alias("oof_residual"),
    )


def type_model_scores(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Score each future reading with the squared-loss model for its device type."""
    scores = type_models.score_future(
        data_folder.hourly(spark, data_dir), sizes.type_model
    )
    return scores.select(*_SCORED_READING, "prediction")


def seed_ensemble_scores(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Return each future reading's scores from three absolute-loss models, and their mean."""
    devices = data_folder.devices(spark, data_dir, required=False)
    scores = type_models.score_future(
        data_folder.hourly(spark, data_dir), sizes.ensemble, devices
    )
    seed_columns = (f"pred_{seed}" for seed in sizes.ensemble.seeds)
    return scores.select(*_SCORED_READING, *seed_columns, "prediction")


def top_features(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Save all split counts and return the top five features for each device type's model."""
    importance = type_models.compute_feature_importance(
        data_folder.hourly(spark, data_dir), sizes.type_model
    )
    split_counts = write_table(
        importance, f"{create_temp_dir(spark, 'importance')}/split_counts"
    )
    return segments.top_features_by_split_count(split_counts)


def resumable_model_training(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Train part of the ensemble, resume in a second run and list the saved models."""
    readings = data_folder.hourly(spark, data_dir)
    devices = data_folder.devices(spark, data_dir, required=False)
    model_dir = create_temp_dir(spark, "models")
    type_models.train_missing_models(
        model_dir, readings, sizes.ensemble, devices, budget=6
    )
    _, models = type_models.train_missing_models(
        model_dir, readings, sizes.ensemble, devices
    )
    return models.catalog().drop("folder")


def staged_model_training(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Train per-type models in four checkpointed stages, stopping and resuming after the second."""
    readings = data_folder.hourly(spark, data_dir)
    checkpoint_dir = create_temp_dir(spark, "stages")
    staged_training.train_in_stages(
        checkpoint_dir, readings, sizes.growing, stop_after=2
    )
    return staged_training.train_in_stages(
        checkpoint_dir, readings, sizes.growing
    ).progress()


def monthly_model_holdout(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Score training months and later holdout months with the full-size monthly model."""
    raw_readings = data_folder.raw(spark, data_dir)
    devices = data_folder.devices(spark, data_dir)
    return monthly_model.holdout(raw_readings, devices, sizes.monthly_holdout)


def feature_group_ablation(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Compute monthly validation error per device type, omitting one feature group at a time.

    The groups are weather, sensors, history, windows and location.
    """
    readings = data_folder.hourly(spark, data_dir)
    devices = data_folder.devices(spark, data_dir, required=False)
    return ablation.leave_out_groups(readings, devices, sizes.ensemble.trees)


def boosting_error_curve(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Compute training and validation error per boosting iteration to help tune the tree count."""
    config = sizes.type_model.with_trees(sizes.growing)
    return validation.error_curve(data_folder.hourly(spark, data_dir), config)


def model_backtest(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Backtest the per-type models on the last three training months, fitting on earlier ones."""
    return validation.backtest(data_folder.hourly(spark, data_dir), sizes.type_model)


def model_settings_search(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Run a hyperparameter search and return monthly validation error per device type.

    The search covers tree counts, learning rates, leaf counts, losses and weights.
    """
    readings = data_folder.hourly(spark, data_dir)
    devices = data_folder.devices(spark, data_dir, required=False)
    return validation.search_hyperparameters(
        readings, sizes.search, sizes.ensemble, devices
    )


def model_comparison(
    spark: SparkSession, data_dir: str, *, sizes: ModelSizes = PREVIEW
) -> DataFrame:
    """Rank all six forecast methods on the same held-out device-months."""
    return validation.compare_methods(
        data_folder.hourly(spark, data_dir),
        data_folder.raw(spark, data_dir),
        data_folder.devices(spark, data_dir),
        monthly=sizes.monthly,
        type_model=sizes.type_model,
        ensemble=sizes.ensemble,
    )


def _fit_series_models(
    spark: SparkSession, data_dir: str
) -> device_series.FittedSeries:
    fitted = device_series.fit(
        rollups.daily_rollup(data_folder.hourly(spark, data_dir))
    )
    log_report("routes", fitted.route_counts())
    return fitted


def series_daily_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily usage for each modelled device from trend, weekday and regressors."""
    return series.daily_predictions(_fit_series_models(spark, data_dir).days)


def series_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose modelled devices' training days into trend, weekly seasonality and regressors."""
    train_days = train_rows(_fit_series_models(spark, data_dir).days).filter(
        "fitted IS NOT NULL"
    )
    return train_days.select("device_id", "ds", "x2", *series.COMPONENTS, "fitted")


def series_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each modelled device's error against its May and June validation labels."""
    errors = _fit_series_models(spark, data_dir).holdout_errors(HORIZON)
    log_report("holdout_error", evaluation.error_distribution(errors))
    return errors
