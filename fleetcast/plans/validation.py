"""Evaluate models on held-out data for model selection and hyperparameter tuning."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.concurrency import run_concurrently
from fleetcast.functions.numeric import clip_non_negative
from fleetcast.models import segments
from fleetcast.models.segments import Variant
from fleetcast.models.training_set import max_concurrent_rows
from fleetcast.operators import evaluation, rollups, row_features, selection
from fleetcast.operators.row_features import SeasonWeights
from fleetcast.operators.selection import is_train
from fleetcast.plans import device_series, hour_profile, monthly_model, type_models
from fleetcast.plans.type_models import (
    ENSEMBLE_CONFIG,
    TYPE_MODEL_CONFIG,
    ForecastConfig,
)
from fleetcast.settings import HORIZON, MONTHLY_TREE_SETTINGS, Horizon, TreeSettings
from fleetcast.workspace import materialize

LAST_TRAINING_MONTHS = Horizon(2025, (2, 3, 4))


@dataclass(frozen=True)
class SearchSpace:
    """Candidate hyperparameter values for an exhaustive grid search."""

    trees: Sequence[int] = (500, 1000, 2000, 3000)
    rates: Sequence[float] = (0.015, 0.02, 0.05)
    leaves: Sequence[int] = (63, 127, 255)
    losses: Sequence[str] = ("squared", "absolute")
    weights: Mapping[str, SeasonWeights] = field(
        default_factory=lambda: {
            "basic": row_features.BASIC_WEIGHTS,
            "extended": row_features.EXTENDED_WEIGHTS,
        }
    )

    def variants(self, base: TreeSettings) -> list[Variant]:
        """Return one variant per hyperparameter combination, all at the maximum tree count.

        Each variant's name is its comma-separated hyperparameter values.
        """
        return [
            Variant(
                f"{rate},{leaves},{loss},{weights_name}",
                replace(
                    base, trees=max(self.trees), rate=rate, leaves=leaves, loss=loss
                ),
                weights=self.weights[weights_name],
            )
            for rate, leaves, loss, weights_name in itertools.product(
                self.rates, self.leaves, self.losses, self.weights
            )
        ]


def compare_methods(
    readings: DataFrame,
    raw: DataFrame,
    devices: DataFrame,
    horizon: Horizon = HORIZON,
    monthly: TreeSettings = MONTHLY_TREE_SETTINGS,
    type_model: ForecastConfig = TYPE_MODEL_CONFIG,
    ensemble: ForecastConfig = ENSEMBLE_CONFIG,
) -> DataFrame:
    """Rank the six forecasting methods on the validation months that all of them predict."""
    masked_raw = monthly_model.hide_horizon_labels(raw, horizon)
    methods = {
        "monthly_model_forecast": lambda: monthly_model.forecast(
            masked_raw, devices, horizon, monthly
        ),
        "type_model_forecast": lambda: type_models.forecast(
            readings, type_model, None, horizon
        ),
        "ensemble_forecast": lambda: type_models.forecast(
            readings, ensemble, devices, horizon
        ),
        "series_forecast": lambda: device_series.forecast(
            rollups.daily_rollup(readings), horizon
        ),
        "series_plus_forecast": lambda: device_series.forecast(
            device_series.extended_panel(readings), horizon
        ),
        "hour_profile_forecast": lambda: hour_profile.forecast(readings, horizon),
    }
    results = run_concurrently(
        readings.sparkSession, methods.values(), _get_max_concurrent_jobs(readings)
    )
    holdout = selection.filter_horizon_readings(
        selection.valid_rows(readings), horizon.holdout
    )
    return evaluation.compare_forecasts(
        {method: result.forecast for method, result in zip(methods, results)},
        evaluation.monthly_actuals(holdout),
    )


def backtest(
    readings: DataFrame,
    recipe: ForecastConfig = TYPE_MODEL_CONFIG,
    devices: DataFrame | None = None,
    months: Horizon = LAST_TRAINING_MONTHS,
) -> DataFrame:
    """Run an expanding-window backtest and return the error per month and device type.

    Models and features are fitted on earlier months only. Shuffled folds would leak
    neighbouring hours between the training and validation sets and understate the error.
    """
    fold_jobs = [
        partial(
            _backtest_month, readings, recipe, devices, Horizon(months.year, (month,))
        )
        for month in months.months
    ]
    errors = run_concurrently(
        readings.sparkSession, fold_jobs, _get_max_concurrent_jobs(readings)
    )
    return reduce(DataFrame.unionByName, errors)


def error_curve(
    readings: DataFrame,
    recipe: ForecastConfig,
    devices: DataFrame | None = None,
    tree_counts: Sequence[int] | None = None,
) -> DataFrame:
    """Return training loss and validation error per device type and tree count.

    Evaluates at ``tree_counts`` if given, otherwise after every tree.
    """
    scored_periods = [schema.VALID]
    with type_models.training_set(
        readings, recipe.features, devices, scored=scored_periods
    ) as training:
        models = segments.fit_segment_models(training, recipe.scoring_variants[:1])
        counts = tree_counts or range(1, recipe.trees.trees + 1)
        curve = materialize(
            segments.score_in_stages(
                selection.filter_observed_rows(training.rows), models, counts
            )
            .groupBy("device_type", "tree_count")
            .agg(*evaluation.fit_aggregates())
        )
    return _flag_best_trials(curve, "valid_mae", "tree_count")


def search_hyperparameters(
    readings: DataFrame,
    search_space: SearchSpace,
    recipe: ForecastConfig = ENSEMBLE_CONFIG,
    devices: DataFrame | None = None,
) -> DataFrame:
    """Return the validation error of monthly means per device type and hyperparameter combination.

    Smaller tree counts use staged predictions from the largest model to avoid refitting.
    """
    scored_periods = [schema.VALID]
    with type_models.training_set(
        readings, recipe.features, devices, scored=scored_periods
    ) as training:
        models = segments.fit_segment_models(
            training, search_space.variants(recipe.trees)
        )
        holdout = selection.labelled_rows(selection.valid_rows(training.rows))
        errors = materialize(
            selection.with_year_month(
                segments.score_in_stages(holdout, models, search_space.trees)
            )
            .groupBy("device_type", "variant", "tree_count", *schema.DEVICE_MONTH_KEY)
            .agg(
                F.avg("x2").alias("actual"),
                F.avg(clip_non_negative(F.col("prediction"))).alias("prediction"),
            )
            .groupBy("device_type", "variant", "tree_count")
            .agg(*evaluation.error_aggregates())
        )
    params = F.from_csv(
        "variant", "rate double, leaves int, loss string, season_weights string"
    )
    trials = errors.withColumn("tried", params).select(
        "device_type",
        "tree_count",
        "tried.*",
        "cell_count",
        "actual_mean",
        "bias",
        "mae",
    )
    return _flag_best_trials(
        trials, "mae", "tree_count", "leaves", "rate", "loss", "season_weights"
    )


def _get_max_concurrent_jobs(readings: DataFrame) -> int:
    """Return the job concurrency limit for the input size.

    Each job shuffles, stores and caches its own features, so large jobs run sequentially.
    """
    return max_concurrent_rows(readings.sparkSession) // max(readings.count(), 1)


def _flag_best_trials(
    trials: DataFrame, error_column: str, *tie_breakers: str
) -> DataFrame:
    window = Window.partitionBy("device_type").orderBy(
        F.asc_nulls_last(error_column), *tie_breakers
    )
    is_best = F.col(error_column).isNotNull() & (F.row_number().over(window) == 1)
    return trials.withColumn("is_best", is_best)


def _backtest_month(
    readings: DataFrame,
    recipe: ForecastConfig,
    devices: DataFrame | None,
    month: Horizon,
) -> DataFrame:
    timestamp = F.col("timedate")
    period = F.when(is_train() & (timestamp < month.start), schema.TRAIN).when(
        is_train() & (timestamp < month.end), schema.VALID
    )
    fold_readings = readings.withColumn("period", period)
    with type_models.training_set(fold_readings, recipe.features, devices) as training:
        models = segments.fit_segment_models(training, recipe.scoring_variants)
        holdout = selection.labelled_rows(selection.valid_rows(training.rows))
        train_counts = (
            selection.train_rows(training.rows).groupBy("device_type").count()
        )
        return materialize(
            selection.with_year_month(
                segments.score_segments(holdout, models, recipe.seeds)
            )
            .groupBy("device_type", *schema.DEVICE_MONTH_KEY)
            .agg(F.avg("x2").alias("actual"), F.avg("prediction").alias("prediction"))
            .groupBy("year", "month", "device_type")
            .agg(*evaluation.error_aggregates())
            .join(train_counts, "device_type")
            .selectExpr(
                "year",
                "month",
                "device_type",
                "count AS fitted_rows",
                "cell_count AS device_count",
                "actual_mean",
                "mae",
            )
        )
