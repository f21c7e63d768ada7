"""Test boosted trees on small synthetic fleets for label leakage, edge cases and resumability."""

import json
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast import schema
from fleetcast.models import boosting, segments
from fleetcast.models.training_set import TrainingSet, assign_folds, find_segments
from fleetcast.operators.census import ReadingStats
from fleetcast.operators.row_features import SeasonWeights
from fleetcast.operators.selection import filter_future_rows, valid_rows
from fleetcast.plans import type_models, validation
from fleetcast.queries import data_folder
from fleetcast.queries.sizes import PREVIEW
from fleetcast.settings import TreeSettings
from tests.helpers import assert_tables_equal, get_physical_plan, rows, to_pandas
from tests.odd_fleet import make_device_readings, build_hourly_table, table

TINY_TREE_SETTINGS = TreeSettings(
    trees=2, rate=0.3, leaves=7, min_leaf_rows=2, feature_share=1.0, bins=16
)
RECIPE = type_models.TYPE_MODEL_CONFIG.with_trees(TINY_TREE_SETTINGS)


@pytest.fixture(scope="module")
def readings(spark):
    """Readings for one device type whose usage follows x1 and one with too few labels to fit."""
    fleet = [
        *make_device_readings(1, 19, "2025-03-01", 400, 6),
        *make_device_readings(2, 7, "2025-04-30 18:00", 9, 1),
    ]
    return spark.createDataFrame(build_hourly_table(fleet))


def write_training_set(readings, path, features=("t1", "x1", "device_type")):
    training_df = readings.selectExpr(
        *schema.USAGE_COLUMNS, "row_id", "1D AS sample_weight", *features
    )
    return TrainingSet.write(
        training_df, features, find_segments(ReadingStats.take(readings)), str(path)
    )


def test_invalid_feature_values_become_zero(spark):
    df = spark.sql(
        "SELECT double('nan') a, double('-inf') b, double(null) c, 1e300D d, 7 e"
    )
    assert rows(df.select(boosting.sanitize_features(df.columns))) == [
        ([0, 0, 0, 0, 7],)
    ]


def test_summation_order_does_not_affect_features(spark):
    df = spark.sql(
        "SELECT 0.1D + 0.2D + 0.3D - 0.6D AS a, 0.3D + 0.2D + 0.1D - 0.6D AS b"
    )
    assert df.where("a != b").count() == 1
    assert rows(df.select(boosting.sanitize_features(df.columns))) == [([0, 0],)]


def test_folds_are_balanced_shuffled_and_independent_of_row_order(spark, sample_dir):
    hourly_df = data_folder.hourly(spark, sample_dir)
    folds = to_pandas(assign_folds(hourly_df))
    for _, type_rows in folds.groupby("device_type"):
        fold_sizes = np.bincount(type_rows.fold, minlength=5)
        assert np.abs(fold_sizes - len(type_rows) / 5).max() <= 2 * np.sqrt(
            len(type_rows)
        )
    fold_diffs = (
        folds.sort_values(["timedate", "row_id"])
        .groupby("device_id")
        .fold.diff()
        .dropna()
    )
    assert 0.15 < (fold_diffs == 0).mean() < 0.25
    assert list(to_pandas(assign_folds(hourly_df.repartition(5))).fold) == list(
        folds.fold
    )


def test_every_device_type_spans_multiple_folds(spark):
    small_types_df = spark.range(2_000).selectExpr(
        "id AS row_id",
        "int(id div 5) AS device_type",
        "'train' AS period",
        "0.1D AS x2",
    )
    assert (
        to_pandas(assign_folds(small_types_df))
        .groupby("device_type")
        .fold.nunique()
        .min()
        > 1
    )


def test_out_of_fold_predictions_do_not_leak_labels(readings, tmp_path):
    labelled_df = (
        assign_folds(readings).withColumn("x2", F.expr("double(fold = 3)")).drop("fold")
    )
    training_set = write_training_set(
        labelled_df.withColumn("x1", F.col("x2")), tmp_path
    )
    models = segments.fit_segment_models(
        training_set, segments.fold_variants(TINY_TREE_SETTINGS)
    )
    held_out = to_pandas(segments.out_of_fold(training_set, models))
    assert len(held_out) == training_set.segments[19].labelled_rows
    assert (held_out.x2[held_out.fold == 3] == 1).all()
    assert (held_out.prediction == 0).all()
    plan = get_physical_plan(segments.out_of_fold(training_set, models))
    assert re.findall(r"DataFilters: \[(.*?)\]", plan) == [""] * 5


def test_predictive_feature_ranks_first_and_final_stage_matches_full_model(
    readings, tmp_path
):
    training_set = write_training_set(readings, tmp_path)
    models = segments.fit_segment_models(training_set, RECIPE.scoring_variants)
    importance_df = segments.feature_importance(training_set, models, 42)
    split_counts = dict(rows(importance_df, "feature", "split_count"))
    assert split_counts["x1"] > split_counts["t1"] >= split_counts["device_type"] == 0
    assert (
        sum(split_counts.values())
        == (models[19]["seed_42"].totalNumNodes - TINY_TREE_SETTINGS.trees) / 2
    )
    assert dict(rows(importance_df, "feature", "gain_share"))["x1"] > 0.9

    full_df = segments.score_segments(training_set.rows, models, [42])
    staged_df = segments.score_in_stages(
        training_set.rows, models, [TINY_TREE_SETTINGS.trees]
    )
    assert_tables_equal(
        staged_df.select("row_id", "prediction"), full_df.select("row_id", "prediction")
    )


def test_seed_scores_are_clipped_at_zero_before_averaging(readings, tmp_path):
    seasonal_label = F.expr("if(timedate < '2025-04-01 00:00:00Z', -0.3D, 0.6D)")
    seasonal_df = readings.withColumn("x2", seasonal_label)
    training_set = write_training_set(seasonal_df, tmp_path, features=("device_type",))
    variants = [
        segments.Variant("seed_1", TINY_TREE_SETTINGS, weights=SeasonWeights({4: 0.0})),
        segments.Variant("seed_2", TINY_TREE_SETTINGS, weights=SeasonWeights({3: 0.0})),
    ]
    models = segments.fit_segment_models(training_set, variants)
    scores_df = segments.score_segments(training_set.rows, models, [1, 2])
    distinct_df = scores_df.select("pred_1", "pred_2", "prediction").distinct()
    assert rows(distinct_df) == [pytest.approx((0, 0.6, 0.3))]


def test_absolute_loss_improves_on_small_scale_labels(readings, tmp_path):
    training_set = write_training_set(
        readings.withColumn("x2", F.col("x2") / 1000), tmp_path
    )
    settings = replace(TINY_TREE_SETTINGS, loss="absolute", trees=5, leaves=3)
    models = segments.fit_segment_models(
        training_set, segments.seed_variants(settings, [42])
    )
    staged = to_pandas(
        segments.score_in_stages(filter_future_rows(training_set.rows), models, [1, 5])
    )
    mae = (staged.x2 - staged.prediction).abs().groupby(staged.tree_count).mean()
    assert mae[5] < 0.9 * mae[1]


def test_absolute_loss_improves_with_more_trees_despite_outlier(spark, sample_dir):
    hourly_df = data_folder.hourly(spark, sample_dir)
    outlier_row_id = find_segments(ReadingStats.take(hourly_df))[19].first_row_id
    with_outlier_df = hourly_df.withColumn(
        "x2", F.expr(f"if(row_id = {outlier_row_id}, 100, x2)")
    )
    recipe = PREVIEW.with_trees(12).ensemble
    devices_df = data_folder.devices(spark, sample_dir)
    with type_models.training_set(
        with_outlier_df, recipe.features, devices_df
    ) as training_set:
        models = segments.fit_segment_models(training_set, recipe.scoring_variants[:1])
        staged = to_pandas(
            segments.score_in_stages(valid_rows(training_set.rows), models, [1, 4, 12])
        )
    staged["error"] = (staged.x2 - staged.prediction.clip(0)).abs()
    mae = staged.pivot_table("error", "device_type", "tree_count")
    relative_mae = mae.div(staged.x2.abs().groupby(staged.device_type).mean(), axis=0)
    assert (
        relative_mae[[4, 12]].max(axis=1) < relative_mae[1]
    ).all(), relative_mae.to_string()
    assert (relative_mae[1] < 0.5).all()


@pytest.mark.parametrize(
    "recipe", [type_models.TYPE_MODEL_CONFIG, type_models.ENSEMBLE_CONFIG]
)
def test_forecast_equals_scores_plus_mean_out_of_fold_residual(spark, tmp_path, recipe):
    fleet = [
        row
        for device_id in (1, 2, 3)
        for row in make_device_readings(device_id, 19, "2024-06-01", 200, 60)
    ]
    offset = F.expr("0.01 * device_id * (month(timedate) % 3)")
    hourly_df = spark.createDataFrame(build_hourly_table(fleet)).withColumn(
        "x2", F.col("x2") + offset
    )
    stump_settings = replace(
        TINY_TREE_SETTINGS, trees=1, leaves=2, loss=recipe.trees.loss
    )
    recipe = replace(recipe, trees=stump_settings, seeds=recipe.seeds[:1])
    forecast = to_pandas(
        type_models.forecast(hourly_df, recipe, store=str(tmp_path)).forecast
    )

    training_set, store = type_models.train_missing_models(
        str(tmp_path), hourly_df, recipe
    )
    models = store.load()
    group_keys = ["device_id", "month"]
    residuals, scores = (
        to_pandas(scored_df).assign(month=lambda pdf: pdf.timedate.dt.month)
        for scored_df in (
            segments.out_of_fold(training_set, models).withColumn(
                "bias", F.expr("x2 - prediction")
            ),
            segments.score_segments(
                filter_future_rows(training_set.rows), models, recipe.seeds
            ),
        )
    )
    bias = scores.device_id.map(residuals.groupby("device_id").bias.mean())
    if recipe.seasonal:
        bias = scores.join(
            residuals.groupby(group_keys).bias.mean(), group_keys
        ).bias.fillna(bias)
    assert bias.abs().mean() > 0.003
    expected = (
        scores.assign(value=(scores.prediction + bias).clip(0))
        .groupby(group_keys)
        .value.mean()
    )
    assert dict(forecast.set_index(group_keys).prediction) == pytest.approx(
        dict(expected)
    )


def test_backtest_does_not_leak_labels_from_scored_month_or_later(readings):
    """March labels far exceed every score, so the mean score is the actual mean minus the MAE."""
    mean_scores = []
    for label in (5, 9):
        label_expr = F.expr(f"if(timedate < '2025-03-01 00:00:00Z', x2, {label})")
        shifted_df = readings.withColumn(
            "timedate", F.expr("timedate - INTERVAL 20 DAYS")
        )
        horizon = replace(validation.LAST_TRAINING_MONTHS, months=(3,))
        metrics = validation.backtest(
            shifted_df.withColumn("x2", label_expr), RECIPE, None, horizon
        ).first()
        assert metrics.actual_mean == label
        mean_scores.append(metrics.actual_mean - metrics.mae)
    assert mean_scores[0] == pytest.approx(mean_scores[1], abs=1e-12)
    assert mean_scores[0] == pytest.approx(0.15, abs=0.03)


def test_scores_are_independent_of_future_labels_and_partitioning(readings):
    altered_df = readings.withColumn(
        "x2", F.expr("if(period = 'train', x2, 9)")
    ).repartition(3)
    scores_df = type_models.score_future(readings, RECIPE)
    assert rows(scores_df.select("device_type").distinct()) == [(19,)]
    assert_tables_equal(type_models.score_future(altered_df, RECIPE), scores_df)


def test_forecast_falls_back_to_device_mean_without_models(readings):
    result = type_models.forecast(readings.where("device_type = 7"), RECIPE)
    assert rows(result.reports["sources"]()) == [("device_mean", 6)]
    assert rows(result.reports["hourly_error"]()) == [(7, 4, 5, 0, None)]
    assert result.reports["top_features"]().isEmpty()


def test_interrupted_training_resumes_without_refitting_completed_models(
    readings, tmp_path
):
    training_set, store = type_models.train_missing_models(
        str(tmp_path), readings, RECIPE, budget=3
    )
    (manifest_path,) = tmp_path.glob("*/manifests/type_19-fold_1.json")
    manifest_path.unlink()
    first_run = rows(store.catalog())

    _, store = type_models.train_missing_models(
        str(tmp_path), readings.repartition(2), RECIPE
    )
    assert rows(store.catalog().where("run_no = 1")) == first_run
    catalog = to_pandas(store.catalog()).set_index("model")
    assert list(catalog.index[catalog.run_no == 2]) == [
        "fold_1",
        "fold_2",
        "fold_3",
        "fold_4",
    ]
    assert catalog.fitted_rows.sum() == 5 * catalog.fitted_rows["seed_42"]
    assert catalog.fitted_rows["seed_42"] == catalog.labelled_rows["seed_42"] == 244
    assert catalog.weight_sum["seed_42"] == 124 + 2 * 120

    manifest = json.loads(manifest_path.read_text())
    assert manifest["features"] == list(RECIPE.features.names)
    assert TreeSettings(**manifest["settings"]) == TINY_TREE_SETTINGS
    refitted_models = segments.fit_segment_models(training_set, RECIPE.scoring_variants)
    assert_tables_equal(
        segments.score_segments(training_set.rows, store.load(), [42]),
        segments.score_segments(training_set.rows, refitted_models, [42]),
    )
