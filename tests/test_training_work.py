"""Check that tree model jobs write and read only the features they use."""

import re
from dataclasses import replace

import pytest

from fleetcast.models import boosting, segments
from fleetcast.models.training_set import TrainingSet
from fleetcast.plans import type_models, validation
from tests.helpers import get_physical_plan, rows
from tests.odd_fleet import make_device_readings, build_hourly_table
from tests.test_trees import TINY_TREE_SETTINGS, write_training_set

STUMP_SETTINGS = replace(TINY_TREE_SETTINGS, trees=1, leaves=2)
RECIPE = type_models.TYPE_MODEL_CONFIG.with_trees(STUMP_SETTINGS)


@pytest.fixture(scope="module")
def readings(spark):
    """Return 10 training, 21 validation and 9 test readings for one synthetic device."""
    return spark.createDataFrame(
        build_hourly_table(make_device_readings(1, 19, "2025-04-01", 40, 72))
    )


@pytest.fixture
def stored(monkeypatch):
    """Record per-period row counts for each training set that a test writes."""
    original_read, counts = TrainingSet.read, []

    def spy_read(spark, path):
        training = original_read(spark, path)
        counts.extend(rows(training.rows.groupBy("period").count()))
        return training

    monkeypatch.setattr(TrainingSet, "read", spy_read)
    return counts


def test_out_of_fold_scoring_stores_no_future_features(readings, stored):
    assert type_models.score_out_of_fold(readings, RECIPE).count() == 10
    assert stored == [("train", 10)]


def test_scoring_reads_only_features_used_in_splits(readings, tmp_path):
    training = write_training_set(readings, tmp_path)
    model = boosting.fit_trees(training.learner_input(19), STUMP_SETTINGS)
    models = {19: {variant.name: model for variant in RECIPE.variants}}
    labelled = training.rows.filter("period = 'train'")
    expected = rows(
        boosting.predict(model, boosting.with_vectors(labelled)), "x2", "prediction"
    )
    oof_predictions = segments.out_of_fold(training, models)
    for scored in (
        oof_predictions,
        segments.score_segments(labelled, models, RECIPE.seeds),
    ):
        assert len(set(re.findall(r"(feature_\w+)#", get_physical_plan(scored)))) == 1
        assert rows(scored, "x2", "prediction") == expected


def test_error_curve_stores_no_test_period_features(readings, stored):
    curve = validation.error_curve(readings, RECIPE)
    assert rows(curve, "tree_count", "train_rows", "valid_rows") == [(1, 10, 21)]
    assert stored == [("train", 10), ("valid", 21)]
