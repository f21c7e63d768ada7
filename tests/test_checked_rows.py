"""Tests that training computes and validates each row once without changing the fitted model."""

from contextlib import nullcontext
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fleetcast.models import boosting, checked_rows, segments
from fleetcast.models.training_set import (
    MAX_CONCURRENT_ROWS_SETTING,
    Segment,
    TrainingSet,
)
from fleetcast.session import unless_set
from fleetcast.settings import TreeSettings

SMALL_TREE_SETTINGS = TreeSettings(trees=2, rate=0.3, leaves=3, min_leaf_rows=2, bins=8)
ROW_COUNT = 60


@pytest.fixture
def counted(spark):
    """Return synthetic training data and an accumulator that counts row evaluations."""
    eval_count = spark.sparkContext.accumulator(0)

    def compute_label(row_id):
        eval_count.add(1)
        return row_id / ROW_COUNT

    df = spark.range(ROW_COUNT, numPartitions=2).withColumn(
        "x2", F.udf(compute_label, "double")("id")
    )
    features = boosting.sanitize_features(["id", "id % 7"])
    labelled_df = df.select("x2", F.expr("id % 3 + 1D AS weight"), features)
    return boosting.with_vectors(labelled_df), eval_count


def nodes(model):
    return model.toDebugString.splitlines()[1:]


@pytest.mark.parametrize(
    ("loss", "weight"), [("absolute", "weight"), ("squared", None)]
)
def test_fit_computes_each_row_once_and_matches_uncached_fit(
    counted, loss, weight, monkeypatch
):
    labelled_df, eval_count = counted
    args = (
        labelled_df,
        replace(SMALL_TREE_SETTINGS, loss=loss),
        weight,
        boosting.LabelScale(0.9, 0.1),
    )
    model = boosting.fit_trees(*args)
    assert eval_count.value == ROW_COUNT

    monkeypatch.setattr(boosting, "checked_once", lambda *_: nullcontext())
    assert nodes(boosting.fit_trees(*args)) == nodes(model)
    assert eval_count.value >= 4 * ROW_COUNT


def test_overlapping_fits_share_cache_until_last_reference_is_released(counted):
    labelled_df, eval_count = counted
    with boosting.checked_once(labelled_df, "x2", boosting.FEATURES, "weight"):
        for seed in (1, 2):
            boosting.fit_trees(
                labelled_df, replace(SMALL_TREE_SETTINGS, trees=1, seed=seed), "weight"
            )
    assert eval_count.value == ROW_COUNT
    boosting.fit_trees(labelled_df, replace(SMALL_TREE_SETTINGS, trees=1), "weight")
    assert eval_count.value == 2 * ROW_COUNT


def test_sequential_fits_share_single_cached_copy(spark, counted):
    labelled_df, eval_count = counted
    labelled_df = labelled_df.selectExpr(
        "*", "weight AS sample_weight", "int(weight) AS fold"
    )
    training_set = TrainingSet(
        labelled_df,
        ("a", "b"),
        {7: Segment(ROW_COUNT, 0, ROW_COUNT)},
        held={7: labelled_df},
    )
    settings = replace(SMALL_TREE_SETTINGS, loss="absolute")
    variants = [
        *segments.seed_variants(settings, [1, 2, 3]),
        segments.fold_variants(settings)[1],
    ]
    scale = boosting.estimate_label_scale(labelled_df, settings, "sample_weight")
    scale_eval_count, eval_count.value = eval_count.value, 0
    fits, snapshots = [], []

    def record_fit(fit):
        fits.append(fit)
        snapshots.append((eval_count.value, *checked_rows._cache_refs))

    with unless_set(spark, {MAX_CONCURRENT_ROWS_SETTING: str(ROW_COUNT)}):
        segments.fit_variants(
            training_set, [(7, variant) for variant in variants], record_fit
        )
    assert [snapshot[0] for snapshot in snapshots[:3]] == [scale_eval_count] * 3
    assert [len(cache_keys) for _, *cache_keys in snapshots] == [1] * 4
    assert not any(df.storageLevel.useMemory for _, df in snapshots)
    for fit in fits:
        standalone_model = boosting.fit_trees(
            fit.rows, fit.variant.settings, "sample_weight", scale
        )
        assert nodes(fit.model) == nodes(standalone_model)
