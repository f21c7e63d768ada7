"""Distributed training and scoring of a single gradient-boosted tree model with MLlib."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.numeric import clip
from fleetcast.models.checked_rows import ValidatedRowsCache, checked_once
from fleetcast.session import get_wide_row_partitions
from fleetcast.settings import TreeSettings
from fleetcast.workspace import get_checkpoint_dir

FEATURES = "features"

_GRID_STEPS = 2**32
# Smallest magnitude that overflows to infinity in float32.
_OVERFLOW = float(2**128 - 2**103)
_MIN_TASK_ROWS = 32_000
# MLlib requires a positive step size even when the first tree fits exactly.
_LEAST_STEP = 1e-12

# PySpark exposes nodes only in the debug string, tree by tree and with the leaves in index order.
_SPLIT = re.compile(r"If \(feature (\d+) ")
_LEAF = re.compile(r"Predict: (\S+)")


class LabelScale(NamedTuple):
    """The outlier threshold for labels and the first tree's median absolute error."""

    limit: float
    error: float


def sanitize_features(names: Sequence[str]) -> Column:
    """Assemble the named columns into an array, replacing null, NaN and infinities with 0.

    Values are quantized to a fine grid and cast to float32. This halves the table size and stops
    rounding errors in means, which depend on summation order, from changing the splits.
    """
    quantized = {
        name: f"float(rint({name} * {_GRID_STEPS}D) / {_GRID_STEPS}D)" for name in names
    }
    sanitized = (
        f"if(abs(double({name})) < {_OVERFLOW}D, {quantized[name]}, 0F)"
        for name in names
    )
    return F.expr(f"array({', '.join(sanitized)}) AS {FEATURES}")


def with_vectors(rows: DataFrame) -> DataFrame:
    """Convert the array from :func:`sanitize_features` to an MLlib vector."""
    return rows.withColumn(FEATURES, array_to_vector(FEATURES))


def with_pruned_vectors(
    models: Sequence[GBTRegressionModel], rows: DataFrame
) -> DataFrame:
    """Like :func:`with_vectors`, but zero out features no split uses so that they are not read."""
    split_counts = zip(*map(count_splits, models))
    values = (
        f"{FEATURES}[{i}]" if any(counts) else "0F"
        for i, counts in enumerate(split_counts)
    )
    doubles = ", ".join(f"double({value})" for value in values)
    return with_vectors(rows.withColumn(FEATURES, F.expr(f"array({doubles})")))


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count per training pass. Each sends a histogram, so avoid tiny tasks."""
    return min(
        math.ceil(row_count / _MIN_TASK_ROWS), get_wide_row_partitions(spark, row_count)
    )


def repartition_for_training(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition evenly and sort by a unique key for reproducible fits, then build vectors."""
    num_partitions = task_count(rows.sparkSession, row_count)
    return with_vectors(
        rows.repartition(num_partitions, *key).sortWithinPartitions(*key)
    )


def fit_trees(
    rows: DataFrame,
    settings: TreeSettings,
    weight: str | None = None,
    scale: LabelScale | None = None,
    latest: ValidatedRowsCache | None = None,
) -> GBTRegressionModel:
    """Fit ``x2`` on the feature vectors. Absolute loss relies on :func:`estimate_label_scale`.

    Consecutive fits on the same rows prepare them only once if they share the ``latest`` cache.
    """
    if settings.loss == "absolute":
        scale = scale or estimate_label_scale(rows, settings, weight, latest)
        rows = _clip_label_outliers(rows, scale.limit)
    # MLlib needs to checkpoint its intermediate predictions, or long runs overflow the stack.
    get_checkpoint_dir(rows.sparkSession)
    estimator = GBTRegressor(
        featuresCol=FEATURES,
        labelCol="x2",
        lossType=settings.loss,
        maxIter=settings.trees,
        stepSize=_step_size(settings, scale),
        maxDepth=settings.levels,
        minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy=str(float(settings.feature_share)),
        maxBins=settings.bins,
        seed=settings.seed,
    )
    if weight:
        estimator.setWeightCol(weight)
    with checked_once(rows, "x2", FEATURES, weight, latest):
        return estimator.fit(rows)


def first_tree_settings(settings: TreeSettings) -> TreeSettings:
    """Return settings for only the first tree, which MLlib fits to the labels for any loss."""
    return replace(settings, trees=1, rate=1.0, loss="squared", seed=0)


def estimate_label_scale(
    rows: DataFrame,
    settings: TreeSettings,
    weight: str | None = None,
    latest: ValidatedRowsCache | None = None,
) -> LabelScale:
    """Estimate the label scale with a trial fit of the first tree.

    That tree averages its labels, so one outlier could permanently bias a leaf. Outliers are
    clipped to twice the 99th percentile, which preserves the residual signs that later trees fit.
    """
    limit = 2 * _approx_abs_quantile(rows.filter("x2 != 0"), F.col("x2"), 0.99)
    tree = fit_trees(
        _clip_label_outliers(rows, limit),
        first_tree_settings(settings),
        weight,
        None,
        latest,
    )
    return LabelScale(
        limit, _approx_abs_quantile(predict(tree, rows), F.expr("x2 - prediction"), 0.5)
    )


def predict(
    model: GBTRegressionModel, rows: DataFrame, name: str = "prediction"
) -> DataFrame:
    """Add the model's unclipped prediction."""
    return model.transform(rows).withColumnRenamed(model.getPredictionCol(), name)


def predict_in_stages(
    model: GBTRegressionModel, rows: DataFrame, tree_counts: Sequence[int], name: str
) -> DataFrame:
    """Add an array of staged predictions, using the first n trees for each n in ``tree_counts``.

    MLlib finds a row's leaf in every tree at once; the stages are cumulative sums of leaf values.
    """
    trees = [_LEAF.findall(tree) for tree in model.toDebugString.split("Tree ")[1:]]
    leaf_counts = [len(leaves) for leaves in trees]
    leaf_values = np.concatenate(trees).astype(float) * np.repeat(
        model.treeWeights, leaf_counts
    )
    leaf_offsets = np.cumsum([0, *leaf_counts[:-1]])
    stage_indices = np.array(tree_counts) - 1

    @F.arrow_udf("array<double>")
    def sum_leaf_values(leaves: pa.Array) -> pa.Array:
        leaf_indices = (
            leaves.flatten().to_numpy().astype(int).reshape(-1, len(leaf_offsets))
        )
        sums = leaf_values[leaf_offsets + leaf_indices].cumsum(axis=1)[:, stage_indices]
        return pa.ListArray.from_arrays(
            np.arange(len(sums) + 1) * len(stage_indices), sums.ravel()
        )

    with_leaves = model.transform(rows, {model.leafCol: "_leaves"})
    return with_leaves.select(
        *rows.columns, sum_leaf_values(vector_to_array("_leaves")).alias(name)
    )


def count_splits(model: GBTRegressionModel) -> list[int]:
    """Count the model's splits on each feature, in feature vector order."""
    split_counts = Counter(int(index) for index in _SPLIT.findall(model.toDebugString))
    return [split_counts[index] for index in range(model.numFeatures)]


def _clip_label_outliers(rows: DataFrame, limit: float) -> DataFrame:
    return rows.withColumn("x2", clip(F.col("x2"), -limit, limit))


def _approx_abs_quantile(rows: DataFrame, value: Column, share: float) -> float:
    """Approximate a quantile of ``abs(value)`` to within 5%, independent of row order."""
    log_bin = F.round(F.log2(F.abs(value) + _LEAST_STEP) * 8)
    bins, counts = np.array(
        sorted(rows.groupBy(log_bin).count().collect()) or [(0, 1)]
    ).T
    return float(
        2 ** (bins[np.searchsorted(counts.cumsum(), counts.sum() * share)] / 8)
    )


def _step_size(settings: TreeSettings, scale: LabelScale | None) -> float:
    """Convert the learning rate (the fraction of error one tree may correct) to an MLlib step size.

    With squared loss MLlib fits twice the residual. With absolute loss it fits only the sign, so
    the step size must include the residual scale. The scale of the labels would be far too large
    once the first tree has explained most of their variance.
    """
    if settings.loss == "squared":
        return settings.rate / 2
    return min(settings.rate * scale.error, 1.0)
