"""Gradient-boosted trees per device type: training, scoring and feature importance."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial, reduce
from statistics import mean

import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.concurrency import run_concurrently
from fleetcast.functions.numeric import clip_non_negative
from fleetcast.models import boosting
from fleetcast.models.boosting import FEATURES
from fleetcast.models.checked_rows import ValidatedRowsCache
from fleetcast.models.training_set import NUM_FOLDS, TrainingSet, max_concurrent_rows
from fleetcast.operators.row_features import SeasonWeights
from fleetcast.operators.selection import (
    filter_by_device_type,
    train_rows,
    with_year_month,
)
from fleetcast.settings import TreeSettings

# Fitted models keyed by device type, then by variant name.
Models = Mapping[int, Mapping[str, GBTRegressionModel]]

# Fits run concurrently up to about this many queued tasks per core. Each running fit caches a copy
# of its input, so on large data, where one fit saturates the cluster, they run sequentially.
_TASKS_PER_CORE = 4

_IMPORTANCE_SCHEMA = pa.schema(
    {
        "device_type": pa.int32(),
        "labelled_rows": pa.int64(),
        "feature": pa.string(),
        "split_count": pa.int64(),
        "gain_share": pa.float64(),
    }
)


@dataclass(frozen=True)
class Variant:
    """A model configuration to fit for each device type."""

    name: str
    settings: TreeSettings
    without_fold: int | None = None
    weights: SeasonWeights | None = None
    only_features: tuple[int, ...] | None = None

    def view(self, df: DataFrame) -> DataFrame:
        """Slice the feature vector to the features this variant uses."""
        if self.only_features is None:
            return df
        slicer = VectorSlicer(
            inputCol=FEATURES, outputCol="_kept", indices=self.only_features
        )
        return slicer.transform(df).drop(FEATURES).withColumnRenamed("_kept", FEATURES)

    def select(self, df: DataFrame) -> DataFrame:
        """Return this variant's training rows with their sample weights."""
        if self.without_fold is not None:
            df = df.filter(F.col("fold") != self.without_fold)
        if self.weights is not None:
            df = with_year_month(df).withColumn("sample_weight", self.weights.column())
        return self.view(df)


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training rows."""

    device_type: int
    variant: Variant
    model: GBTRegressionModel
    rows: DataFrame


def seed_variants(settings: TreeSettings, seeds: Sequence[int]) -> list[Variant]:
    """Return one variant per feature-subsampling seed, each using all labelled rows."""
    return [Variant(f"seed_{seed}", replace(settings, seed=seed)) for seed in seeds]


def fold_variants(settings: TreeSettings) -> list[Variant]:
    """Return one variant per held-out cross-validation fold."""
    return [
        Variant(f"fold_{fold}", settings, without_fold=fold)
        for fold in range(NUM_FOLDS)
    ]


def fit_variants(
    training_set: TrainingSet,
    fit_specs: Sequence[tuple[int, Variant]],
    on_fitted: Callable[[FitResult], None],
) -> None:
    """Fit each (device type, variant) pair, calling ``on_fitted`` as each fit completes.

    Large device types run sequentially so they do not evict each other's cached rows.
    """
    for group in training_set.groups(dict(fit_specs)):
        with training_set.holding(group) as cached_set, closing(
            ValidatedRowsCache()
        ) as rows_cache:
            _fit_group(
                cached_set,
                [spec for spec in fit_specs if spec[0] in group],
                on_fitted,
                rows_cache,
            )


def _fit_group(
    training_set: TrainingSet,
    fit_specs: Sequence[tuple[int, Variant]],
    on_fitted: Callable[[FitResult], None],
    rows_cache: ValidatedRowsCache,
) -> None:
    inputs = {key: training_set.learner_input(key) for key in dict(fit_specs)}

    def get_scale_key(device_type: int, variant: Variant) -> tuple:
        """Return a label scale key shared by variants differing only in seed, fold, rate or weights."""
        return (
            device_type,
            boosting.first_tree_settings(variant.settings),
            variant.only_features,
        )

    def estimate_scale(device_type: int, variant: Variant) -> boosting.LabelScale:
        df = variant.view(inputs[device_type])
        return boosting.estimate_label_scale(
            df, variant.settings, "sample_weight", rows_cache
        )

    def fit(device_type: int, variant: Variant) -> None:
        df = variant.select(inputs[device_type])
        scale = scales.get(get_scale_key(device_type, variant))
        model = boosting.fit_trees(
            df, variant.settings, "sample_weight", scale, rows_cache
        )
        on_fitted(FitResult(device_type, variant, model, df))

    spark = training_set.rows.sparkSession
    max_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    sizes = [training_set.segments[key].labelled_rows for key in inputs]
    concurrency = int(
        max_tasks / mean(boosting.task_count(spark, size) for size in sizes)
    )
    concurrency = min(concurrency, max_concurrent_rows(spark) // max(sizes))
    absolute_loss_specs = [
        (key, variant)
        for key, variant in fit_specs
        if variant.settings.loss == "absolute"
    ]
    scale_jobs = {
        get_scale_key(*spec): partial(estimate_scale, *spec)
        for spec in absolute_loss_specs
    }
    scales = dict(
        zip(scale_jobs, run_concurrently(spark, scale_jobs.values(), concurrency))
    )
    run_concurrently(spark, [partial(fit, *spec) for spec in fit_specs], concurrency)


def fit_segment_models(
    training_set: TrainingSet, variants: Sequence[Variant]
) -> Models:
    """Fit every variant for every modelled device type."""
    models = {device_type: {} for device_type in training_set.segments}

    def store_model(result: FitResult) -> None:
        models[result.device_type][result.variant.name] = result.model

    fit_variants(
        training_set,
        [(key, variant) for key in models for variant in variants],
        store_model,
    )
    return models


def score_segments(df: DataFrame, models: Models, seeds: Sequence[int]) -> DataFrame:
    """Score rows with their device type's models, dropping rows of unmodelled types.

    Each ``pred_<seed>`` is clipped at zero before they are averaged into ``prediction``.
    """
    pred_cols = [f"pred_{seed}" for seed in seeds]

    def score(device_type: int) -> DataFrame:
        seed_models = [models[device_type][f"seed_{seed}"] for seed in seeds]
        scored = boosting.with_pruned_vectors(
            seed_models, filter_by_device_type(df, device_type)
        )
        for model, name in zip(seed_models, pred_cols):
            scored = boosting.predict(model, scored, name)
        return scored

    scored = _union_scored_parts(
        [score(key) for key in models], df, dict.fromkeys(pred_cols, "double")
    )
    clipped = scored.withColumns(
        {name: clip_non_negative(F.col(name)) for name in pred_cols}
    )
    return clipped.withColumn(
        "prediction", F.expr(f"({' + '.join(pred_cols)}) / {len(pred_cols)}")
    )


def score_in_one_pass(df: DataFrame, models: Models, seed: int) -> DataFrame:
    """Compute one seed's :func:`score_segments` ``prediction`` on data not partitioned by type.

    ``df`` is evaluated once rather than once per type, and each row runs only its own type's model.
    """
    scored = boosting.with_vectors(df.filter(F.col("device_type").isin(list(models))))
    type_scores = []
    for index, (device_type, variants) in enumerate(models.items()):
        scored = boosting.predict(variants[f"seed_{seed}"], scored, f"_score_{index}")
        type_scores.append(
            F.when(F.col("device_type") == device_type, F.col(f"_score_{index}"))
        )
    score = F.coalesce(*type_scores, F.lit(None).cast("double")).alias("prediction")
    predictions = scored.select(*df.drop(FEATURES).columns, score)
    return predictions.withColumn("prediction", clip_non_negative(F.col("prediction")))


def out_of_fold(training_set: TrainingSet, models: Models) -> DataFrame:
    """Return the labelled rows with their unclipped out-of-fold ``prediction``."""
    train_df = train_rows(training_set.rows)

    def score(device_type: int, fold: int) -> DataFrame:
        model = models[device_type][f"fold_{fold}"]
        holdout_df = filter_by_device_type(train_df, device_type).filter(
            f"fold = {fold}"
        )
        return boosting.predict(
            model, boosting.with_pruned_vectors([model], holdout_df)
        )

    parts = [score(key, fold) for key in models for fold in range(NUM_FOLDS)]
    return _union_scored_parts(parts, train_df, {"prediction": "double"})


def score_in_stages(
    df: DataFrame, models: Models, tree_counts: Sequence[int]
) -> DataFrame:
    """Score each row per ``variant`` of its device type and ``tree_count``, without clipping."""

    def score(device_type: int) -> DataFrame:
        scored = boosting.with_vectors(filter_by_device_type(df, device_type))
        map_args = []
        for index, (name, model) in enumerate(models[device_type].items()):
            scored = boosting.predict_in_stages(
                model, scored, tree_counts, f"_stages_{index}"
            )
            map_args += [F.lit(name), F.col(f"_stages_{index}")]
        exploded_variants = F.explode(F.create_map(map_args)).alias("variant", "all")
        return (
            scored.select(*df.columns, exploded_variants)
            .select(
                *df.columns,
                "variant",
                F.posexplode("all").alias("tree_count", "prediction"),
            )
            .withColumn("tree_count", F.lit(list(tree_counts))[F.col("tree_count")])
        )

    parts = [score(device_type) for device_type in models]
    return _union_scored_parts(
        parts, df, {"tree_count": "int", "prediction": "double", "variant": "string"}
    )


def score_variants(
    df: DataFrame, models: Models, variants: Sequence[Variant]
) -> DataFrame:
    """Add an unclipped prediction column named after each variant, in one pass over the rows."""

    def score(device_type: int) -> DataFrame:
        scored = boosting.with_vectors(filter_by_device_type(df, device_type))
        scored = scored.withColumnRenamed(FEATURES, "_all")
        for variant in variants:
            model_input = variant.view(scored.withColumn(FEATURES, F.col("_all")))
            scored = boosting.predict(
                models[device_type][variant.name], model_input, variant.name
            )
        return scored.drop("_all")

    added_cols = {variant.name: "double" for variant in variants}
    return _union_scored_parts(
        [score(device_type) for device_type in models], df, added_cols
    )


def feature_importance(
    training_set: TrainingSet, models: Models, seed: int
) -> DataFrame:
    """Return the split count and gain share per device type and feature for one seed."""
    records = []
    for device_type, variants in models.items():
        model = variants[f"seed_{seed}"]
        label_count = training_set.segments[device_type].labelled_rows
        feature_stats = zip(
            training_set.features,
            boosting.count_splits(model),
            model.featureImportances,
        )
        records += [
            dict(zip(_IMPORTANCE_SCHEMA.names, (device_type, label_count, *stats)))
            for stats in feature_stats
        ]
    return training_set.rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, _IMPORTANCE_SCHEMA)
    )


def top_features_by_split_count(importance: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each device type's ``top_n`` features by split count, breaking ties by name."""
    type_window = Window.partitionBy("device_type")
    ranked = importance.select(
        "device_type",
        F.row_number()
        .over(type_window.orderBy(F.desc("split_count"), "feature"))
        .alias("place"),
        "labelled_rows",
        "feature",
        "split_count",
        F.sum("split_count").over(type_window).alias("total_splits"),
    )
    return ranked.filter(F.col("place") <= top_n)


def _union_scored_parts(
    parts: Sequence[DataFrame], df: DataFrame, added_cols: Mapping[str, str]
) -> DataFrame:
    """Union the scored parts of ``df``; the result has ``added_cols`` even if there are no parts."""
    if not parts:
        null_cols = {
            name: F.lit(None).cast(dtype) for name, dtype in added_cols.items()
        }
        parts = [df.filter(F.lit(False)).withColumns(null_cols)]
    return reduce(DataFrame.unionByName, parts).drop(FEATURES)
