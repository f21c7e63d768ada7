"""Feature data partitioned for training one model per device type."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark import StorageLevel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetcast.models.boosting import (
    FEATURES,
    repartition_for_training,
    predict,
    sanitize_features,
)
from fleetcast.operators.census import ReadingStats
from fleetcast.operators.joins import join_stats
from fleetcast.operators.selection import (
    is_train,
    labelled_rows,
    filter_by_device_type,
    train_rows,
    drop_null_device_types,
)
from fleetcast.schema import FUTURE_PERIODS
from fleetcast.session import MAX_TASK_ROWS, WIDE_ROW_SETTINGS, unless_set
from fleetcast.sources.storage import StoragePath
from fleetcast.workspace import release_shuffles

NUM_FOLDS = 5
FOLD_SEED = 42
# Each device type gets its own models; a higher cardinality means the column is not a real type.
MAX_SEGMENTS = 10_000
MAX_CONCURRENT_ROWS_SETTING = "spark.fleetcast.trainingRowsAtOnce"

_METADATA_FILE = "description.json"
_PARTITION_COLUMNS = ["device_type", "period", "fold"]
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.compression.codec.zstd.level": 1,
}


@dataclass(frozen=True)
class Segment:
    """Count and row ID range of one device type's labelled training rows."""

    labelled_rows: int
    first_row_id: int
    last_row_id: int


def max_concurrent_rows(spark: SparkSession) -> int:
    """Return the maximum total number of rows that concurrent fits may cache."""
    default = MAX_TASK_ROWS * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(MAX_CONCURRENT_ROWS_SETTING, str(default)))


def training_labels(readings: DataFrame) -> DataFrame:
    """Return the labelled training readings with a non-null device type."""
    return drop_null_device_types(labelled_rows(train_rows(readings)))


def find_segments(census: ReadingStats) -> dict[int, Segment]:
    """Return the device types with enough labels for a model (one per fold), largest first."""
    segment_rows = (
        drop_null_device_types(census.labels_per("device_type"))
        .drop("use")
        .filter(F.col("labelled_rows") >= NUM_FOLDS)
        .orderBy(F.desc("labelled_rows"), "device_type")
        .take(MAX_SEGMENTS + 1)
    )
    if len(segment_rows) > MAX_SEGMENTS:
        raise ValueError(
            f"device_type has more than {MAX_SEGMENTS} values to fit models for"
        )
    return {device_type: Segment(*stats) for device_type, *stats in segment_rows}


def fold_index(is_first: Column, is_last: Column, seed: int = FOLD_SEED) -> Column:
    """Compute a reading's fold by hashing its ID, which needs no shuffle and ignores row order.

    The first and last row of each type are pinned to different folds. Otherwise a very small type
    could hash entirely into one fold and leave that fold's model with no training data.
    """
    hashed_fold = F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(NUM_FOLDS)).cast(
        "int"
    )
    return F.when(is_first, 0).when(is_last, 1).otherwise(hashed_fold)


def assign_folds(readings: DataFrame, seed: int = FOLD_SEED) -> DataFrame:
    """Return :func:`training_labels` with a ``fold`` column, for any number of device types."""
    labels = training_labels(readings)
    has_enough_labels = F.count("*") >= NUM_FOLDS
    id_bounds = labels.groupBy("device_type").agg(
        F.when(has_enough_labels, F.min("row_id")).alias("_first"),
        F.when(has_enough_labels, F.max("row_id")).alias("_last"),
    )
    fold = fold_index(F.expr("row_id = _first"), F.expr("row_id = _last"), seed)
    return join_stats(labels, id_bounds, "device_type").select(
        *labels.columns, fold.alias("fold")
    )


@dataclass(frozen=True)
class TrainingSet:
    """The labelled training rows and the future rows of all modelled types, on shared storage.

    Training makes thousands of passes, so the features are written once, partitioned by type,
    period and fold. Losing an executor then costs a re-read rather than recomputing the features,
    and partition pruning lets each model read only the rows it scores.
    """

    rows: DataFrame
    features: tuple[str, ...]
    segments: Mapping[int, Segment]
    head_start: Mapping[int, Sequence[GBTRegressionModel]] = field(default_factory=dict)
    """Warm-start models per type; new models fit the residual of their summed predictions."""
    held: Mapping[int, DataFrame] = field(default_factory=dict)
    """Labelled rows per type, cached on the executors by :meth:`holding`."""

    @classmethod
    def write(
        cls,
        features_df: DataFrame,
        features: Sequence[str],
        segments: Mapping[int, Segment],
        path: str,
        scoring_periods: Sequence[str] = FUTURE_PERIODS,
    ) -> TrainingSet:
        """Write the rows needed for training and scoring to the new directory ``path``.

        These are the labelled training rows and the rows in ``scoring_periods``.
        """
        is_needed = (is_train() & F.col("x2").isNotNull()) | F.col("period").isin(
            list(scoring_periods)
        )
        is_first = F.col("row_id").isin(
            [segment.first_row_id for segment in segments.values()]
        )
        is_last = F.col("row_id").isin(
            [segment.last_row_id for segment in segments.values()]
        )
        df = features_df.filter(
            is_needed & F.col("device_type").isin(list(segments))
        ).select(
            *(name for name in features_df.columns if name not in features),
            F.when(is_train(), fold_index(is_first, is_last)).alias("fold"),
            sanitize_features(features),
            "device_type",
        )
        # Features are most compact as one array during the sort, but as separate columns in
        # Parquet, since many have low cardinality or are constant per device.
        feature_exprs = (
            f"{FEATURES}[{i}] AS {name}"
            for i, name in enumerate(_stored_feature_names(features))
        )
        df = (
            df.sortWithinPartitions(*_PARTITION_COLUMNS)
            .selectExpr("*", *feature_exprs)
            .drop(FEATURES)
        )
        writer = df.write.options(**_PARQUET_OPTIONS)
        with unless_set(features_df.sparkSession, WIDE_ROW_SETTINGS):
            writer.parquet(f"{path}/rows", partitionBy=_PARTITION_COLUMNS)
        metadata = {
            "features": list(features),
            "segments": {key: asdict(segment) for key, segment in segments.items()},
            "schema": df.schema.jsonValue(),
        }
        (StoragePath(features_df.sparkSession, path) / _METADATA_FILE).write_text(
            json.dumps(metadata)
        )
        return cls.read(features_df.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TrainingSet:
        metadata = json.loads((StoragePath(spark, path) / _METADATA_FILE).read_text())
        df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
            f"{path}/rows"
        )
        feature_cols = _stored_feature_names(metadata["features"])
        return cls(
            df.selectExpr("*", f"array({', '.join(feature_cols)}) AS {FEATURES}").drop(
                *feature_cols
            ),
            tuple(metadata["features"]),
            {int(key): Segment(**stats) for key, stats in metadata["segments"].items()},
        )

    @classmethod
    def find(cls, spark: SparkSession, parent_dir: str) -> TrainingSet | None:
        """Load a fully written training set directly under ``parent_dir``, if one exists."""
        metadata_paths = StoragePath(spark, parent_dir).glob(f"*/{_METADATA_FILE}")
        return (
            cls.read(spark, metadata_paths[0].removesuffix(_METADATA_FILE))
            if metadata_paths
            else None
        )

    def groups(self, device_types: Iterable[int]) -> list[list[int]]:
        """Batch types up to :func:`max_concurrent_rows` rows; a larger type gets its own batch."""
        batches, remaining_capacity = [], 0
        for device_type in device_types:
            size = self.segments[device_type].labelled_rows
            if size > remaining_capacity:
                batches.append([])
                remaining_capacity = max_concurrent_rows(self.rows.sparkSession)
            batches[-1].append(device_type)
            remaining_capacity -= size
        return batches

    @contextmanager
    def holding(self, device_types: Iterable[int]) -> Iterator[TrainingSet]:
        """Yield a copy with the given types' labelled rows shuffled once and cached until exit."""
        spark = self.rows.sparkSession
        uncached_types = [key for key in device_types if key not in self.held]
        total_rows = sum(segment.labelled_rows for segment in self.segments.values())
        if uncached_types and total_rows > max_concurrent_rows(spark):
            release_shuffles(spark)
        # Unlike the default, this storage level is serialized, so PySpark compresses the data.
        cached = {
            key: self._laid_out(key).persist(StorageLevel.MEMORY_AND_DISK)
            for key in uncached_types
        }
        cached.update(self.held)
        try:
            yield replace(self, held=cached)
        finally:
            for key in uncached_types:
                cached.pop(key).unpersist(blocking=True)

    def learner_input(self, device_type: int) -> DataFrame:
        """Return a type's training rows, subtracting any warm-start predictions from the label."""
        df = (
            self.held[device_type]
            if device_type in self.held
            else self._laid_out(device_type)
        )
        for model in self.head_start.get(device_type, ()):
            scored = predict(model, df)
            df = scored.withColumn("x2", scored.x2 - scored.prediction).drop(
                "prediction"
            )
        return df

    def _laid_out(self, device_type: int) -> DataFrame:
        df = filter_by_device_type(train_rows(self.rows), device_type)
        df = df.drop("device_id", "device_type", "period")
        return repartition_for_training(
            df, ["row_id"], self.segments[device_type].labelled_rows
        )


def _stored_feature_names(features: Sequence[str]) -> list[str]:
    return [f"feature_{name}" for name in features]
