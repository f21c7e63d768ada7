"""Helpers for intermediate tables on shared storage, deterministic folds and bounded sampling."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.session import unless_set
from fleetcast.sources.storage import StoragePath
from fleetcast.workspace import create_temp_dir

MAX_CATEGORIES = 1000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``df`` as compressed Parquet on shared storage and read it back.

    Without a ``folder``, the table is kept until the application ends. Its shuffle files are
    cleaned up immediately. When two materialized tables are joined, adaptive query execution splits
    skewed partitions, which it cannot do if either side comes directly from an aggregation.
    """
    spark = df.sparkSession
    path = f"{folder or create_temp_dir(spark, 'table')}/{uuid.uuid4().hex}"
    with unless_set(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed table from ``folder``, or materialize the result of ``compute`` there.

    Each attempt writes to its own subdirectory, so an interrupted run's output is never read.
    """
    if success_markers := StoragePath(spark, folder).glob("*/_SUCCESS"):
        return spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
    return store(compute(), folder)


def file_metadata_digest(df: DataFrame) -> str:
    """Hash a table's file paths, sizes and modification times without reading any data columns."""
    metadata = df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata.file_path, metadata.file_size, metadata.file_modification_time
    )
    (digest,) = (
        df.select(file_hash.alias("stamp")).distinct().agg(F.bit_xor("stamp")).first()
    )
    return f"{(digest or 0) % 2**64:016x}"


def require_new_output(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists, before running an expensive job."""
    if StoragePath(spark, path).exists():
        raise FileExistsError(f"{path} exists already")


def row_key(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a non-null composite key from the id and text hash that sorts null ids last.

    The key is cast to its stored type up front to avoid an implicit cast and extra shuffle in joins.
    """
    key = F.struct(F.isnull(id_col), id_col, F.xxhash64(text_col))
    id_type = docs.schema[id_col].dataType.simpleString()
    return key.cast(f"struct<unnamed:boolean,id:{id_type},content:bigint>")


def in_fold(id_col: str, fold: int, n_folds: int = 5) -> Column:
    """Check if the id string's CRC-32 modulo ``n_folds`` equals ``fold``; false for null ids."""
    return (F.crc32(F.col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def deterministic_uniform(salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) determined only by ``salt`` and ``key_cols``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), *key_cols), 11) / float(2**53)


def sampling_key(
    id_col: str = "doc_id", text_col: str = "text"
) -> tuple[Column, Column]:
    """Return a document's sampling key: its id, plus its text if the id is null.

    Sampling by id alone would include or exclude all documents with null ids together.
    """
    return F.col(id_col), F.when(F.isnull(id_col), F.col(text_col))


def count_by_category(df: DataFrame, category: Column | str) -> dict:
    """Count rows per category, raising if there are more than ``MAX_CATEGORIES`` categories."""
    counts = dict(df.groupBy(category).count().limit(MAX_CATEGORIES + 1).collect())
    if len(counts) > MAX_CATEGORIES:
        raise ValueError(f"{category} has more than {MAX_CATEGORIES} different values")
    return counts


def bounded_sample(
    df: DataFrame,
    limit: int,
    key_cols: Sequence[Column | str],
    population: Column | int,
    add_features: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Sample up to ``limit`` rows by hashing ``key_cols``, returning all rows if within the limit.

    ``population`` is the row count, or a column of counts for weighted sampling. Most rows outside
    the sample are filtered out map-side, and ``add_features`` runs on the rest before the shuffle
    so that long texts need not be shuffled.
    """
    ranked = df.withColumn(
        "_place", deterministic_uniform("sample", *key_cols) * population
    )
    candidates = ranked.filter(F.col("_place") < 1.1 * limit + 30)
    return add_features(candidates).orderBy("_place").limit(limit).drop("_place")
