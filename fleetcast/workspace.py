"""Manage intermediate results on shared storage that survives executor loss."""

from __future__ import annotations

import gc
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetcast.sources.storage import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="fleetcast-")
            StoragePath(spark, checkpoint_dir).delete_on_exit()
        if not (active_dir and StoragePath(spark, checkpoint_dir).contains(active_dir)):
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger cleanup of the shuffle files of unreferenced DataFrames.

    Spark detects them only during garbage collection, which rarely runs on a lightly loaded driver.
    """
    gc.collect()
    spark._jvm.System.gc()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a temporary directory on shared storage that is deleted when the application exits."""
    temp_dir = (
        StoragePath(spark, get_checkpoint_dir(spark)) / f"{purpose}-{uuid.uuid4().hex}"
    )
    temp_dir.make_folder()
    temp_dir.delete_on_exit()
    return str(temp_dir)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory on shared storage and delete it when the block exits."""
    temp_dir = create_temp_dir(spark, purpose)
    try:
        yield temp_dir
    finally:
        StoragePath(spark, temp_dir).delete()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a block. Lineage is preserved, so lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
