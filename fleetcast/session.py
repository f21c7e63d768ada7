"""Spark session creation and configuration defaults."""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Number of feature rows that fit in one core's share of memory during sorting or training.
MAX_TASK_ROWS = 250_000

# The JVM does not JIT-compile methods above this size. Whole-stage codegen would generate such a
# method for a wide feature table, at several times the cost per row.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# For tasks that sort every row they scan. Readings expand to about 15x their Parquet size during
# a sort, so Spark's default 128 MB input partition would grow to gigabytes.
SORTED_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

_DEFAULTS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for each expression slows plan construction for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active :func:`unless_set` contexts using each (session, config key) pair.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def create_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("fleetcast").config(
        map={**_DEFAULTS, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the library uses to size its tasks."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_wide_row_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count needed for at most ``MAX_TASK_ROWS`` rows per task.

    The result is rounded up to a multiple of the shuffle partition count.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    return shuffle_partitions * math.ceil(
        row_count / (shuffle_partitions * MAX_TASK_ROWS)
    )


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads; a setting is unset when the last context using it exits.
    """
    acquired_keys = []
    try:
        with _setting_ref_counts_lock:
            for key, value in settings.items():
                if not _setting_ref_counts[spark, key]:
                    if spark.conf.get(key, None) is not None:
                        continue
                    spark.conf.set(key, value)
                _setting_ref_counts[spark, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in acquired_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
