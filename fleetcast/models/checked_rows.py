"""Cache validated training data so that MLlib does not repeat its input validation."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from math import inf

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One DataFrame per active reference; semantically equal ones share a single Spark cache entry.
_cache_refs: list[DataFrame] = []
_cache_refs_lock = threading.Lock()


class ValidatedRowsCache:
    """Keeps the validated rows of the most recently started fit cached for reuse by the next.

    They are released before any other rows are computed, so sequential fits cache only one copy.
    """

    def __init__(self) -> None:
        self._table: DataFrame | None = None

    def keep(self, df: DataFrame | None) -> None:
        """Cache ``df`` and release the previous DataFrame."""
        if df is not None:
            _acquire_cache(df)
        with _cache_refs_lock:
            previous, self._table = self._table, df
        if previous is not None:
            _release_cache(previous)

    def close(self) -> None:
        self.keep(None)


@contextmanager
def checked_once(
    rows: DataFrame,
    label: str,
    features: str,
    weight: str | None,
    latest: ValidatedRowsCache | None = None,
) -> Iterator[None]:
    """Share one validation pass among all regressors fitted on ``rows`` within this context.

    A fit scans its input three times, and each time MLlib validates every value in interpreted
    code. Spark serves matching query plans from the cache, so the same checks are replicated and
    cached here. If MLlib's expressions differ, the cache stays empty and it validates as usual.
    """
    validated = _validate_rows(rows, label, features, weight)
    _acquire_cache(validated)
    try:
        if latest:
            latest.keep(validated)
        yield
    finally:
        _release_cache(validated)


def _acquire_cache(df: DataFrame) -> None:
    with _cache_refs_lock:
        if not any(map(df.sameSemantics, _cache_refs)):
            df.persist(StorageLevel.MEMORY_AND_DISK)
        _cache_refs.append(df)


def _release_cache(df: DataFrame) -> None:
    with _cache_refs_lock:
        _cache_refs.remove(df)
        if not any(map(df.sameSemantics, _cache_refs)):
            df.unpersist()


def _validate_rows(
    rows: DataFrame, label: str, features: str, weight: str | None
) -> DataFrame:
    for col_name in filter(None, (label, weight)):
        rows = rows.withColumn(col_name, F.col(col_name).cast("double"))
    weights = _validate_weight(weight) if weight else F.lit(1.0)
    return rows.select(_validate_label(label), weights, _validate_vector(features))


def _validate_label(col_name: str) -> Column:
    label = F.col(col_name).cast("double")
    is_infinite = (label == -inf) | (label == inf)
    return (
        F.when(
            label.isNull() | label.isNaN(),
            F.raise_error("Labels MUST NOT be Null or NaN"),
        )
        .when(is_infinite, _validation_error("Labels MUST NOT be Infinity", label))
        .otherwise(label)
    )


def _validate_weight(col_name: str) -> Column:
    weight = F.col(col_name).cast("double")
    is_invalid = (weight < 0) | (weight == inf)
    return (
        F.when(
            weight.isNull() | weight.isNaN(),
            F.raise_error("Weights MUST NOT be Null or NaN"),
        )
        .when(
            is_invalid,
            _validation_error("Weights MUST NOT be Negative or Infinity", weight),
        )
        .otherwise(weight)
    )


def _validate_vector(col_name: str) -> Column:
    vector = F.col(col_name)
    values = F.unwrap_udt(vector).getField("values")
    is_invalid = F.exists(
        values, lambda value: value.isNaN() | (value == -inf) | (value == inf)
    )
    return (
        F.when(vector.isNull(), F.raise_error("Vectors MUST NOT be Null"))
        .when(
            is_invalid,
            _validation_error("Vector values MUST NOT be NaN or Infinity", vector),
        )
        .otherwise(vector)
    )


def _validation_error(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"{message}, but got "), value.cast("string")))
