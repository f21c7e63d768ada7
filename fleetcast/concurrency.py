"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENCY = 16

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENCY,
) -> list[Result]:
    """Run actions in a thread pool and return their results in input order.

    A sequence of short jobs underutilizes the cluster unless several sequences run concurrently.
    The threads inherit the caller's job group and scheduler pool.
    """
    pool = ThreadPoolExecutor(min(max(max_workers, 1), MAX_CONCURRENCY))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
