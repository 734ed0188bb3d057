"""Helpers for running independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

import operator
import statistics
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from fractions import Fraction
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``jobs`` concurrently, in the caller's job group, and return their results in order.

    If a job fails, its exception is raised once the running jobs have finished; queued jobs are cancelled.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        return list(
            pool.map(operator.call, map(inheritable_thread_target(spark), jobs))
        )


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory across all executors, including memory already in use."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # Assume equally sized executors. The list includes the driver, which caches data only in local mode.
    return statistics.median_low(storage_bytes or [0]) * max(1, len(storage_bytes) - 1)


class WeightedSemaphore:
    """A semaphore that lets threads acquire fractions of a shared resource, such as storage memory."""

    def __init__(self) -> None:
        self._free = Fraction(1)
        self._changed = threading.Condition()

    @contextmanager
    def taking(self, weight: Fraction) -> Iterator[None]:
        """Block until ``weight`` is available and hold it until exit. A job that exceeds total capacity runs alone."""
        weight = min(weight, 1)
        with self._changed:
            self._changed.wait_for(lambda: self._free >= weight)
            self._free -= weight
        try:
            yield
        finally:
            with self._changed:
                self._free += weight
                self._changed.notify_all()
