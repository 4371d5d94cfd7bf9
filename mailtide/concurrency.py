"""Submit independent Spark jobs concurrently so that short jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 12


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to each item in threads that inherit the job group, preserving order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def flat_map_concurrently(
    spark: SparkSession, func: Callable[[Item], Iterable[Result]], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and flatten the results in input order."""
    nested_results = map_concurrently(spark, lambda item: list(func(item)), items)
    return [result for results in nested_results for result in results]


@contextmanager
def in_background(
    spark: SparkSession, work: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``work`` in a background thread. On exit, wait for it and propagate any exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(work))
        yield future
        future.result()


def prefetch(spark: SparkSession, items: Iterator[Item]) -> Iterator[Item]:
    """Yield each item while prefetching the next one in a background thread."""
    sentinel = object()
    fetch_next = inheritable_thread_target(spark)(lambda: next(items, sentinel))
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(fetch_next)
        while (item := future.result()) is not sentinel:
            future = pool.submit(fetch_next)
            yield item
