"""Helpers for jobs that run multiple Spark actions on the same DataFrame."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Each Python thread holds a JVM connection, so share one thread pool across all triggers.
_BACKGROUND_EXECUTOR = ThreadPoolExecutor(thread_name_prefix="reviewtally")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the `with` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def concurrently(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a `submit(func, *args)` function that runs `func` in a background thread.

    Small writes are I/O-bound, so independent ones benefit from running concurrently. On exit, waits
    for all submitted calls to finish and raises if any of them failed.
    """
    futures = []

    def submit(func: Callable, *args) -> None:
        futures.append(
            _BACKGROUND_EXECUTOR.submit(inheritable_thread_target(spark)(func), *args)
        )

    try:
        yield submit
    finally:
        wait(futures)
    for future in futures:
        future.result()
