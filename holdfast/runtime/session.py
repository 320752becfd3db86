"""Spark session setup and helpers for running independent actions concurrently."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 4

# These do not affect results. The last two reduce trigger latency: a scoring batch generates more
# classes than the default codegen cache holds, and capturing call sites slows plan construction.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_CANCELLATION_MARKERS = (
    "SPARK_JOB_CANCELLED",
    "InterruptedException",
    "SparkContext was shut down",
    "SparkContext has been shutdown",
    "stopped SparkContext",
)


def build_session(app_name: str = "holdfast") -> SparkSession:
    """Build a session with `SESSION_SETTINGS`. ``spark-submit`` sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def is_cancellation(error: Exception) -> bool:
    """Return whether the error was caused by stopping the query or application."""
    return any(marker in str(error) for marker in _CANCELLATION_MARKERS)


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which limits how widely a hot key can be spread."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the ``wanted`` settings that are not already set on the session."""
    unset_keys = [key for key in wanted if not spark.conf.get(key, None)]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap listing tasks at the shuffle partition count instead of one per directory."""
    return default_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(num_shuffle_partitions(spark))}
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on each item concurrently to use cores that a single job would leave idle.

    All actions finish before the first failure is raised, so a retry never overlaps an in-flight
    write. Threads inherit the caller's job group, so cancelling the group cancels their jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def timed(action: Callable[[], Result]) -> tuple[Result, float]:
    """Run ``action`` and return its result and the elapsed time in seconds."""
    start_time = time.perf_counter()
    return action(), time.perf_counter() - start_time
