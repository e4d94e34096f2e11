"""Spark session setup and tuning, with helpers for running independent actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 2
_listing_lock = threading.Lock()

# These settings tune Spark for the workload and do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    _LISTING_PARALLELISM_CONF: "32",
    # Late rows are never dropped, so aggregation state never expires and must be kept off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = RECOMMENDED_SETTINGS | dict(settings or {})
    return (
        SparkSession.builder.appName("petrilake")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism to a few tasks per core, unless already configured.

    By default Spark launches a task per directory, which costs far more than listing a small one.
    """
    with _listing_lock:
        if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
            num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
            spark.conf.set(_LISTING_PARALLELISM_CONF, num_tasks)
            try:
                yield
            finally:
                spark.conf.unset(_LISTING_PARALLELISM_CONF)
            return
    yield


def prefetch(spark: SparkSession, items: Iterable[Item]) -> Iterator[Item]:
    """Yield items in order while prefetching the next one in a background thread."""
    iterator, sentinel = iter(items), object()
    fetch_next = inheritable_thread_target(spark)(lambda: next(iterator, sentinel))
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(fetch_next)
        while (item := future.result()) is not sentinel:
            future = pool.submit(fetch_next)
            yield item


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on all items concurrently so that straggler tasks do not leave executors idle.

    Waits for every action to finish, then raises the first failure in input order, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
