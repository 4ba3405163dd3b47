"""Spark session setup for the CLI, and helpers for sharing a session between concurrent jobs."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Active overrides: (session, config key) -> (reference count, original value).
_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_conf_overrides_lock = threading.Lock()

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution handles skewed join keys and controls output file sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The same plans recur across lists, days and micro-batches; the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Both the JVM and Python buffer batches, and Python workers do not release allocated memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20),
    # Recording Python call sites costs several calls to the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured with `SETTINGS`. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("reelhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    All steps run to completion before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def in_background(
    spark: SparkSession, step: Callable[..., object], *args
) -> Iterator[None]:
    """Run a step in a background thread and wait for it when the context exits."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step), *args)
        yield
        future.result()


@contextmanager
def switched_on(spark: SparkSession, key: str, value: str = "true") -> Iterator[None]:
    """Override a Spark config, restoring it when the last context using it in any thread exits."""
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get(
            (spark, key), (0, spark.conf.get(key))
        )
        _conf_overrides[spark, key] = ref_count + 1, original_value
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop((spark, key))
            if ref_count > 1:
                _conf_overrides[spark, key] = ref_count - 1, original_value
            else:
                spark.conf.set(key, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files as soon as it finishes.

    By default they remain until garbage collection, so they accumulate in multi-step jobs.
    """
    return switched_on(spark, _SHUFFLE_CLEANUP_KEY)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which parallel file listing uses one task per core.

    The default is one task per path, where task startup takes far longer than the listing itself.
    """
    return switched_on(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    )
