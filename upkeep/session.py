"""SparkSession defaults and helpers for running independent job steps concurrently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from functools import cache
from threading import Lock, RLock
from typing import Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from upkeep.sources.tables import create_literal_df

T = TypeVar("T")

log = logging.getLogger(__name__)

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
_SETTING_LOCKS: dict[tuple[int, str], RLock] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("upkeep").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A per-key lock stops other threads from restoring it too early."""
    with _SETTING_LOCKS.setdefault((spark._jsparkSession.hashCode(), key), RLock()):
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class StepResults(Generic[T]):
    """Return values of successful steps and exceptions of failed steps, keyed by step name."""

    results: dict[str, T]
    errors: dict[str, BaseException]

    def error_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, f"{type(error).__name__}: {error}")
            for name, error in self.errors.items()
        ]
        return create_literal_df(spark, rows, "step string, error string")


def try_run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> StepResults[T]:
    """Run the steps as concurrent Spark jobs. Failures are logged and do not stop the other steps."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        thread_targets = {
            name: inheritable_thread_target(spark)(step) for name, step in steps.items()
        }
        futures = {
            name: pool.submit(copy_context().run, step)
            for name, step in thread_targets.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception() is not None
    }
    for name, error in errors.items():
        log.error("Step %s failed", name, exc_info=error)
    return StepResults(
        {
            name: future.result()
            for name, future in futures.items()
            if name not in errors
        },
        errors,
    )


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run the steps as concurrent Spark jobs and raise the first error, if any, once all have finished."""
    step_results = try_run_concurrently(spark, steps)
    if step_results.errors:
        raise next(iter(step_results.errors.values()))
    return step_results.results


def run_once(step: Callable[[], T]) -> Callable[[], T]:
    """Memoize `step` across threads: the first caller runs it and the others wait for the cached result."""
    lock, cached_step = Lock(), cache(step)

    def wrapper() -> T:
        with lock:
            return cached_step()

    return wrapper
