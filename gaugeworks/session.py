"""Recommended Spark session settings and session helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings are for performance and housekeeping only; no job requires them.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a task write a few rows to a second partition directory without sorting all its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # An ingestion run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # An executor and its Python worker each hold several copies of an Arrow batch off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**21),
    # With ICU, each executor's first `lower` or `upper` stalls its tasks for seconds. The JVM's
    # case mappings work just as well, except for letters newer than its Unicode version.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "gaugeworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising the first error in argument order.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
    return [future.result() for future in futures]
