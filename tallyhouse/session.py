"""SparkSession setup and concurrent execution of independent jobs within a session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # A skewed task with a third of a join's data costs more than an extra shuffle to split it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Order lines compress so well that even a file of a few megabytes is worth several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # A merge or micro-batch runs more distinct plans than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Short jobs spend much of their time recording each column's call site and formatting plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the project defaults, overridden by ``settings``.

    The master URL and resource sizing come from ``settings`` or spark-submit.
    """
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on all items concurrently, so that small tables don't wait for large ones.

    Intended for a small number of items, as it uses up to one thread each. Waits for every job to
    finish before returning or raising the first error.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
