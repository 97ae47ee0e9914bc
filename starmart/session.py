"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

# These settings do not affect query results.
JOIN_SETTINGS = {
    # Split skewed join partitions, even if that introduces an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use low thresholds: Spark measures compressed size, and rows with one hot key compress well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Prefer shuffled hash join to sort-merge when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Spark 4.1 plans no shuffle after a union of co-partitioned tables, but may still concatenate
    # their partitions at runtime. The next join then fails on mismatched partition counts.
    "spark.sql.unionOutputPartitioning": "false",
}

# A refresh runs many short stages. These settings reuse generated code across stages and streaming
# runs, and avoid the overhead of capturing a call site for every column expression.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a few years of monthly partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the library defaults."""
    builder = SparkSession.builder.appName("starmart")
    return configure_session(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def configure_session(
    spark: SparkSession, extra_settings: dict[str, str] | None = None
) -> SparkSession:
    """Apply the join settings and ``extra_settings``, skipping keys already set on the session.

    Only entry points call this. Call it yourself when using the operators in your own session.
    """
    for key, value in (JOIN_SETTINGS | (extra_settings or {})).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def map_concurrently(
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> list[R]:
    """Run ``job`` on all inputs concurrently so that small tables don't leave the cluster idle.

    Jobs inherit the caller's context variables, job group and scheduler pool. All jobs finish
    before any exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in inputs
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], R]) -> list[R]:
    """Run the given jobs concurrently and return their results in submission order."""
    return map_concurrently(spark, lambda job: job(), jobs)
