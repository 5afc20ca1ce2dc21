"""Spark session configuration, and helpers for concurrency, config overrides and caching."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    # Staging relies on ANSI casts to fail on values that do not fit the target type.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution handles skewed join keys and skewed table partitions by splitting them.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so very wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One pipeline run generates more classes than the default cache size of 100, so a backfill would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Trip tables are about 25% smaller than with Snappy, at little extra CPU cost.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tripmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SESSION_DEFAULTS`; master, memory and parallelism come from the cluster."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently, so that one job's straggler tasks overlap with the next job.

    Results are returned in the order of `actions`. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` within a `with` block. Lineage is kept, so partitions lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
