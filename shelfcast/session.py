"""Spark session setup and parallelism helpers."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_JOBS = 12


def build_session(
    app_name: str = "shelfcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Master, memory and partition counts are left to the caller."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` across all cores before expensive per-row work.

    Spark sizes partitions by bytes, so it would otherwise use too few.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[R]:
    """Apply `func` to each item in a thread pool, so that their Spark jobs run concurrently on the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def build_concurrently(
    spark: SparkSession, builders: Mapping[str, Callable[[], R]]
) -> dict[str, R]:
    """Run independent builders concurrently and return their results under the same keys."""
    return dict(
        zip(builders, map_concurrently(spark, lambda build: build(), builders.values()))
    )
