"""Spark session setup and parallelism helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 10
LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # If a lookup table exceeds the broadcast threshold, split skewed join partitions even at the cost of a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression takes longer than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles several hundred stages. With the default of 100, every micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results don't depend on these settings, so any other session works too."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for jobs started inside the ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Limit file listing to one task per core, unless already configured. By default, Spark starts one per folder."""
    if spark.conf.get(LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work. Return large scans unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores) if 0 < 2 * df.rdd.getNumPartitions() <= n_cores else df
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark jobs concurrently, so that small ones don't leave the cluster idle.

    Returns their results in submission order. An exception is raised only after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
