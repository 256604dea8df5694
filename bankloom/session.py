"""Spark session helpers and tuned settings. The jobs also run in sessions without these settings."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With over 2,000 shuffle partitions Spark records only the mean size of a task's blocks, which
    # hides a hot key from adaptive execution. This records accurate sizes for skewed blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat the same plans, so let them reuse cached generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The JVM does not JIT-compile methods above this size. Wide stages run faster as several
    # short methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, `spark-submit` or Spark's default sets it."""
    builder = SparkSession.builder.appName("bankloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, steps: Mapping[str, Callable]) -> dict:
    """Run a few independent steps concurrently, so small jobs use cores a large one leaves idle.

    Returns the results keyed by step name. All steps finish before the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        with_spark_context = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(with_spark_context(step)) for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
