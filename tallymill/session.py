"""Spark session configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# By default, AQE skips skew join optimisation when the next operator could reuse the join's
# partitioning, and on a small cluster it fails to detect even a key with a third of the rows.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

_JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing each expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_job_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for command-line jobs. `settings` override the defaults."""
    conf = _JOB_SETTINGS | dict(settings or {})
    spark = SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
    enable_skew_join_optimization(spark)
    return spark


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Apply the skew join defaults. `create_job_session` and `read_table` do this for every job."""
    set_default_conf(spark, SKEW_JOIN_SETTINGS)


def set_default_conf(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting unless it is already set explicitly on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 16,
) -> list[Result]:
    """Run `action` on each item in up to `at_once` threads, so the Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
