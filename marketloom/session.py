"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.executorEnv.TZ": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "marketloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from ``spark-submit`` or ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    set_jvm_zone(spark, "UTC")
    return spark


def set_jvm_zone(spark: SparkSession, zone_id: str) -> None:
    """Set the JVM default time zone. JDBC uses it to convert timestamps, and only UTC preserves every value."""
    timezone_class = spark._jvm.java.util.TimeZone
    timezone_class.setDefault(timezone_class.getTimeZone(zone_id))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def in_parallel(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` for each item concurrently, so that small jobs don't leave the cluster idle.

    The first exception, in item order, is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
