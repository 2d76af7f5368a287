"""Spark session setup. Jobs run on any session, regardless of its time zone or ANSI mode."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 4
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
CATALOG_SETTING = "spark.sql.catalogImplementation"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the statistics needed for predicate pushdown on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site costs several JVM calls per column expression in every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch can need more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shoptrail", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_hive_catalog_settings(metastore_dir: str | None = None) -> dict[str, str]:
    """Return the settings for a Hive catalog, which persists tables across sessions.

    If `metastore_dir` is set, use an embedded metastore in that local directory. It needs no server but supports only
    one process at a time. Otherwise, use the metastore in hive-site.xml, or the working directory without that file.
    """
    settings = {CATALOG_SETTING: "hive"}
    if metastore_dir:
        path = Path(metastore_dir).resolve()
        settings["spark.hadoop.javax.jdo.option.ConnectionURL"] = (
            f"jdbc:derby:{path}/metastore_db;create=true"
        )
    return settings


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or the default parallelism if it is unset in local mode."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_local_mode(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not explicitly set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
