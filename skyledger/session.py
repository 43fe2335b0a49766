"""Spark session setup and configuration helpers.

Every job also runs in a default session: these settings affect performance, never results.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_STARTUP_CONFIG = {
    # Checksum files would double the cost of each small write.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
}

_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Weather data compresses to a few bytes per row, so even small files and shuffles benefit from parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.files.maxPartitionBytes": "32m",
}
_LOCAL_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}

# Adaptive execution can coalesce shuffle partitions but not add more, so start with a high count on a cluster.
_CLUSTER_PARTITIONS_PER_CORE = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, preserving any SQL settings from ``settings`` or the cluster configuration."""
    local_config = (
        _LOCAL_STARTUP_CONFIG if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("skyledger").config(
        map={**_STARTUP_CONFIG, **local_config, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()

    cores = spark.sparkContext.defaultParallelism
    if spark.sparkContext.master.startswith("local"):
        partition_config = {
            **_LOCAL_DEFAULTS,
            "spark.sql.shuffle.partitions": str(cores),
        }
    else:
        partition_config = {
            "spark.sql.shuffle.partitions": str(
                max(200, _CLUSTER_PARTITIONS_PER_CORE * cores)
            )
        }
    for key, value in get_missing_defaults(
        spark, {**_DEFAULTS, **partition_config}
    ).items():
        spark.conf.set(key, value)
    return spark


def get_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def runs_on_executors(function: Callable) -> Callable:
    """Register the function's module to be pickled by value, so executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def get_setting(spark: SparkSession, name: str) -> str | None:
    """The value of the session setting ``spark.skyledger.<name>``, if it is set."""
    return spark.conf.get(f"spark.skyledger.{name}", None)
