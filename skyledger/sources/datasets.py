"""Readers for the Parquet datasets in a data directory, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators.sizing import (
    repartition_by_key,
    target_parallelism,
    task_count,
)
from skyledger.operators.versions import newest_versions
from skyledger.scratch import materialize

Job = Callable[..., DataFrame]

DATASETS = {
    "fetch_runs": schemas.RUN_SCHEMA,
    "geocode_responses": schemas.ATTEMPT_SCHEMA,
    "weather_responses": schemas.ATTEMPT_SCHEMA,
    "known_cities": schemas.KNOWN_CITY_SCHEMA,
    "raw_records": schemas.BATCHED_RECORD_SCHEMA,
    "record_lines": schemas.RECORD_LINE_SCHEMA,
    "preview_lines": schemas.PREVIEW_LINE_SCHEMA,
    "hourly_observations": schemas.OBSERVATION_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to a dataset's file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset's declared columns. Missing columns raise an error instead of being filled with nulls."""
    columns = DATASETS[name].fieldNames()
    df = spark.read.parquet(dataset_path(data_dir, name))
    schemas.require_columns(df, columns)
    return df if df.columns == columns else df.select(*columns)


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored observations in table column order, without deduplicating."""
    return read_dataset(spark, data_dir, "hourly_observations")


def read_hours(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the key and ``columns`` from the latest version of each stored city-hour."""
    return newest_versions(read_observations(spark, data_dir), *columns)


def read_series(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Like ``read_hours``, but partitioned by city for window functions. The partition count scales with row count."""
    observations = read_observations(spark, data_dir)
    return repartition_by_key(
        newest_versions(observations, *columns), ["city"], task_count(observations)
    )


def observation_parallelism(
    spark: SparkSession, data_dir: str
) -> AbstractContextManager[None]:
    """Scale scan and shuffle parallelism inside a ``with`` block to the number of stored observations."""
    return target_parallelism(spark, task_count(read_observations(spark, data_dir)))


def sized_by_observations(job: Job) -> Job:
    """Like ``observation_parallelism``, but as a decorator for a whole job.

    Spark sizes scans and shuffles at execution time, so for a large table the result is materialized to a
    scratch table while the settings still apply.
    """

    @wraps(job)
    def wrapper(
        spark: SparkSession, data_dir: str, *args: object, **kwargs: object
    ) -> DataFrame:
        num_tasks = task_count(read_observations(spark, data_dir))
        with target_parallelism(spark, num_tasks):
            result = job(spark, data_dir, *args, **kwargs)
            return materialize(result) if num_tasks else result

    return wrapper


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw hourly records that have been fetched but not yet cleaned and loaded."""
    return read_dataset(spark, data_dir, "raw_records")
