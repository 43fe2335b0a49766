"""Approximate aggregations for monitoring the observations table without the cost of exact queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.loading.derived import store_city_sketches
from skyledger.operators import sketches
from skyledger.sources.datasets import read_observations
from skyledger.sources.tables import Warehouse


def approx_feels_like_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper quantiles of each city's feels-like temperature."""
    return sketches.feels_like_quantiles(read_observations(spark, data_dir))


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of duplicate rows for each date."""
    return sketches.duplicate_rate(read_observations(spark, data_dir))


def approx_weekly_city_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many cities had data, and how many had rain, in each trailing week from stored daily sketches."""
    sketch_table = store_city_sketches(
        Warehouse.trial(spark), read_observations(spark, data_dir)
    )
    return sketches.trailing_city_coverage(sketch_table.read())


def approx_most_loaded_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: cities that account for about 1% or more of the stored rows, including re-runs."""
    return sketches.most_loaded_cities(read_observations(spark, data_dir))
