"""Geospatial analyses of the stored places and the weather around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.loading import derived
from skyledger.sources.datasets import read_observations
from skyledger.sources.tables import Warehouse
from skyledger.spatial import clusters, gridded, names, nearest, outliers


def ambiguous_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that map to multiple places, which the reports silently aggregate together."""
    return names.ambiguous_city_names(read_observations(spark, data_dir))


def nearest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each place's three nearest neighbours, to use as fallbacks when its own fetch fails."""
    return nearest.nearest_sites(read_observations(spark, data_dir))


def metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster places connected by hops of up to 20 km, so suburbs and re-geocoded cities can be reported together."""
    return clusters.metro_areas(read_observations(spark, data_dir))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rainy hours into systems connected by hops of up to 30 km and one hour."""
    return clusters.rain_systems(read_observations(spark, data_dir))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than 8 degrees from the median of the places within 50 km at the same hour."""
    return outliers.neighbour_temperature_check(read_observations(spark, data_dir))


def rekey_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey observations by place, splitting distant cities that share a name and merging respelled or moved ones."""
    return derived.rekey_by_place(
        Warehouse.trial(spark), read_observations(spark, data_dir)
    ).read()


def daily_weather_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily temperature and rain on a quarter-degree grid, for maps and locations that were never fetched."""
    return gridded.daily_weather_grid(read_observations(spark, data_dir))
