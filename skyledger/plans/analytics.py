"""Time series analyses and aggregations over the latest version of each city-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import series, summaries
from skyledger.sources.datasets import (
    read_hours,
    read_observations,
    read_series,
    sized_by_observations,
)


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each city's hourly series."""
    return series.missing_hour_gaps(read_observations(spark, data_dir))


@sized_by_observations
def interpolate_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular hourly temperature series for each city, interpolating gaps of up to six hours."""
    return series.interpolate_temperature(read_series(spark, data_dir, "temperature_c"))


@sized_by_observations
def stuck_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six hours or more in which a city's temperature is constant, which suggests a stale feed."""
    return series.stuck_temperature_runs(read_series(spark, data_dir, "temperature_c"))


@sized_by_observations
def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-hour temperature spikes of more than 10 degrees, which suggest a bad reading."""
    return series.temperature_spikes(read_series(spark, data_dir, "temperature_c"))


@sized_by_observations
def heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's continuous periods of dangerous heat."""
    return series.heat_spells(read_series(spark, data_dir, "apparent_temperature_c"))


@sized_by_observations
def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rainy hours into events, with total rainfall, peak rainfall and the gap since the previous event."""
    return series.rain_events(read_series(spark, data_dir, "precipitation"))


@sized_by_observations
def peak_rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's peak rainfall over rolling 3-, 24- and 72-hour windows."""
    return series.peak_rolling_rainfall(read_series(spark, data_dir, "precipitation"))


@sized_by_observations
def daily_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily temperature with its baseline from the preceding week."""
    return series.daily_temperature_anomalies(
        read_hours(spark, data_dir, "date", "temperature_c")
    )


@sized_by_observations
def deduplicated_rainfall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by deduplicated rainfall, and report how much duplicate loads inflate the totals."""
    return summaries.deduplicated_rainfall_ranking(read_observations(spark, data_dir))


@sized_by_observations
def weekly_rainfall_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by weekly rainfall, with the week-over-week change in rank."""
    return summaries.weekly_rainfall_ranks(
        read_hours(spark, data_dir, "date", "precipitation")
    )


@sized_by_observations
def hottest_hours_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's 20 hottest distinct hours, so that neither one city nor duplicate loads dominate."""
    columns = (
        "temperature_c",
        "apparent_temperature_c",
        "relative_humidity_pct",
        "heat_index_category",
    )
    return summaries.hottest_hours_per_city(read_hours(spark, data_dir, *columns))


@sized_by_observations
def most_comfortable_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hours of the day that are most often comfortable and dry in each city, for scheduling."""
    hours = read_hours(
        spark, data_dir, "hour_of_day", "apparent_temperature_c", "is_rainy_hour"
    )
    return summaries.most_comfortable_hours(hours)


@sized_by_observations
def dominant_daily_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant and the most severe weather condition for each city-day."""
    hours = read_hours(
        spark, data_dir, "date", "wmo_weather_code", "weather_description"
    )
    return summaries.dominant_daily_condition(hours)


@sized_by_observations
def country_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather by country and month, with subtotals and a grand total."""
    hours = read_hours(
        spark,
        data_dir,
        "date",
        "country",
        "temperature_c",
        "apparent_temperature_c",
        "is_rainy_hour",
    )
    return summaries.country_month_rollup(hours)


@sized_by_observations
def wind_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each city's hour counts by wind band, and add its exact median and high wind speeds."""
    return summaries.wind_distribution(read_hours(spark, data_dir, "windspeed_kmh"))
