"""Models fitted to the stored observations. Predictive models are trained on a subset and scored on held-out data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import literal
from skyledger.models import (
    apparent_temperature,
    climate,
    daily_cycle,
    next_day,
    outlook,
    rain_chance,
)
from skyledger.operators.sizing import target_parallelism, task_count
from skyledger.scratch import materialize, scratch_folder
from skyledger.sources.datasets import (
    read_hours,
    read_observations,
    read_series,
    sized_by_observations,
    observation_parallelism,
)

FIRST_TEST_DATE = date(2024, 1, 24)

_WEATHER_COLUMNS = (
    "temperature_c",
    "relative_humidity_pct",
    "windspeed_kmh",
    "precipitation",
    "is_rainy_hour",
)


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five climate types by temperature, humidity, wind and rain."""
    with observation_parallelism(spark, data_dir):
        return climate.climate_clusters(read_hours(spark, data_dir, *_WEATHER_COLUMNS))


@sized_by_observations
def diurnal_cycle_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each city's diurnal temperature cycle, and return its amplitude and peak time."""
    return daily_cycle.diurnal_cycle_fit(read_hours(spark, data_dir, "temperature_c"))


@sized_by_observations
def unusual_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank city-days by deviation from the city's typical diurnal cycle, with the main contributing factor."""
    return daily_cycle.unusual_weather_days(
        read_hours(spark, data_dir, *_WEATHER_COLUMNS)
    )


@sized_by_observations
def condition_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of each condition in each city 1, 6 and 24 hours after its latest stored hour."""
    return outlook.condition_outlook(
        read_series(spark, data_dir, "weather_description")
    )


def impute_apparent_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing apparent temperatures, and predict held-out hours for validation."""
    hours = read_hours(
        spark,
        data_dir,
        "temperature_c",
        "apparent_temperature_c",
        "relative_humidity_pct",
        "windspeed_kmh",
    )
    with observation_parallelism(spark, data_dir):
        samples = materialize(apparent_temperature.prepare_model_rows(hours))
    model_path = scratch_folder(spark, "apparent-temperature-model")
    apparent_temperature.train(samples, model_path)
    predictions = apparent_temperature.predict(
        samples.filter("row_role != 'train'"), model_path
    )
    return predictions.select(
        "city", "timestamp", "row_role", "apparent_temperature_c", "predicted_c"
    )


@sized_by_observations
def rain_next_hour(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_TEST_DATE
) -> DataFrame:
    """Predict hour-ahead rain probability from ``test_from`` onward, using a model trained on the earlier hours."""
    hours = read_hours(
        spark,
        data_dir,
        "precipitation",
        "is_rainy_hour",
        "wmo_weather_code",
        "relative_humidity_pct",
    )
    samples = materialize(rain_chance.build_rain_samples(hours))
    model_path = scratch_folder(spark, "rain-chance-model")
    test_filter = f"CAST(timestamp AS date) >= {literal(test_from)}"
    rain_chance.train(samples.filter(f"NOT {test_filter}"), model_path)
    return rain_chance.predict(samples.filter(test_filter), model_path)


def next_day_temperature(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_TEST_DATE
) -> DataFrame:
    """Return day-ahead temperature forecasts alongside actual values for the hours from ``test_from`` onward."""
    num_tasks = task_count(read_observations(spark, data_dir))
    samples = next_day.build_forecast_samples(
        read_hours(spark, data_dir, "temperature_c"), num_tasks
    )
    with target_parallelism(spark, num_tasks):
        labelled_samples = materialize(samples.filter("temperature_c IS NOT NULL"))
    test_samples = labelled_samples.filter(
        f"CAST(timestamp AS date) >= {literal(test_from)}"
    )
    return next_day.predict(
        test_samples, next_day.train(labelled_samples, before=test_from)
    )
