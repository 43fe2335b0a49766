"""The full cleaning pipeline, plus a plan for each step that shows its input alongside its output.

Use the step plans to trace how a stored value was derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cleaning
from skyledger.schemas import HOUR_KEY, MEASURES
from skyledger.sources.datasets import read_dataset, read_observations, read_raw_records
from skyledger.sources.text_lines import parse_preview_lines

_RECORD_KEY = ["batch_id", *HOUR_KEY]


def _cleaned_with_raw_measures(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    """Return cleaned records, preserving the raw string of each of ``measures`` as ``sent_<measure>``."""
    records = read_raw_records(spark, data_dir)
    return cleaning.clean(
        records.selectExpr(
            "*", *(f"{measure} AS sent_{measure}" for measure in measures)
        )
    )


def transform_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich the raw records into the 19 stored columns, using fetch time as ingestion time."""
    return cleaning.to_observations(read_raw_records(spark, data_dir), "fetched_at")


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parsed timestamp (null if unparseable) alongside the raw value."""
    records = read_raw_records(spark, data_dir).selectExpr(
        *_RECORD_KEY, "timestamp AS sent_timestamp"
    )
    return cleaning.parse_timestamps(records)


def drop_invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop records with an invalid timestamp, leaving the measures as strings."""
    return cleaning.drop_invalid_timestamps(
        cleaning.parse_timestamps(read_raw_records(spark, data_dir))
    )


def coerce_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the valid records' six measures to numbers (null if unparseable), without filling nulls."""
    return cleaning.coerce_numerics(drop_invalid_timestamps(spark, data_dir)).select(
        *_RECORD_KEY, *MEASURES
    )


def fill_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw precipitation alongside the stored value, which is zero when missing."""
    return _cleaned_with_raw_measures(spark, data_dir, "precipitation").select(
        *_RECORD_KEY, "sent_precipitation", "precipitation"
    )


def feels_like_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and apparent temperatures and their rounded difference."""
    readings = cleaning.add_feels_like_delta(
        _cleaned_with_raw_measures(spark, data_dir)
    )
    return readings.select(
        *_RECORD_KEY, "temperature_2m", "apparent_temperature", "feels_like_delta"
    )


def heat_index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apparent temperature and its heat index category."""
    readings = cleaning.add_bands(_cleaned_with_raw_measures(spark, data_dir))
    return readings.select(*_RECORD_KEY, "apparent_temperature", "heat_index_category")


def wind_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind speed and its category."""
    return cleaning.add_bands(_cleaned_with_raw_measures(spark, data_dir)).select(
        *_RECORD_KEY, "windspeed_10m", "wind_category"
    )


def is_rainy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the precipitation and the rain flag derived from it."""
    return cleaning.add_rain_flag(_cleaned_with_raw_measures(spark, data_dir)).select(
        *_RECORD_KEY, "precipitation", "is_rainy_hour"
    )


def normalize_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw weather code alongside the normalized integer that is stored."""
    readings = cleaning.normalize_weather_code(
        _cleaned_with_raw_measures(spark, data_dir, "weathercode")
    )
    return readings.select(*_RECORD_KEY, "sent_weathercode", "weathercode")


def weather_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized weather code and its description."""
    return cleaning.add_weather_description(
        normalize_weather_code(spark, data_dir).drop("sent_weathercode")
    )


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's local date and hour of the day."""
    return cleaning.add_time_parts(
        _cleaned_with_raw_measures(spark, data_dir).select(*_RECORD_KEY)
    )


def stamp_ingested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's ingestion timestamp, which is the same for its whole batch."""
    return cleaning.stamp_ingested_at(
        _cleaned_with_raw_measures(spark, data_dir), "fetched_at"
    ).select(*_RECORD_KEY, "ingested_at")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the cleaned records' measures to their stored column names, keeping the batch metadata."""
    return cleaning.rename_measures(
        cleaning.normalize_weather_code(_cleaned_with_raw_measures(spark, data_dir))
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the stored columns that come from the source services, in schema order, excluding derived columns."""
    return cleaning.project_columns(rename_columns(spark, data_dir))


def prepare_for_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and flag columns of CSV previews as they would be stored, without loading anything."""
    accepted = parse_preview_lines(
        read_dataset(spark, data_dir, "preview_lines")
    ).accepted
    return accepted.select(
        "line_id", "timestamp", "date", "is_rainy_hour", "ingested_at"
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the declared types and column descriptions to the observations, regardless of how they were written."""
    return cleaning.conform_to_schema(read_observations(spark, data_dir))
