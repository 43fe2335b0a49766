"""Data quality checks on incoming data and audits of the observations table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.loading import derived
from skyledger.operators import audits, quality
from skyledger.operators.retries import distinct_successful_attempts
from skyledger.plans.reports import REPORT_DATE
from skyledger.sources.datasets import read_dataset, read_observations, read_raw_records
from skyledger.sources.tables import Warehouse


def invalid_timestamp_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows per batch that cleaning drops for an unparseable timestamp."""
    return quality.invalid_timestamp_count(read_raw_records(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the measures in each batch that still contain nulls after cleaning."""
    return quality.null_profile(read_raw_records(spark, data_dir))


def weather_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and label the incoming weather codes to reveal any that are unmapped."""
    return quality.weather_code_usage(read_raw_records(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day whether the weather service dropped, renamed, added or truncated an hourly array."""
    return quality.payload_schema_drift(
        distinct_successful_attempts(read_dataset(spark, data_dir, "weather_responses"))
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the ``latest_observations`` view: each city-hour's latest version and stored row count."""
    return derived.register_latest_view(read_observations(spark, data_dir))


def load_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each load was new and how much duplicated existing data."""
    return audits.load_overlap(read_observations(spark, data_dir))


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of the readings that a later load revised."""
    return audits.reading_revisions(read_observations(spark, data_dir))


def city_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a city dimension table that tracks when the geocoder changed a name's country or coordinates."""
    return derived.store_city_locations(
        Warehouse.trial(spark), read_observations(spark, data_dir)
    ).read()


def stale_cities(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """List the cities that are no longer being loaded, and whether the default lookback can still fill the gap."""
    return audits.stale_cities(read_observations(spark, data_dir), as_of)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored names that differ only in case or Unicode form, which the reports count as different cities."""
    return audits.name_variants(read_observations(spark, data_dir))


def publish_screened_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a reporting table with impossible or stuck readings, spikes and spatial outliers nulled and flagged."""
    return derived.publish_screened(
        Warehouse.trial(spark), read_observations(spark, data_dir)
    ).read()
