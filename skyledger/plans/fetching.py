"""Plans for each stage of fetching, and for determining what to fetch next."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import exprs
from skyledger.loading import geocode_cache, intake
from skyledger.operators import forecasts, ingest, planning, responses, retries
from skyledger.plans.reports import REPORT_DATE
from skyledger.schemas import PLACE_COLUMNS, REQUEST_KEY
from skyledger.sources.datasets import read_dataset, read_observations, read_raw_records
from skyledger.sources.services import ENDPOINTS, RecordedServices, fetch_run_responses
from skyledger.sources.tables import Warehouse
from skyledger.sources.text_lines import parse_record_lines


def _requests_with_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_run_responses(
        read_dataset(spark, data_dir, "fetch_runs"), RecordedServices(spark, data_dir)
    ).requests


def _weather_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return retries.payloads(read_dataset(spark, data_dir, "weather_responses"))


def city_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dated request per name in each run's user-entered city list."""
    return planning.city_requests(read_dataset(spark, data_dir, "fetch_runs"))


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoder's first match for each resolved request."""
    return responses.resolve_places(
        retries.payloads(read_dataset(spark, data_dir, "geocode_responses"))
    )


def request_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather service's request parameters for each resolved city."""
    return planning.weather_parameters(
        city_requests(spark, data_dir), geocode_cities(spark, data_dir)
    )


def fetch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each recorded request's final outcome under the retry policy to a landing table for downstream stages."""
    services = RecordedServices(spark, data_dir)
    logs = {endpoint: services.log(endpoint) for endpoint in ENDPOINTS}
    return (
        intake.land_payloads(Warehouse.trial(spark), **logs).read().drop("received_at")
    )


def parse_hourly_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather response's validation result and hour count. Rejected responses are quarantined."""
    return intake.validate_payloads(
        Warehouse.trial(spark), _weather_payloads(spark, data_dir)
    )


def flatten_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each weather payload's parallel arrays into one row per hour, whether or not its city was resolved."""
    return responses.flatten_hours(
        _weather_payloads(spark, data_dir).drop("received_at")
    )


def attach_city_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather payload with the requested city name and the place metadata for its hourly records."""
    with_payload = _requests_with_responses(spark, data_dir).filter("body IS NOT NULL")
    return with_payload.select(
        *REQUEST_KEY, "city_query", *PLACE_COLUMNS, "received_at", "body"
    )


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw hourly records for each run's city names, skipping cities that fail."""
    return ingest.raw_records(_requests_with_responses(spark, data_dir))


def skipped_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities that each run skipped, the stage that failed, and when a later run fetched them."""
    return ingest.skipped_cities(_requests_with_responses(spark, data_dir))


def scan_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON Lines into the raw record schema. Malformed lines are quarantined."""
    return intake.validate_record_lines(
        Warehouse.trial(spark), read_dataset(spark, data_dir, "record_lines")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pending raw records from Parquet batches and JSON Lines into one input for cleaning."""
    json_records = parse_record_lines(
        read_dataset(spark, data_dir, "record_lines")
    ).accepted
    return ingest.union_batches(read_raw_records(spark, data_dir), json_records)


def utc_aligned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align fetched temperatures to UTC, flagging the hours that were still forecasts."""
    return forecasts.utc_aligned_readings(_requests_with_responses(spark, data_dir))


def forecast_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error by lead time, measured against the values that the service reported later."""
    successful_attempts = retries.distinct_successful_attempts(
        read_dataset(spark, data_dir, "weather_responses")
    )
    return forecasts.forecast_error_by_lead(successful_attempts)


def incremental_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrow each request to the dates that are not stored yet, using the geocoding cache and city watermarks."""
    return planning.narrow_requests(
        city_requests(spark, data_dir),
        planning.cache_entries(read_dataset(spark, data_dir, "known_cities")),
        planning.city_watermarks(read_observations(spark, data_dir)),
    )


def backfill_request_plan(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return the date ranges to backfill so that every city's series is complete through ``as_of``."""
    return planning.backfill_ranges(read_observations(spark, data_dir), as_of)


def geocode_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode the names missing from the cache, and return the cache with a request count per name."""
    cache = geocode_cache.open_cache(Warehouse.trial(spark))
    geocode_cache.import_known_cities(
        cache, read_dataset(spark, data_dir, "known_cities")
    )
    previously_cached = cache.snapshot().selectExpr("city_query", "true AS was_known")
    geocode_cache.refresh_cache(
        cache,
        read_dataset(spark, data_dir, "fetch_runs"),
        RecordedServices(spark, data_dir),
    )
    request_counts = (
        city_requests(spark, data_dir)
        .groupBy("city_query")
        .agg(*exprs("count(*) AS asked"))
    )
    return (
        cache.read()
        .join(previously_cached, "city_query", "left")
        .join(request_counts, "city_query", "left")
        .selectExpr(
            *cache.schema.names,
            "was_known IS NULL AS is_new",
            "coalesce(asked, 0) AS requests",
        )
    )
