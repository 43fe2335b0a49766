"""Replay a data directory through each streaming job in chunks, restarting after each, and return the final table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.skew import salted_join
from skyledger.plans.fetching import geocode_cities
from skyledger.scratch import materialize
from skyledger.sources.datasets import read_dataset, read_raw_records
from skyledger.sources.tables import Warehouse
from skyledger.streaming import records, responses
from skyledger.streaming.runner import replay
from skyledger.streaming.sinks import StreamJob


def _replay_records(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamJob]
) -> DataFrame:
    return replay(
        job,
        Warehouse.trial(spark),
        read_raw_records(spark, data_dir),
        arrival="fetched_at",
    ).read()


def _replay_attempts(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamJob], *endpoints: str
) -> DataFrame:
    attempt_logs = (
        read_dataset(spark, data_dir, f"{endpoint}_responses") for endpoint in endpoints
    )
    return replay(
        job, Warehouse.trial(spark), *attempt_logs, arrival="received_at"
    ).read()


def stream_load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load observations from the weather responses of non-dry runs as they arrive."""
    non_dry_runs = (
        read_dataset(spark, data_dir, "fetch_runs")
        .filter("NOT dry_run")
        .select("run_id")
    )
    places = salted_join(
        geocode_cities(spark, data_dir),
        non_dry_runs,
        ["run_id"],
        "list_position",
        "left_semi",
    )
    job = partial(responses.landed_observations, places=materialize(places))
    return _replay_attempts(spark, data_dir, job, "weather")


def stream_match_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join geocoding responses to the weather responses that follow, flagging late or missing ones."""
    return _replay_attempts(
        spark, data_dir, responses.matched_responses, "geocode", "weather"
    ).drop("week")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly outages, rejected requests and retries for both services."""
    return _replay_attempts(
        spark, data_dir, responses.fetch_health, "geocode", "weather"
    ).drop("week")


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw records that runs resend, keeping only new or revised ones."""
    return _replay_records(spark, data_dir, records.new_or_revised_records).drop("week")


def stream_upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated observations table with upserts from the raw records."""
    return _replay_records(spark, data_dir, records.keyed_observations)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest temperature reading for each city."""
    return _replay_records(spark, data_dir, records.current_conditions).drop("bucket")


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each city's daily summary as raw records arrive."""
    return _replay_records(spark, data_dir, records.daily_digest).drop("week")


def stream_sliding_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each city's rainfall over sliding 24-hour windows, counting each hour once even if it is revised."""
    return _replay_records(spark, data_dir, records.sliding_rainfall).drop(
        "rain_by_hour", "week"
    )


def stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one alert per city and heat wave, extending and merging alerts as dangerous heat readings arrive."""
    return _replay_records(spark, data_dir, records.heat_alerts).drop(
        "timestamps", "bucket"
    )
