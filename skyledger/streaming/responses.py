"""Streaming jobs that consume landed HTTP request attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import (
    EPOCH,
    epoch_hours,
    minus_seconds,
    plus_hours,
    seconds_between,
    start_of_hour,
    start_of_week,
)
from skyledger.functions.json_text import json_object
from skyledger.functions.sql import exprs
from skyledger.operators.cleaning import to_observations
from skyledger.operators.responses import flatten_hours
from skyledger.schemas import ATTEMPT_KEY, REQUEST_KEY
from skyledger.sources.tables import Warehouse
from skyledger.streaming.keyed import KeyedTable
from skyledger.streaming.sinks import StreamJob, append_to, upsert_into
from skyledger.streaming.state import deduplicate_stream, with_event_time


def landed_observations(
    warehouse: Warehouse,
    weather: DataFrame,
    places: DataFrame,
    horizon: str | None = None,
) -> StreamJob:
    """Append the hourly observations from each weather response as it arrives.

    ``places`` is a static table of the requests to load and their geocoded locations. It is re-read for
    every batch, so it should be cheap to scan. A malformed body yields no rows and does not fail the stream.
    """
    responses = weather.filter("http_status = 200").select(
        *ATTEMPT_KEY, "received_at", "body"
    )
    records = flatten_hours(
        deduplicate_stream(responses, ATTEMPT_KEY, "received_at", horizon).join(
            places, REQUEST_KEY
        )
    )
    # Co-locate rows from the same response for better compression.
    observations = to_observations(records, "received_at")
    return append_to(
        warehouse.observations("landed_observations"),
        observations,
        spread_by=["city", "ingested_at"],
    )


def matched_responses(
    warehouse: Warehouse,
    geocode: DataFrame,
    weather: DataFrame,
    minutes: int = 10,
    horizon: str | None = None,
) -> StreamJob:
    """Match each successful geocoding to its request's first weather response within the next ``minutes``.

    A stream-stream outer join requires a watermark, so it would drop late responses and never emit the
    last unmatched requests. Instead, the state holds the few distinct timestamps of geocodings and
    candidate responses for each request and hour.
    """
    has_match = f"variant_get({json_object('body')}, '$.results[0]') IS NOT NULL"
    hour = epoch_hours("received_at")
    earliest_hour = epoch_hours(minus_seconds("received_at", 60 * minutes))
    geocodings = geocode.filter(f"http_status = 200 AND {has_match}").selectExpr(
        *REQUEST_KEY,
        f"{hour} AS hour",
        "struct(attempt, received_at AS geocoded_at) AS geocoding",
    )
    responses = weather.filter("http_status = 200").selectExpr(
        *REQUEST_KEY,
        f"explode(sequence({earliest_hour}, {hour})) AS hour",
        "received_at AS answer",
    )
    within_window = f"answer -> answer BETWEEN geocoded_at AND geocoded_at + INTERVAL '{minutes}' MINUTE"
    pairs = (
        with_event_time(
            geocodings.unionByName(responses, allowMissingColumns=True),
            plus_hours(EPOCH, "hour"),
            horizon,
        )
        .groupBy(*REQUEST_KEY, "event_time")
        .agg(
            *exprs(
                "collect_set(geocoding) AS geocodings", "collect_set(answer) AS answers"
            )
        )
        .selectExpr(*REQUEST_KEY, "inline(geocodings)", "answers")
        .selectExpr(
            *ATTEMPT_KEY,
            "geocoded_at",
            f"array_min(filter(answers, {within_window})) AS answered_at",
        )
        .selectExpr(
            "*",
            f"{seconds_between('geocoded_at', 'answered_at')} AS latency_seconds",
            f"{start_of_week('geocoded_at')} AS week",
        )
    )
    return upsert_into(
        KeyedTable.open(
            warehouse, "matched_responses", pairs.schema, ATTEMPT_KEY, "week"
        ),
        pairs,
    )


def fetch_health(
    warehouse: Warehouse,
    geocode: DataFrame,
    weather: DataFrame,
    horizon: str | None = None,
) -> StreamJob:
    """Count deduplicated attempts, retries and failures by type for each endpoint and hour."""
    geocode, weather = (
        attempts.selectExpr(
            f"'{endpoint}' AS endpoint", *ATTEMPT_KEY, "received_at", "http_status"
        )
        for endpoint, attempts in (("geocode", geocode), ("weather", weather))
    )
    counts = exprs(
        "count(*) AS attempts",
        "count_if(attempt > 1) AS retries",
        "count_if(http_status = 200) AS successes",
        "count_if(http_status BETWEEN 400 AND 499) AS client_errors",
        "count_if(http_status BETWEEN 500 AND 599) AS server_errors",
    )
    health = (
        deduplicate_stream(
            geocode.union(weather), ["endpoint", *ATTEMPT_KEY], "received_at", horizon
        )
        .groupBy(
            *exprs(
                "endpoint",
                f"{start_of_hour('received_at')} AS hour_start",
                "event_time",
            )
        )
        .agg(*counts)
        .selectExpr(
            "* EXCEPT (event_time)",
            "attempts - successes - client_errors - server_errors AS other_failures",
            "(attempts - successes) / attempts AS failure_share",
            f"{start_of_week('hour_start')} AS week",
        )
    )
    table = KeyedTable.open(
        warehouse, "fetch_health", health.schema, ["endpoint", "hour_start"], "week"
    )
    return upsert_into(table, health)
