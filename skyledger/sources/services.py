"""Clients for the geocoding and weather services, backed by live HTTP calls or recorded responses."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import folders
from skyledger.functions.sql import literal
from skyledger.operators import planning, retries
from skyledger.operators.ingest import join_responses
from skyledger.operators.responses import resolve_places
from skyledger.operators.skew import salted_join
from skyledger.schemas import ATTEMPT_SCHEMA, REQUEST_KEY, RUN_SCHEMA
from skyledger.scratch import materialize, staged
from skyledger.session import get_setting
from skyledger.sources import http_client
from skyledger.sources.datasets import dataset_path, read_dataset

ENDPOINTS = ("geocode", "weather")

# Maps each LiveServices throttling field to its session setting.
THROTTLE_SETTINGS = {
    "tasks": "fetch.tasks",
    "threads": "fetch.threads",
    "calls_per_task": "fetch.callsPerTask",
}

_RESPONSE_SCHEMA = "url string, received_at timestamp_ntz, http_status int, error_kind string, body string"


class Services(Protocol):
    """Interface for clients that take a DataFrame of requests and return an attempt log."""

    def attempts(self, endpoint: str, parameters: DataFrame) -> DataFrame:
        """Return an attempt log covering the requests in ``parameters``, which has one column per query parameter."""

    def note_runs(self, runs: DataFrame) -> None:
        """Store the runs alongside their attempts, so the log can be replayed and audited later."""


@dataclass(frozen=True)
class RecordedServices:
    """Replays the attempt logs in a data directory, with no network calls or backoff delays."""

    spark: SparkSession
    data_dir: str

    def log(self, endpoint: str) -> DataFrame:
        """Read all recorded attempts for an endpoint."""
        return read_dataset(self.spark, self.data_dir, f"{endpoint}_responses")

    def attempts(self, endpoint: str, parameters: DataFrame) -> DataFrame:
        """Return the full log, which already contains the attempts for these requests."""
        return self.log(endpoint)

    def note_runs(self, runs: DataFrame) -> None:
        """Do nothing: a recording is read-only and already includes its runs."""


@dataclass(frozen=True)
class LiveServices:
    """Calls the services from the executors and appends every attempt to the logs in a data directory.

    Retries run in rounds: all requests get a first attempt, then transient failures get a second, and so on, so
    backoff never blocks an executor. Requests for the same URL are deduplicated into one call.

    Calls are sent in batches (``wave``) of ``tasks`` tasks, each making about ``calls_per_task`` calls on ``threads``
    threads. Each batch is written before the next starts, and logged attempts are never repeated. Losing an
    executor therefore reruns one small task, and restarting the job reruns one batch.
    """

    urls: Mapping[str, str]
    data_dir: str
    tasks: int = 4
    threads: int = 4
    calls_per_task: int = 500
    transport: http_client.Transport = http_client.http_get
    sleep: Callable[[float], None] = time.sleep

    def attempts(self, endpoint: str, parameters: DataFrame) -> DataFrame:
        """Send pending requests with retries, and return the attempt log for their run ID range."""
        path = dataset_path(self.data_dir, f"{endpoint}_responses")
        requests = materialize(_with_url(parameters, self.urls[endpoint]))
        min_run_id, max_run_id = requests.selectExpr(
            "min(run_id)", "max(run_id)"
        ).first()

        def read_attempt_log() -> DataFrame:
            log = _read_if_exists(parameters.sparkSession, path, ATTEMPT_SCHEMA)
            return log.filter(
                f"run_id BETWEEN {literal(min_run_id)} AND {literal(max_run_id)}"
            )

        for attempt in range(1, retries.MAX_ATTEMPTS + 1):
            completed = read_attempt_log().filter(
                f"attempt >= {attempt} OR {retries.IS_FINAL_ATTEMPT}"
            )
            pending = requests.join(completed, REQUEST_KEY, "left_anti").selectExpr(
                "*", f"{attempt} AS attempt"
            )
            num_batches = math.ceil(
                pending.select("url").distinct().count()
                / (self.tasks * self.calls_per_task)
            )
            if not num_batches:
                continue
            if delay := retries.backoff_delay(attempt):
                self.sleep(delay)
            # Sort by batch so that each batch scans only its own range of the staged files.
            batched = pending.selectExpr(
                "*", f"pmod(xxhash64(url), {num_batches}) AS wave"
            ).orderBy("wave", *REQUEST_KEY)
            with staged(batched) as staged_requests:
                for batch_index in range(num_batches):
                    self._land(staged_requests.filter(f"wave = {batch_index}"), path)
        return read_attempt_log()

    def _land(self, requests: DataFrame, path: str) -> None:
        send_requests = partial(
            http_client.attempt_all, transport=self.transport, threads=self.threads
        )
        with staged(
            requests.select("url")
            .distinct()
            .repartition(self.tasks)
            .mapInArrow(send_requests, _RESPONSE_SCHEMA)
        ) as responses:
            attempts = salted_join(
                requests, responses, ["url"], "run_id, list_position"
            )
            attempts.select(*ATTEMPT_SCHEMA.names).write.parquet(path, mode="append")

    def note_runs(self, runs: DataFrame) -> None:
        """Append the runs that are not already stored."""
        path = dataset_path(self.data_dir, "fetch_runs")
        new_runs = runs.join(
            _read_if_exists(runs.sparkSession, path, RUN_SCHEMA), "run_id", "left_anti"
        )
        new_runs.select(*RUN_SCHEMA.names).write.parquet(path, mode="append")


def _read_if_exists(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *([path] if folders.exists(spark, path) else [])
    )


def configured_throttle(spark: SparkSession) -> dict[str, int]:
    """Arguments for ``LiveServices`` from those of the settings ``spark.skyledger.fetch.*`` that are set."""
    return {
        field: int(value)
        for field, name in THROTTLE_SETTINGS.items()
        if (value := get_setting(spark, name))
    }


def configured_urls(spark: SparkSession) -> dict[str, str] | None:
    """The services' addresses from the settings ``spark.skyledger.<endpoint>.url``; None if neither is set."""
    urls = {endpoint: get_setting(spark, f"{endpoint}.url") for endpoint in ENDPOINTS}
    if any(urls.values()) and not all(urls.values()):
        raise ValueError(
            "set both spark.skyledger.geocode.url and spark.skyledger.weather.url, or neither"
        )
    return urls if all(urls.values()) else None


def _query_param_expr(name: str, type_name: str) -> str:
    # A plain cast would format coordinates near zero in scientific notation.
    value_expr = (
        f"format_number({name}, '0.##########')"
        if type_name == "double"
        else f"string({name})"
    )
    return f"concat('{name}=', url_encode({value_expr}))"


def _with_url(parameters: DataFrame, base_url: str) -> DataFrame:
    param_exprs = ", ".join(
        _query_param_expr(name, type_name)
        for name, type_name in parameters.dtypes
        if name not in REQUEST_KEY
    )
    url_prefix = literal(base_url + ("&" if "?" in base_url else "?"))
    return parameters.selectExpr(
        *REQUEST_KEY, f"concat({url_prefix}, concat_ws('&', {param_exprs})) AS url"
    )


class FetchResult(NamedTuple):
    """One row per request with its place and weather response ``body``, plus the outcome of each geocoding request."""

    requests: DataFrame
    geocodings: DataFrame


def fetch_run_responses(runs: DataFrame, services: Services) -> FetchResult:
    """Geocode every city in ``runs`` and fetch the weather for the resolved places.

    Each request includes its run's ``started_at`` and ``dry_run`` columns.
    """
    services.note_runs(runs)
    requests = planning.city_requests(runs, "started_at", "dry_run")
    geocode_outcomes = retries.request_outcomes(
        services.attempts("geocode", planning.geocode_parameters(requests))
    )
    places = resolve_places(geocode_outcomes)
    weather_payloads = retries.payloads(
        services.attempts("weather", planning.weather_parameters(requests, places))
    )
    return FetchResult(
        join_responses(requests, places, weather_payloads), geocode_outcomes
    )
