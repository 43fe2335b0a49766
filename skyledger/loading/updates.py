"""Scheduled incremental load: geocode only uncached names, and fetch and append only hours past the watermark."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.functions.clock import epoch_minutes, plus_hours
from skyledger.functions.parsing import local_time
from skyledger.functions.sql import exprs
from skyledger.loading.appends import (
    append_and_advance_watermarks,
    get_current_watermarks,
)
from skyledger.loading.geocode_cache import open_cache, refresh_cache
from skyledger.operators import planning
from skyledger.operators.cleaning import to_observations
from skyledger.operators.responses import parse_bodies, explode_hourly_arrays
from skyledger.operators.retries import payloads
from skyledger.operators.skew import salted_join, with_preceding_aggregate
from skyledger.operators.versions import newest_versions
from skyledger.schemas import (
    HOUR_KEY,
    OBSERVATION_COLUMNS,
    PLACE_COLUMNS,
    REQUEST_KEY,
    SITE_KEY,
)
from skyledger.scratch import cached, materialize
from skyledger.sources.services import Services
from skyledger.sources.tables import Warehouse

_CITY_RUN_KEY = ["city", "run_id"]
_PRE_RUN_WATERMARK = "greatest(watermark, reached)"
_VALUE_COLUMNS = [name for name in OBSERVATION_COLUMNS if name not in HOUR_KEY]


class UpdateResult(NamedTuple):
    """The result of an incremental update: per-run counts in ``runs``, and the ``appended`` observations."""

    runs: DataFrame
    appended: DataFrame


def _first_date_after(watermark: str) -> str:
    return f"CAST({plus_hours(watermark, 1)} AS date)"


def _build_geocoded_requests(
    runs: DataFrame, cache: DataFrame, new_entries: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Join each request to its place and stored ``watermark``. Both are null if a later run first cached the place."""
    added_by = new_entries.selectExpr(
        "city_query", "struct(cached_at AS started_at, run_id) AS added_by"
    )
    lookup_df = salted_join(
        cache.join(added_by, "city_query", "left"),
        watermarks,
        ["city"],
        "city_query",
        "left",
    )
    requests = planning.city_requests(runs, "started_at")
    cached_by_later_run = "added_by > struct(started_at, run_id)"
    as_of_columns = (
        f"IF({cached_by_later_run}, NULL, {name}) AS {name}"
        for name in (*PLACE_COLUMNS, "watermark")
    )
    geocoded_df = salted_join(
        requests,
        materialize(lookup_df),
        ["city_query"],
        "run_id, list_position",
        "left",
    )
    return materialize(geocoded_df.selectExpr(*requests.columns, *as_of_columns))


def _fetch_new_dates(geocoded_df: DataFrame, services: Services) -> DataFrame:
    pending_df = (
        geocoded_df.filter("city IS NOT NULL")
        .selectExpr(
            *REQUEST_KEY,
            f"greatest(start_date, {_first_date_after('watermark')}) AS start_date",
            "end_date",
        )
        .filter("start_date <= end_date")
    )
    attempts = services.attempts(
        "weather",
        planning.weather_parameters(
            pending_df, geocoded_df.select(*REQUEST_KEY, *SITE_KEY)
        ),
    )
    return geocoded_df.join(payloads(attempts).hint("merge"), REQUEST_KEY, "left")


def _is_new_requested_hour(time: str, watermark: str) -> str:
    return f"CAST({time} AS date) BETWEEN start_date AND end_date AND ({watermark} IS NULL OR {time} > {watermark})"


def _parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body and add ``latest``, its last requested hour past the stored watermark.

    Parsing is skipped where it cannot affect the result: the place is unresolved or the watermark is past ``end_date``.
    """
    should_parse = (
        "city IS NOT NULL AND (CAST(watermark AS date) > end_date) IS NOT TRUE"
    )
    parsed_df = parse_bodies(
        responses.selectExpr(
            "* EXCEPT (body)", f"IF({should_parse}, body, NULL) AS body"
        )
    )
    new_hours_expr = f"filter(transform(hourly.time, text -> {local_time('text')}), hour -> {_is_new_requested_hour('hour', 'watermark')})"
    return parsed_df.selectExpr(
        "* EXCEPT (body)", f"array_max({new_hours_expr}) AS latest"
    )


def _extract_candidate_hours(parsed_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the observations for ``requests`` that are in the requested date range and past the pre-run watermark."""
    # The parsed arrays are already partitioned by request, so a hash join avoids shuffling or sorting them.
    responses = parsed_df.select(*REQUEST_KEY, "hourly").join(
        requests.hint("shuffle_hash"), REQUEST_KEY
    )
    passthrough_columns = ("run_id", "start_date", "end_date", "watermark", "reached")
    hourly_df = to_observations(
        explode_hourly_arrays(responses), "started_at", keep=passthrough_columns
    )
    return hourly_df.filter(
        _is_new_requested_hour("timestamp", _PRE_RUN_WATERMARK)
    ).select("run_id", *OBSERVATION_COLUMNS)


def _compute_prior_watermarks(parsed_df: DataFrame) -> DataFrame:
    """For each city and run, compute ``reached``, the high watermark of the earlier runs in the batch.

    A watermark is a running maximum of the hours fetched, so the runs need not be processed sequentially.
    """
    latest_df = (
        parsed_df.filter("city IS NOT NULL")
        .groupBy(*_CITY_RUN_KEY, "started_at")
        .agg(*exprs("max(latest) AS latest"))
    )
    window_args = {
        "key": ["city"],
        "order": "started_at, run_id",
        "slice_by": epoch_minutes("started_at"),
    }
    return materialize(
        with_preceding_aggregate(
            latest_df, "reached", "max", "latest", **window_args
        ).select(*_CITY_RUN_KEY, "reached")
    )


def _update_counts(
    requests: DataFrame, new_entries: DataFrame, appended_df: DataFrame
) -> DataFrame:
    status_expr = f"""
        CASE WHEN {_first_date_after(_PRE_RUN_WATERMARK)} > end_date THEN 'current_requests'
             WHEN city IS NOT NULL AND verdict = 'ok' THEN 'fetched_requests'
             ELSE 'failed_requests' END"""
    metrics = (
        "names_cached",
        "current_requests",
        "fetched_requests",
        "failed_requests",
        "appended_rows",
    )
    return (
        requests.selectExpr("run_id", f"{status_expr} AS kind")
        .union(new_entries.selectExpr("run_id", "'names_cached'"))
        .union(appended_df.selectExpr("run_id", "'appended_rows'"))
        .groupBy("run_id")
        .agg(
            *exprs(*(f"count_if(kind = '{metric}') AS {metric}" for metric in metrics))
        )
        .selectExpr(
            "*", "int(failed_requests > 0 AND fetched_requests = 0) AS exit_code"
        )
    )


def run_incremental_update(
    runs: DataFrame, services: Services, warehouse: Warehouse
) -> UpdateResult:
    """Process all runs except dry runs in one batch, with the same result as processing them in start order.

    A request is *current* if its city is loaded through its end date, *fetched* if it was geocoded and returned hourly
    data, and *failed* otherwise. A run's ``exit_code`` is 1 if a request failed and none was fetched. Each city-hour is
    appended only once, so this job does not update rows that were loaded as forecasts.
    """
    runs = runs.filter("NOT dry_run")
    cache = open_cache(warehouse)
    services.note_runs(runs)
    new_entries = refresh_cache(cache, runs, services)
    (first_date,) = (
        planning.city_requests(runs)
        .selectExpr("min(least(start_date, end_date))")
        .first()
    )
    watermarks = get_current_watermarks(warehouse, first_date)
    geocoded_df = _build_geocoded_requests(runs, cache.read(), new_entries, watermarks)

    with cached(_parse_responses(_fetch_new_dates(geocoded_df, services))) as parsed_df:
        prior_watermarks = _compute_prior_watermarks(parsed_df)
        requests = materialize(
            salted_join(
                parsed_df.drop("hourly"),
                prior_watermarks,
                _CITY_RUN_KEY,
                "list_position",
                "left",
            )
        )
        requests_with_new_data = requests.filter(
            _is_new_requested_hour("latest", _PRE_RUN_WATERMARK)
        )
        candidates = materialize(
            _extract_candidate_hours(parsed_df, requests_with_new_data)
        )
    appended_df = materialize(newest_versions(candidates, "run_id", *_VALUE_COLUMNS))
    append_and_advance_watermarks(
        warehouse,
        appended_df,
        watermarks,
        latest=requests_with_new_data.selectExpr("city", "latest AS timestamp"),
    )
    return UpdateResult(
        materialize(_update_counts(requests, new_entries, appended_df)),
        appended_df.select(*OBSERVATION_COLUMNS),
    )
