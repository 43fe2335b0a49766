"""Tests for batched incremental updates, which should match processing the runs sequentially."""

import json
from collections import Counter, defaultdict
from datetime import datetime, time

import pytest

from skyledger.loading import geocode_cache, updates
from skyledger.loading.appends import open_watermarks
from skyledger.plans import result_sql, runs
from skyledger.schemas import ATTEMPT_SCHEMA, KNOWN_CITY_SCHEMA, RUN_SCHEMA
from skyledger.scratch import materialize
from skyledger.sources.datasets import dataset_path
from skyledger.sources.services import RecordedServices
from tests.support import (
    assert_rows_equal,
    at,
    attempt,
    data_dir,
    make_dataframe,
    observation,
    observations,
    query,
)


def replay_fetch_runs(folder):
    def query_rows(sql):
        return list(zip(*query(folder, sql).to_pydict().values()))

    cache = dict(
        query_rows(
            f"SELECT city_query, city FROM ({result_sql('shared/cache_entries')})"
        )
    )
    latest_timestamps = query_rows(
        "SELECT city, max(timestamp) FROM hourly_observations GROUP BY city"
    )
    watermarks = defaultdict(lambda: datetime.min, latest_timestamps)
    resolved_cities = {
        row[:2]: row[2] for row in query_rows(result_sql("geocode_cities"))
    }
    timestamps_by_request = defaultdict(list)
    requests_by_run = defaultdict(list)
    for *request_key, raw_ts, parsed_ts in query_rows(
        f"SELECT run_id, list_position, timestamp, try_strptime(timestamp, '%Y-%m-%dT%H:%M') AS hour"
        f" FROM ({result_sql('flatten_hourly')})"
    ):
        timestamps_by_request[tuple(request_key)] += (
            [parsed_ts] if parsed_ts and f"{parsed_ts:%Y-%m-%dT%H:%M}" == raw_ts else []
        )
    for run_id, *request in sorted(query_rows(result_sql("city_requests"))):
        requests_by_run[run_id].append(request)

    for (run_id,) in query_rows(
        "SELECT run_id FROM fetch_runs WHERE NOT dry_run ORDER BY started_at, run_id"
    ):
        initial_cache_size = len(cache)
        outcomes = Counter()
        new_keys = set()
        for position, city_query, *_ in requests_by_run[run_id]:
            if (run_id, position) in resolved_cities:
                cache.setdefault(city_query, resolved_cities[run_id, position])
        for position, city_query, start_date, end_date in requests_by_run[run_id]:
            city = cache.get(city_query)
            if watermarks[city] >= datetime.combine(end_date, time(23)):
                outcomes["current"] += 1
            elif city is not None and (run_id, position) in timestamps_by_request:
                outcomes["fetched"] += 1
                new_keys |= {
                    (city, ts)
                    for ts in timestamps_by_request[run_id, position]
                    if start_date <= ts.date() <= end_date and ts > watermarks[city]
                }
            else:
                outcomes["failed"] += 1
        watermarks.update(sorted(new_keys))
        all_fetches_failed = outcomes["failed"] > 0 and not outcomes["fetched"]
        yield run_id, len(cache) - initial_cache_size, outcomes["current"], outcomes[
            "fetched"
        ], outcomes["failed"], len(new_keys), int(all_fetches_failed)


@pytest.fixture
def update(spark, warehouse, tmp_path):
    """Seed the geocode cache with Ash and Oak and return an update runner that stubs each request's response hours."""
    known_cities = [(name, name, None, 1.0, 2.0, at(0)) for name in ("Ash", "Oak")]
    geocode_cache.import_known_cities(
        geocode_cache.open_cache(warehouse),
        make_dataframe(spark, KNOWN_CITY_SCHEMA, known_cities),
    )

    def make_response(run_id, position, hours):
        # Response bodies are synthetic.
        timestamps = [
            None if hour is None else f"{at(hour):%Y-%m-%dT%H:%M}" for hour in hours
        ]
        hourly = {
            "time": timestamps,
            "temperature_2m": [10 * run_id + position] * len(timestamps),
        }
        return attempt(position, body=json.dumps({"hourly": hourly}), run_id=run_id)

    def run_update(run_rows, hours_by_request):
        responses = [
            make_response(*request_key, hours)
            for request_key, hours in hours_by_request.items()
        ]
        for name, attempts in (
            ("geocode_responses", []),
            ("weather_responses", responses * 2),
        ):
            make_dataframe(spark, ATTEMPT_SCHEMA, attempts).write.parquet(
                dataset_path(str(tmp_path), name)
            )
        return updates.run_incremental_update(
            make_dataframe(spark, RUN_SCHEMA, run_rows),
            RecordedServices(spark, str(tmp_path)),
            warehouse,
        )

    return run_update


def test_does_not_restage_hours_fetched_by_earlier_runs(update, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        updates,
        "materialize",
        lambda df: staged_dfs.append(materialize(df)) or staged_dfs[-1],
    )
    days = range(1, 6)
    result = update(
        [(day, at(24 * day), "Ash", 7, False) for day in days],
        {(day, 0): range(24 * day) for day in days},
    )
    assert result.appended.count() == 120
    assert max(df.count() for df in staged_dfs) == 120


def test_edge_case_runs_and_hours_produce_expected_rows_and_watermarks(
    spark, warehouse, update
):
    warehouse.observations().append(
        observations(spark, [observation(25), observation(100, "Oak")])
    )
    run_rows = [
        (1, at(48), "Ash,Ash,Oak,Nowhere", 1, False),
        *[(2, at(49), "Ash", 1, False)] * 2,
        (3, at(50), "Ash", 1, False),
        (4, at(51), "Ash", -2, False),
        (5, None, "Ash", 1, False),
        (None, at(52), "Ash", 1, False),
    ]
    hours_by_request = {
        (1, 0): [0, 25, 50, 26, None, 99],
        (1, 1): [26, 26],
        (1, 2): [50],
        (1, 3): [50],
        (2, 0): [49, 51],
    }
    result = update(
        run_rows, hours_by_request | {(3, 0): [], (4, 0): [60], (5, 0): [61]}
    )

    assert_rows_equal(
        result.runs.drop("names_cached"),
        [
            (1, 1, 2, 1, 2, 0),
            (2, 0, 2, 0, 1, 0),
            (3, 0, 0, 1, 0, 1),
            (4, 0, 1, 0, 0, 0),
            (5, 0, 1, 0, 0, 0),
            (None, 0, 0, 1, 0, 1),
        ],
    )
    assert_rows_equal(
        result.appended.select("timestamp", "temperature_c"),
        [(at(26), 11.0), (at(50), 10.0), (at(51), 20.0)],
    )
    assert_rows_equal(
        open_watermarks(warehouse).read(), [("Ash", at(51)), ("Oak", at(100))]
    )


def test_empty_run_list_appends_no_rows(warehouse, update):
    result = update([], {(1, 0): [0]})
    assert result.runs.isEmpty() and warehouse.observations().read().isEmpty()
