"""Check plans against hand-computed results on a small dataset. Response bodies and record lines are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from skyledger.loading.intake import validate_payloads
from skyledger.operators.retries import payloads
from skyledger.plans import all_plans
from skyledger.sources.datasets import DATASETS, read_dataset
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    attempt,
    observation,
    record,
)


def place(name):
    return json.dumps({"results": [{"name": name, "latitude": 1, "longitude": 2}]})


FULL_PAYLOAD = json.dumps(
    {
        "utc_offset_seconds": 19800,
        "hourly": {
            "time": ["2024-01-01T06:00", "2024-01-01T07:00", "soon"],
            "temperature_2m": [20.5, "n/a", 1],
        },
    }
)
INVALID_TIME_PAYLOAD = '{"hourly": {"time": ["soon"]}}'
NO_OFFSET_PAYLOAD = '{"hourly": {"time": ["2024-01-01T00:00"], "temperature_2m": [3]}}'

TABLES = {
    "fetch_runs": [
        (1, at(0), "Ash,Oak,Elm", 0, False),
        (2, at(1), "Oak", 0, True),
        (3, at(2), "Oak", 0, False),
        (4, at(3), "Elm", 0, False),
    ],
    "geocode_responses": [
        attempt(0, body=place("Ash")),
        attempt(1, body=place("Oak")),
        attempt(2, body="{}"),
        *(attempt(0, body=place("Oak"), run_id=run_id) for run_id in (2, 3)),
        attempt(0, status=404, run_id=4),
    ],
    "weather_responses": [
        attempt(0, body=FULL_PAYLOAD),
        attempt(1, body=FULL_PAYLOAD[:-1]),
        attempt(0, body=NO_OFFSET_PAYLOAD, run_id=2),
        attempt(0, body=INVALID_TIME_PAYLOAD, run_id=3),
        attempt(0, status=400, run_id=4),
    ],
    "raw_records": [
        record(
            0,
            weathercode="61.9",
            temperature_2m="1",
            relative_humidity_2m="1",
            windspeed_10m="1",
        ),
        record(
            0,
            "Oak",
            weathercode="61",
            temperature_2m="x",
            relative_humidity_2m="1",
            windspeed_10m="1",
        ),
        record(timestamp="never", weathercode="3"),
        record(
            1,
            batch_id=2,
            weathercode="4",
            temperature_2m="1",
            apparent_temperature="1",
            windspeed_10m="1",
        ),
    ],
    "record_lines": [
        (0, "file", '{"city": "Elm", "weathercode": 2.0}'),
        (1, "file", "{"),
    ],
    "hourly_observations": [
        observation(0, load=1, precipitation=9.0, apparent_temperature_c=40.0),
        observation(0, load=2, precipitation=0.5, apparent_temperature_c=20.0),
        *[observation(1, load=2, apparent_temperature_c=20.0)] * 2,
        observation(24, load=2, apparent_temperature_c=26.9),
        observation(2, load=2, apparent_temperature_c=27.0),
        observation(3, load=2, apparent_temperature_c=9.9),
        observation(0, "Oak", load=1, precipitation=1.005),
    ],
}

CASES = {
    "skipped_cities": (
        "*",
        [
            (1, 1, "Oak", "weather", at(2)),
            (1, 2, "Elm", "geocode", None),
            (4, 0, "Elm", "geocode", None),
        ],
    ),
    "run_city_report": (
        "run_id, city, outcome, fetched_rows, dropped_rows, null_temperature, null_humidity",
        [
            (1, "Ash", "ok", 3, 1, 1, 2),
            (1, "Oak", "malformed", 0, 0, 0, 0),
            (1, None, "not_resolved", 0, 0, 0, 0),
            (2, "Oak", "ok", 1, 0, 0, 1),
            (3, "Oak", "ok", 1, 1, 0, 0),
            (4, None, "geocode_failed", 0, 0, 0, 0),
        ],
    ),
    "run_counts": (
        "run_id, outcome, table_rows",
        [(1, "loaded", 2), (2, "previewed", 2), (3, "empty", 2), (4, "aborted", 2)],
    ),
    "empty_input": ("*", [(3, 1, 1, "empty", 0), (4, 1, 0, "aborted", 1)]),
    "utc_aligned_readings": (
        "city, utc_time, is_forecast, temperature_c",
        [
            ("Ash", at(0.5), False, 20.5),
            ("Ash", at(1.5), True, None),
            ("Oak", None, None, 3.0),
        ],
    ),
    "invalid_timestamp_count": ("*", [(1, 3, 2, 1), (2, 1, 1, 0)]),
    "null_profile": (
        "*",
        [
            (1, "temperature_2m", 1),
            (1, "apparent_temperature", 2),
            (2, "relative_humidity_2m", 1),
        ],
    ),
    "weather_code_usage": ("*", [(61, "Slight rain", 2, 2), (4, "unknown", 1, 1)]),
    "union_batches": (
        "city, weathercode",
        [("Ash", "61.9"), ("Oak", "61"), ("Ash", "3"), ("Ash", "4"), ("Elm", "2.0")],
    ),
    "load_overlap_audit": (
        "*",
        [(at(1), 2, 2, at(0), at(0), 2, 0, 0), (at(2), 6, 1, at(0), at(24), 4, 1, 1)],
    ),
    "deduplicated_rainfall_ranking": (
        "*",
        [("Ash", 5, 1, 0.5, 2, 7, 9.5, 1), ("Oak", 1, 1, 1.01, 1, 1, 1.01, 2)],
    ),
    "hottest_hours_per_city": (
        "city, heat_rank, timestamp",
        [("Ash", rank, at(hour)) for rank, hour in enumerate([2, 24, 0, 1, 3], 1)],
    ),
    "most_comfortable_hours": (
        "*",
        [("Ash", 1, 1, 1, 1, 1.0), ("Ash", 2, 0, 2, 1, 0.5), ("Ash", 3, 2, 1, 0, 0.0)],
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        pq.write_table(
            make_arrow_table(DATASETS[name], rows), dataset_dir / f"{name}.parquet"
        )
    return str(dataset_dir)


@pytest.mark.parametrize("name", CASES)
def test_plan_returns_expected_rows(spark, folder, name):
    columns, expected = CASES[name]
    assert_rows_equal(
        all_plans()[name](spark, folder).select(*columns.split(", ")), expected
    )


def test_every_payload_is_accepted_or_quarantined_with_its_body(
    spark, warehouse, folder
):
    validation_df = validate_payloads(
        warehouse, payloads(read_dataset(spark, folder, "weather_responses"))
    )
    assert_rows_equal(
        validation_df.filter("verdict = 'ok'").select("run_id", "list_position"),
        [(1, 0), (2, 0), (3, 0)],
    )
    quarantine_df = spark.table(f"{warehouse.namespace}.quarantined_payloads")
    assert_rows_equal(
        quarantine_df,
        [(1, 1, "malformed", FULL_PAYLOAD[:-1]), (4, 0, "no_payload", None)],
    )
