"""Tests for request planning, retries and response parsing. All bodies, valid or malformed, are synthetic."""

import json
from datetime import date, datetime

from skyledger.operators import forecasts, planning, quality, responses, retries
from skyledger.schemas import ATTEMPT_SCHEMA, RUN_SCHEMA
from tests.support import (
    assert_rows_equal,
    at,
    attempt,
    make_dataframe,
    observation,
    observations,
    collect_tuples,
)


def make_payloads(spark, *bodies):
    return retries.payloads(
        make_dataframe(
            spark,
            ATTEMPT_SCHEMA,
            (attempt(position, body=body) for position, body in enumerate(bodies)),
        )
    )


def test_city_lists_are_split_and_stripped(spark):
    started_at = datetime(2024, 1, 30, 23, 59)
    city_lists = ["A,\tb  c ,,A,", None, "", "  "]
    requests_df = planning.city_requests(
        make_dataframe(
            spark,
            RUN_SCHEMA,
            [(n, started_at, text, None, False) for n, text in enumerate(city_lists)],
        )
    )
    names = [
        [
            name
            for _, _, name in sorted(
                collect_tuples(
                    requests_df.filter(f"run_id = {n}"), *requests_df.columns[:3]
                )
            )
        ]
        for n in range(4)
    ]
    defaults = ["Chennai", "Mumbai", "Delhi", "Bengaluru", "Hyderabad"]
    assert names == [["A", "b  c", "", "A", ""], defaults, defaults, [""]]
    assert set(collect_tuples(requests_df, "start_date", "end_date")) == {
        (date(2024, 1, 23), date(2024, 1, 30))
    }


def test_retries_stop_at_first_terminal_outcome(spark):
    attempt_sequences = [
        [attempt(0, body="a"), attempt(0, body="a"), attempt(0, 2, body="late")],
        [attempt(1, 1, 503, "busy"), attempt(1, 2, body="b")],
        [
            attempt(2, 1, None, error_kind="timeout"),
            attempt(2, 2, None, error_kind="connection"),
            attempt(2, 3),
        ],
        [
            attempt(3, 1, 500),
            attempt(3, 2, 500),
            attempt(3, 3, 502, "busy"),
            attempt(3, 4, body="too late"),
        ],
        [attempt(4, 1, 429, "slow down"), attempt(4, 2, body="never asked")],
        [attempt(5, 1, None, error_kind="decoding")],
        [attempt(6, 1, 500)],
        [attempt(7, 2, body="c")],
        [attempt(8, 1, None)],
    ]
    outcomes_df = retries.request_outcomes(
        make_dataframe(spark, ATTEMPT_SCHEMA, sum(attempt_sequences, []))
    )
    assert_rows_equal(
        outcomes_df.drop("run_id", "received_at"),
        [
            (0, 1, 0, "ok", 200, None, "a"),
            (1, 2, 5, "ok", 200, None, "b"),
            (2, 3, 15, "ok", 200, None, None),
            (3, 3, 15, "exhausted", 502, None, None),
            (4, 1, 0, "failed", 429, None, None),
            (5, 1, 0, "failed", None, "decoding", None),
            (6, 3, 15, "exhausted", None, None, None),
            (7, 2, 5, "ok", 200, None, "c"),
            (8, 1, 0, "failed", None, None, None),
        ],
    )


def test_geocoding_requires_valid_first_result(spark):
    place = {"name": 'Å, "B"', "latitude": 1, "longitude": 2.5}
    results = [
        [{**place, "country": "X"}, {**place, "name": "Second"}],
        [place],
        [{**place, "country": None}],
        [{"latitude": 1, "longitude": 2}, place],
        [{**place, "latitude": "1"}],
        [{**place, "name": 7}],
        [None],
        [],
        None,
        {"0": place},
    ]
    bodies = [json.dumps({"results": matches}) for matches in results]
    resolved_df = responses.resolve_places(
        make_payloads(spark, *bodies, bodies[0] + "x", bodies[0][:-1], None)
    )
    assert_rows_equal(
        resolved_df,
        [
            (1, n, place["name"], country, 1.0, 2.5)
            for n, country in enumerate(["X", "unknown", None])
        ],
    )


def test_payload_validation(spark):
    expected = {
        None: ("no_payload", 0, 0),
        "": ("malformed", 0, 0),
        "[]": ("malformed", 0, 0),
        '{"hourly":{"time":["2024-01-01T00:00"]}': ("malformed", 0, 0),
        '{"Hourly":{"time":["x"]}}': ("no_hourly", 0, 0),
        '{"hourly":[{"time":["x"]}]}': ("no_hourly", 0, 0),
        '{"hourly":null}': ("no_hourly", 0, 0),
        '{"hourly":{}}': ("no_time", 0, 0),
        '{"hourly":{"time":[]}}': ("no_time", 0, 0),
        '{"hourly":{"time":"[1]"}}': ("no_time", 0, 0),
        '{ "hourly" : {"precipitation": 5, "time": ["2024-01-01T00:00", null, 7, "2024-01-01T00:00"]}}': (
            "ok",
            4,
            2,
        ),
    }
    validated_df = responses.judge_payloads(make_payloads(spark, *expected))
    assert {
        row[0]: row[1:]
        for row in collect_tuples(
            validated_df, "body", "verdict", "hours", "valid_hours"
        )
    } == expected


def test_flatten_aligns_ragged_arrays_to_time_and_preserves_raw_text(spark):
    body = """{"hourly": {"weathercode": {"a": [1]}, "time": ["t0", 1706572800], "temperature_2m": [1.50, "n/a"],
        "relative_humidity_2m": [7e1], "precipitation": null, "windspeed_10m": [null, -0, 99],
        "cloud_cover": [1, 2]}}"""
    hourly_df = responses.flatten_hours(
        make_payloads(spark, body, body[:-1], "{}", None).select("body")
    )
    assert_rows_equal(
        hourly_df,
        [
            (0, "t0", "1.50", "7e1", None, None, None, None),
            (1, "1706572800", "n/a", None, None, "-0", None, None),
        ],
    )


def test_schema_drift_counts_every_payload_per_field(spark):
    hourly_objects = [
        {"time": [1, 2], "precipitation": [0], "a.b": [1, 2, 3]},
        {"time": [1, 2], "precipitation": "[1,2]"},
        {"time": [1], "precipitation": [None]},
        {"time": [], "ignored": []},
    ]
    drift_df = quality.payload_schema_drift(
        make_payloads(
            spark, *(json.dumps({"hourly": hourly}) for hourly in hourly_objects)
        )
    )
    counts = {row[1]: row[2:] for row in collect_tuples(drift_df)}
    assert len(counts) == 7
    assert counts["precipitation"] == (True, 0, 1, 1, 1, 0)
    assert counts["a.b"] == (False, 2, 0, 0, 0, 1)
    assert counts["weathercode"] == (True, 3, 0, 0, 0, 0)


def test_forecast_error_uses_latest_reading_received_after_target_hour(spark):
    def make_response(position, received_hour, reading, offset=3600):
        hourly = {"time": ["2024-01-01T12:00"], "temperature_2m": [reading]}
        body = json.dumps(
            {
                "latitude": 1,
                "longitude": 2,
                "utc_offset_seconds": offset,
                "hourly": hourly,
            }
        )
        return attempt(position, body=body, received_at=at(received_hour))

    attempts = [
        make_response(0, 9, 13),
        make_response(0, 9, 13),
        make_response(1, 9.5, " 7 "),
        make_response(2, 10.9, 11),
        make_response(3, 11, 5),
    ]
    attempts += [
        make_response(4, 20, 10),
        make_response(5, 20, 9),
        make_response(6, 21, 50, offset="3600"),
    ]
    errors_df = forecasts.forecast_error_by_lead(
        retries.distinct_successful_attempts(
            make_dataframe(spark, ATTEMPT_SCHEMA, attempts)
        )
    )
    assert_rows_equal(errors_df, [(2, 2, 0.0, 3.0, 3.0), (1, 1, 1.0, 1.0, 1.0)])


def test_requests_start_after_watermark(spark):
    requests_df = planning.city_requests(
        make_dataframe(
            spark, RUN_SCHEMA, [(1, at(24 * 9), "done,half,new,Done,ahead", 7, False)]
        )
    )
    cache_df = make_dataframe(
        spark,
        "city_query string, city string",
        [(name, name) for name in ("done", "half", "new", "ahead")],
    )
    watermarks_df = make_dataframe(
        spark,
        "city string, watermark timestamp_ntz",
        [("done", at(119)), ("half", at(118)), ("ahead", at(999))],
    )
    plan_df = planning.narrow_requests(requests_df, cache_df, watermarks_df)
    assert sorted(
        collect_tuples(
            plan_df, "list_position", "city", "dates_to_fetch", "dates_saved"
        )
    ) == [
        (0, "done", 5, 3),
        (1, "half", 6, 2),
        (2, "new", 8, 0),
        (3, None, 8, 0),
        (4, "ahead", 0, 8),
    ]


def test_backfill_covers_gaps_and_missing_days_through_today(spark):
    rows = [
        observation(hour, temperature_c=None if hour == 30 else 1.0)
        for hour in (*range(48), *range(72, 96))
    ]
    rows += [
        observation(0, load=2000, latitude=11.0),
        observation(500, "Later", temperature_c=1.0),
    ]
    assert_rows_equal(
        planning.backfill_ranges(observations(spark, rows), date(2024, 1, 6)),
        [
            ("Ash", date(2024, 1, 2), date(2024, 1, 3), 2, 25, 11.0, 20.0),
            ("Ash", date(2024, 1, 5), date(2024, 1, 6), 2, 48, 11.0, 20.0),
        ],
    )
