"""Small synthetic test datasets dominated by edge cases: ties, boundary values, nulls and malformed text.

Values are sampled from short lists to produce as many kinds of collision between rows as possible.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from skyledger.functions.labels import WEATHER_CODES
from skyledger.schemas import MEASURES, OBSERVATION_COLUMNS
from skyledger.sources.datasets import DATASETS
from tests.support import make_arrow_table, at, observation

CITIES = ["Ash", "ASH", "", ' A, "B" ', "Café", "Café", "～", "\U0001f327"]
COUNTRIES = [None, "unknown", "～", "\U0001f327"]
SITES = [
    (0.0, 179.95),
    (0.0, -179.95),
    (0.1, 180.0),
    (0.3, 179.9),
    (-89.99, 0.0),
    (45.0, 7.0),
]
TEXTS = [
    None,
    "",
    "n/a",
    "NaN",
    "7d",
    "0",
    "-1",
    "+.5",
    " 41 ",
    "4.1e1",
    "54",
    "60",
    "60.5",
    "100",
    "101",
    "30.025",
]
FIRST_HOUR = 20 * 24
LOAD_HOURS = [28 * 24 - 1, 28 * 24, 28 * 24 + 0.001, 29 * 24, 30 * 24]


def _place(draw):
    latitude, longitude = draw.choice(SITES)
    return {
        "city": draw.choice(CITIES),
        "country": draw.choice(COUNTRIES),
        "latitude": latitude,
        "longitude": longitude,
    }


def _random_hour(draw):
    return (
        FIRST_HOUR + 24 * draw.choice([-21, -20, 1, 2, 3, 9, 10]) + draw.randrange(24)
    )


def _random_time_text(draw, hour):
    return draw.choice(
        [f"{at(hour):%Y-%m-%dT%H:%M}"] * 9 + [None, "", "2024-02-30T00:00"]
    )


def _random_observation(draw):
    code = draw.choice([-1, 0, 45, 56, 99])
    hour = _random_hour(draw)
    return observation(
        hour,
        **_place(draw),
        load=draw.choice(LOAD_HOURS),
        temperature_c=(
            1.005 if hour < 0 else draw.choice([None, -99.9, 1.005, 9.005, 20.0])
        ),
        apparent_temperature_c=draw.choice([None, 10.0, 27.0, 41.0, 54.0]),
        relative_humidity_pct=draw.choice([None, 50.05]),
        precipitation=draw.choice([-1.0, 0.0, 0.0, 0.0, 0.005, 0.1, 0.2]),
        windspeed_kmh=draw.choice([None, -1.0, 1.0, 89.0]),
        wmo_weather_code=code,
        weather_description=WEATHER_CODES.get(code, "unknown"),
        heat_index_category=draw.choice(["cold", "unknown"]),
        wind_category=draw.choice(["storm", "unknown"]),
    )


def _random_raw_hour(draw):
    measures = {measure: draw.choice(TEXTS) for measure in MEASURES}
    return {
        **_place(draw),
        "timestamp": _random_time_text(
            draw, _random_hour(draw) + draw.choice([0, 24, 96])
        ),
        **measures,
    }


def _drop_random_fields(draw, fields):
    return {key: value for key, value in fields.items() if draw.random() < 0.93}


def _random_geocode_body(draw):
    place = _place(draw)
    match = _drop_random_fields(draw, {"name": place.pop("city"), **place})
    return {"results": draw.choice([[match]] * 8 + [[], None, [{}, match]])}


def _random_weather_body(draw):
    times = [
        _random_time_text(draw, 28 * 24 + draw.randrange(6))
        for _ in range(draw.randrange(6))
    ]
    arrays = {
        name: draw.choice(
            [[draw.choice([*TEXTS, 3, 20.5]) for _ in range(draw.randrange(7))]] * 8
            + [None, "[1]"]
        )
        for name in (*MEASURES, "extra")
    }
    metadata = {
        "latitude": 1.5,
        "longitude": 2,
        "utc_offset_seconds": draw.choice([0, 0, -1800, 3600.5, "0", None]),
    }
    return _drop_random_fields(
        draw,
        {**metadata, "hourly": _drop_random_fields(draw, {"time": times, **arrays})},
    )


def _maybe_corrupt(draw, text):
    return draw.choice([text] * 15 + [text[:-1], text + "x", "", "[]"])


def _random_attempts(draw, make_body):
    outcomes = [(200, None)] * 8 + [
        (503, None),
        (429, None),
        (302, None),
        (None, "timeout"),
        (None, None),
    ]
    for run_id in range(26):
        for position in range(6):
            for attempt in draw.sample([1, 2, 3, 4], draw.randrange(1, 4)):
                status, error_kind = draw.choice(outcomes)
                received_at = at(28 * 24 + position) + timedelta(
                    minutes=draw.choice([0, 10, 10.01, 60])
                )
                body = (
                    None
                    if draw.random() < 0.04
                    else _maybe_corrupt(draw, json.dumps(make_body(draw)))
                )
                yield from [
                    (run_id, position, attempt, received_at, status, error_kind, body)
                ] * draw.choice([1, 1, 2])


def _random_csv_line(draw):
    row = _random_observation(draw)
    values = (draw.choice([row.get(name)] * 20 + TEXTS) for name in OBSERVATION_COLUMNS)
    return _maybe_corrupt(
        draw,
        ",".join(
            '"' + str(v).replace('"', '""') + '"' if v is not None else ""
            for v in values
        ),
    )


def write_edge_case_datasets(folder: Path, seed: int = 0) -> str:
    draw = random.Random(seed)
    city_lists = [None, "", " ", "Ash, Ash,ash,", " Oak\t,Elm,Ash", "Elm"]
    datasets = {
        "fetch_runs": [
            (
                run_id,
                at(draw.choice(LOAD_HOURS)),
                draw.choice(city_lists),
                draw.choice([None, -2, 0, 30]),
                draw.random() < 0.3,
            )
            for run_id in range(1, 30)
        ],
        "geocode_responses": _random_attempts(draw, _random_geocode_body),
        "weather_responses": _random_attempts(draw, _random_weather_body),
        "known_cities": [
            {
                "city_query": draw.choice(["Ash", "", "Unused"]),
                **_place(draw),
                "cached_at": at(draw.randrange(2)),
            }
            for _ in range(40)
        ],
        "raw_records": [
            {
                "batch_id": draw.randrange(3),
                "fetched_at": at(draw.choice(LOAD_HOURS) + draw.choice([0, 24])),
                **_random_raw_hour(draw),
            }
            for _ in range(1200)
        ],
        "record_lines": [
            (
                n,
                "a",
                _maybe_corrupt(
                    draw, json.dumps(_drop_random_fields(draw, _random_raw_hour(draw)))
                ),
            )
            for n in range(200)
        ],
        "preview_lines": [(n, "a", _random_csv_line(draw)) for n in range(200)],
        "hourly_observations": [_random_observation(draw) for _ in range(4000)],
    }
    for name in ("raw_records", "hourly_observations", "known_cities"):
        datasets[name] += draw.choices(datasets[name][:20], k=300)
    for name, rows in datasets.items():
        pq.write_table(
            make_arrow_table(DATASETS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)
