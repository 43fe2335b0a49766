"""Tests for cleaning raw records and conforming rows to the observation schema."""

from datetime import date, datetime

import pytest

from skyledger.functions.clock import utc_now
from skyledger.operators import quality
from skyledger.operators.cleaning import conform_to_schema, to_observations
from skyledger.schemas import (
    OBSERVATION_SCHEMA,
    OBSERVATION_COLUMNS,
    MissingColumnError,
)
from tests.support import (
    assert_rows_equal,
    at,
    observation,
    observations,
    record,
    records,
    collect_tuples,
)


def test_converts_raw_records_to_observations(spark):
    measures = {
        "temperature_2m": " 30 ",
        "apparent_temperature": "30.125",
        "relative_humidity_2m": "n/a",
    }
    raw = record(
        5, precipitation="1e-1", windspeed_10m="+20", weathercode="61.9", **measures
    )
    expected = observation(
        5,
        temperature_c=30.0,
        apparent_temperature_c=30.125,
        feels_like_delta=0.12,
        precipitation=0.1,
        windspeed_kmh=20.0,
        wmo_weather_code=61,
        weather_description="Slight rain",
        heat_index_category="caution",
        wind_category="moderate breeze",
    )
    assert_rows_equal(
        to_observations(
            records(spark, [raw, raw, record(timestamp="soon")]), "fetched_at"
        ),
        [expected] * 2,
    )


@pytest.mark.parametrize(
    ("legacy", "bands"), [(False, ("unknown", "unknown")), (True, ("cold", "storm"))]
)
def test_missing_readings_use_defaults(spark, legacy, bands):
    cleaned_df = to_observations(
        records(spark, [record()]), at(0), legacy_labels=legacy
    )
    columns = (
        "precipitation",
        "is_rainy_hour",
        "wmo_weather_code",
        "heat_index_category",
        "wind_category",
    )
    assert collect_tuples(cleaned_df, *columns, "ingested_at") == [
        (0.0, False, -1, *bands, at(0))
    ]


def test_default_ingestion_time_is_evaluated_once(spark):
    before = utc_now()
    cleaned_df = to_observations(records(spark, map(record, range(8))))
    (timestamp_row,) = {
        row for _ in range(2) for row in collect_tuples(cleaned_df, "ingested_at")
    }
    assert before <= timestamp_row[0] <= utc_now()


def test_missing_column_error_names_the_column(spark):
    with pytest.raises(MissingColumnError, match="windspeed_10m"):
        to_observations(records(spark, [record()]).drop("windspeed_10m"))


def test_empty_input_returns_observation_columns(spark):
    cleaned_df = to_observations(records(spark, []).selectExpr("*", "1 AS extra"))
    assert cleaned_df.columns == OBSERVATION_COLUMNS
    assert cleaned_df.isEmpty()


def test_conform_to_schema_enforces_types_column_order_and_metadata(spark):
    input_df = observations(spark, [observation(0)]).selectExpr(
        "TIMESTAMP'2024-07-01 12:00:00+02:00' AS ingested_at",
        "'2024-03-10 02:00:00' AS timestamp",
        "'2024-03-10' AS date",
        "NULL AS temperature_c",
        "7 AS windspeed_kmh",
        "'soon' AS hour_of_day",
        "* EXCEPT (ingested_at, timestamp, date, temperature_c, windspeed_kmh, hour_of_day)",
    )
    conformed_df = conform_to_schema(input_df)
    assert conformed_df.schema.toNullable() == OBSERVATION_SCHEMA
    assert collect_tuples(conformed_df, *input_df.columns[:6]) == [
        (
            datetime(2024, 7, 1, 10),
            datetime(2024, 3, 10, 2),
            date(2024, 3, 10),
            None,
            7.0,
            None,
        )
    ]


def test_quality_rules_accept_boundary_and_missing_values(spark):
    boundary = {
        "temperature_2m": "-90",
        "relative_humidity_2m": "100",
        "precipitation": "0",
        "windspeed_10m": "-0.0",
    }
    out_of_range = {
        "temperature_2m": "60.1",
        "relative_humidity_2m": "-1",
        "precipitation": "-.1",
        "windspeed_10m": "-1",
    }
    rows = [
        record(**boundary),
        record(temperature_2m="Infinity"),
        record(timestamp=None, **out_of_range),
    ]
    assert_rows_equal(
        quality.with_rule_violations(records(spark, rows)).select("reasons"),
        [[""], [""], ["time,temperature,humidity,precipitation,wind"]],
    )
