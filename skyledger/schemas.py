"""Schemas for each pipeline stage, from HTTP attempts to stored observations.

All timestamps are timezone-naive. ``timestamp`` is the city's local time and every ``*_at`` column is UTC, so
no result depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (
        StringType(),
        DoubleType(),
        IntegerType(),
        LongType(),
        TimestampNTZType(),
        DateType(),
        BooleanType(),
    )
}

# Hourly variables requested from the weather service, using its field names and in request order.
MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "windspeed_10m",
    "weathercode",
    "apparent_temperature",
)

REQUEST_KEY = ["run_id", "list_position"]
ATTEMPT_KEY = [*REQUEST_KEY, "attempt"]
HOUR_KEY = ["city", "timestamp"]
DAY_KEY = ["city", "date"]
SITE_KEY = ["latitude", "longitude"]
PLACE_COLUMNS = ["city", "country", "latitude", "longitude"]


def schema_of(**columns: str) -> StructType:
    """Build a schema from column names and SQL type names. Unlike parsing DDL, this needs no active session."""
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in columns.items()]
    )


def _field_with_comment(name: str, type_name: str, comment: str) -> StructField:
    return StructField(name, _TYPES[type_name], metadata={"comment": comment})


_PLACE_FIELDS = {
    "city": "string",
    "country": "string",
    "latitude": "double",
    "longitude": "double",
}
_RAW_HOUR_FIELDS = {
    **_PLACE_FIELDS,
    "timestamp": "string",
    **dict.fromkeys(MEASURES, "string"),
}

RUN_SCHEMA = schema_of(
    run_id="bigint",
    started_at="timestamp_ntz",
    cities="string",
    days_back="int",
    dry_run="boolean",
)
ATTEMPT_SCHEMA = schema_of(
    run_id="bigint",
    list_position="int",
    attempt="int",
    received_at="timestamp_ntz",
    http_status="int",
    error_kind="string",
    body="string",
)
KNOWN_CITY_SCHEMA = schema_of(
    city_query="string", **_PLACE_FIELDS, cached_at="timestamp_ntz"
)
RAW_RECORD_SCHEMA = schema_of(**_RAW_HOUR_FIELDS)
BATCHED_RECORD_SCHEMA = schema_of(
    batch_id="bigint", fetched_at="timestamp_ntz", **_RAW_HOUR_FIELDS
)
RECORD_LINE_SCHEMA = schema_of(line_id="bigint", file_name="string", json_text="string")
PREVIEW_LINE_SCHEMA = schema_of(line_id="bigint", file_name="string", csv_text="string")

OBSERVATION_SCHEMA = StructType(
    [
        _field_with_comment("city", "string", "Name that the geocoder gave the place"),
        _field_with_comment(
            "country", "string", "Country that the geocoder gave the place"
        ),
        _field_with_comment("latitude", "double", "Degrees north"),
        _field_with_comment("longitude", "double", "Degrees east"),
        _field_with_comment(
            "timestamp", "timestamp_ntz", "The hour observed, on the local wall clock"
        ),
        _field_with_comment("date", "date", "Local calendar date of the hour"),
        _field_with_comment("hour_of_day", "bigint", "Local hour, 0 to 23"),
        _field_with_comment(
            "temperature_c", "double", "Degrees Celsius, two metres above ground"
        ),
        _field_with_comment(
            "apparent_temperature_c", "double", "How warm it felt, in degrees Celsius"
        ),
        _field_with_comment(
            "feels_like_delta", "double", "Degrees by which it felt warmer than it was"
        ),
        _field_with_comment(
            "relative_humidity_pct", "double", "Per cent, two metres above ground"
        ),
        _field_with_comment(
            "precipitation",
            "double",
            "Millimetres in the hour; 0 where none was reported",
        ),
        _field_with_comment(
            "windspeed_kmh", "double", "Kilometres an hour, ten metres above ground"
        ),
        _field_with_comment(
            "wmo_weather_code",
            "bigint",
            "WMO code of the weather; -1 where none was reported",
        ),
        _field_with_comment(
            "weather_description", "string", "The weather code in words"
        ),
        _field_with_comment(
            "heat_index_category", "string", "Comfort band of the apparent temperature"
        ),
        _field_with_comment("wind_category", "string", "Band of the wind speed"),
        _field_with_comment(
            "is_rainy_hour", "boolean", "Whether any precipitation fell"
        ),
        _field_with_comment(
            "ingested_at", "timestamp_ntz", "UTC clock of the load that stored the row"
        ),
    ]
)
OBSERVATION_COLUMNS = OBSERVATION_SCHEMA.fieldNames()


class MissingColumnError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast if ``df`` is missing any of ``columns``, listing all missing columns in the error."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnError(f"input lacks the column(s) {', '.join(missing)}")
