"""Clean and enrich raw records into observations. The steps fuse into one pass without a shuffle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from skyledger.functions import labels, parsing
from skyledger.functions.clock import to_utc_ntz, utc_now
from skyledger.functions.sql import literal
from skyledger.schemas import (
    MEASURES,
    OBSERVATION_SCHEMA,
    OBSERVATION_COLUMNS,
    RAW_RECORD_SCHEMA,
    require_columns,
)

# Maps the API's measure names to stored column names.
STORED_COLUMN_NAMES = {
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "relative_humidity_pct",
    "windspeed_10m": "windspeed_kmh",
    "weathercode": "wmo_weather_code",
    "apparent_temperature": "apparent_temperature_c",
}

_TEXT_PARSERS = {
    DoubleType(): parsing.finite_decimal,
    LongType(): parsing.whole_number,
    DateType(): parsing.iso_date,
    TimestampNTZType(): parsing.iso_date_time,
    BooleanType(): parsing.flag,
}


def _with_expressions(rows: DataFrame, **columns: str) -> DataFrame:
    return rows.withColumns(
        {name: expr(expression) for name, expression in columns.items()}
    )


def parse_timestamps(records: DataFrame) -> DataFrame:
    """Parse the ``timestamp`` string as a local time, or null if it is invalid."""
    return _with_expressions(records, timestamp=parsing.local_time("timestamp"))


def drop_invalid_timestamps(records: DataFrame) -> DataFrame:
    """Drop rows whose timestamp could not be parsed. No other cleaning step drops rows."""
    return records.filter("timestamp IS NOT NULL")


def coerce_numerics(records: DataFrame) -> DataFrame:
    """Parse the six measures as numbers; an unparseable value becomes null and its row is kept."""
    return _with_expressions(
        records, **{measure: parsing.finite_decimal(measure) for measure in MEASURES}
    )


def fill_precipitation(readings: DataFrame) -> DataFrame:
    """Fill null precipitation with zero. No other measure is filled."""
    return _with_expressions(readings, precipitation="coalesce(precipitation, 0D)")


def add_feels_like_delta(readings: DataFrame) -> DataFrame:
    """Add apparent minus actual temperature, rounded half-even to two decimal places."""
    return _with_expressions(
        readings,
        feels_like_delta="rint((apparent_temperature - temperature_2m) * 100) / 100",
    )


def add_bands(readings: DataFrame, legacy_labels: bool = False) -> DataFrame:
    """Add the heat index category and the wind category.

    A null reading is labeled ``unknown``. With ``legacy_labels`` it is ``cold`` or ``storm`` instead, as
    in early loads, for comparison with tables that contain such rows.
    """
    null_heat_label, null_wind_label = (
        ("cold", "storm") if legacy_labels else (labels.UNKNOWN, labels.UNKNOWN)
    )
    return _with_expressions(
        readings,
        heat_index_category=labels.HEAT_BANDS.label(
            "apparent_temperature", null_heat_label
        ),
        wind_category=labels.WIND_BANDS.label("windspeed_10m", null_wind_label),
    )


def add_rain_flag(readings: DataFrame) -> DataFrame:
    """Flag hours with any precipitation, regardless of the weather code."""
    return _with_expressions(readings, is_rainy_hour="precipitation > 0")


def normalize_weather_code(readings: DataFrame) -> DataFrame:
    """Convert the weather code to an integer, using -1 if it is missing."""
    return _with_expressions(readings, weathercode=labels.weather_code("weathercode"))


def add_weather_description(readings: DataFrame) -> DataFrame:
    """Add the description of the normalized weather code."""
    return _with_expressions(
        readings, weather_description=labels.weather_label("weathercode")
    )


def add_time_parts(readings: DataFrame) -> DataFrame:
    """Add the local date and hour of the day."""
    return _with_expressions(
        readings, date="CAST(timestamp AS date)", hour_of_day="bigint(hour(timestamp))"
    )


def stamp_ingested_at(
    readings: DataFrame, clock: str | datetime | None = None
) -> DataFrame:
    """Add ``ingested_at`` from ``clock``: a column name, a fixed UTC time, or by default the current time."""
    return _with_expressions(
        readings,
        ingested_at=clock if isinstance(clock, str) else literal(clock or utc_now()),
    )


def rename_measures(readings: DataFrame) -> DataFrame:
    """Rename the measures to their stored column names, which include the unit."""
    return readings.withColumnsRenamed(STORED_COLUMN_NAMES)


def project_columns(readings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the available observation columns in schema order."""
    input_columns = readings.columns
    return readings.select(
        *keep, *(name for name in OBSERVATION_COLUMNS if name in input_columns)
    )


def clean(records: DataFrame) -> DataFrame:
    """Return records with a valid timestamp, with measures parsed as numbers but still under their API names."""
    require_columns(records, RAW_RECORD_SCHEMA.names)
    return (
        records.transform(parse_timestamps)
        .transform(drop_invalid_timestamps)
        .transform(coerce_numerics)
        .transform(fill_precipitation)
    )


def to_observations(
    records: DataFrame,
    clock: str | datetime | None = None,
    *,
    keep: tuple[str, ...] = (),
    legacy_labels: bool = False,
) -> DataFrame:
    """Clean and enrich raw records into the 19 stored columns, preceded by those named in ``keep``.

    Also supports streaming DataFrames. Records are not deduplicated, and other input columns are dropped.
    """
    return (
        clean(records)
        .transform(add_feels_like_delta)
        .transform(add_bands, legacy_labels)
        .transform(add_rain_flag)
        .transform(normalize_weather_code)
        .transform(add_weather_description)
        .transform(add_time_parts)
        .transform(stamp_ingested_at, clock)
        .transform(rename_measures)
        .transform(project_columns, keep)
    )


def _cast_expr(name: str, source_type: DataType, target_type: DataType) -> str:
    if source_type == target_type:
        return name
    if source_type == StringType():
        return _TEXT_PARSERS[target_type](name)
    value = to_utc_ntz(name) if source_type == TimestampType() else name
    return f"try_cast({value} AS {target_type.simpleString()})"


def conform_to_schema(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast and reorder enriched columns to match the observation schema, regardless of their input types.

    Strings are parsed strictly, timezone-aware timestamps become UTC, and values that cannot be cast become null.
    """
    require_columns(rows, OBSERVATION_COLUMNS)
    schema = rows.schema
    casts = [
        f"{_cast_expr(f.name, schema[f.name].dataType, f.dataType)} AS {f.name}"
        for f in OBSERVATION_SCHEMA
    ]
    return rows.selectExpr(*keep, *casts).to(
        StructType([*(schema[name] for name in keep), *OBSERVATION_SCHEMA])
    )
