"""Data quality checks on incoming data, before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.json_text import json_length, json_object
from skyledger.functions.labels import is_plausible_temperature, weather_label
from skyledger.functions.parsing import finite_decimal, local_time
from skyledger.functions.sql import exprs, literal, is_in
from skyledger.operators.cleaning import clean, normalize_weather_code, parse_timestamps
from skyledger.operators.rows import with_parsed
from skyledger.schemas import MEASURES


def range_violations(
    temperature: str, humidity: str, precipitation: str, wind: str
) -> dict[str, str]:
    """Return a SQL predicate for each of the four readings that matches physically impossible values."""
    return {
        "temperature": f"NOT {is_plausible_temperature(temperature)}",
        "humidity": f"{humidity} NOT BETWEEN 0 AND 100",
        "precipitation": f"{precipitation} < 0",
        "wind": f"{wind} < 0",
    }


# Violation predicates for raw records, by rule name. A missing measure is not a violation.
RECORD_RULES = {
    "time": f"{local_time('timestamp')} IS NULL",
    **range_violations(
        *map(
            finite_decimal,
            (
                "temperature_2m",
                "relative_humidity_2m",
                "precipitation",
                "windspeed_10m",
            ),
        )
    ),
}


def with_rule_violations(records: DataFrame) -> DataFrame:
    """Add ``reasons``: the comma-separated names of the rules that a raw record violates, empty if none."""
    violations = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in RECORD_RULES.items()
    )
    return records.selectExpr("*", f"concat_ws(',', {violations}) AS reasons")


def invalid_timestamp_count(records: DataFrame) -> DataFrame:
    """Count the rows per batch that cleaning keeps and those it drops for an invalid timestamp."""
    counts = exprs(
        "count(*) AS raw_rows",
        "count(timestamp) AS kept_rows",
        "count(*) - count(timestamp) AS invalid_rows",
    )
    return parse_timestamps(records).groupBy("batch_id").agg(*counts)


def null_profile(records: DataFrame) -> DataFrame:
    """Return per-batch null counts for the measures that still have nulls after cleaning."""
    return (
        clean(records)
        .groupBy("batch_id")
        .agg(
            *exprs(
                *(f"count(*) - count({measure}) AS {measure}" for measure in MEASURES)
            )
        )
        .unpivot("batch_id", list(MEASURES), "column_name", "null_count")
        .filter("null_count > 0")
    )


def weather_code_usage(records: DataFrame) -> DataFrame:
    """Count rows and distinct cities per weather code. Codes without a label show as ``unknown``."""
    return (
        normalize_weather_code(clean(records))
        .groupBy("weathercode")
        .agg(*exprs("count(*) AS row_count", "count(DISTINCT city) AS cities"))
        .selectExpr(
            "weathercode AS wmo_weather_code",
            f"{weather_label('weathercode')} AS weather_description",
            "row_count",
            "cities",
        )
    )


def payload_schema_drift(responses: DataFrame) -> DataFrame:
    """Count payloads per day and hourly field: absent, non-array, or shorter than, as long as or longer than ``time``.

    Fields are discovered from the payloads, so renamed or added fields appear alongside the expected six.
    """
    hourly_fields = (
        f"try_variant_get({json_object('body')}, '$.hourly', 'map<string, variant>')"
    )
    field_names = (
        f"array_union(map_keys(lengths), array({', '.join(map(literal, MEASURES))}))"
    )
    field_length = "lengths[field_name]"
    time_length = "lengths['time']"
    return (
        with_parsed(
            responses,
            lengths=f"transform_values({hourly_fields}, (name, value) -> {json_length('value')})",
        )
        .filter(f"{time_length} > 0")
        .selectExpr(
            "CAST(received_at AS date) AS received_date",
            "lengths",
            f"explode({field_names}) AS field_name",
        )
        .groupBy("received_date", "field_name")
        .agg(
            *exprs(
                "count_if(map_contains_key(lengths, field_name)) AS present",
                f"count_if({field_length} < {time_length}) AS short_count",
                f"count_if({field_length} = {time_length}) AS matching_count",
                f"count_if({field_length} > {time_length}) AS long_count",
            )
        )
        .selectExpr(
            "received_date",
            "field_name",
            f"{is_in('field_name', MEASURES)} AS expected",
            # Every payload has a time field, so max(present) is the day's payload count.
            "max(present) OVER (PARTITION BY received_date) - present AS absent_count",
            "present - short_count - matching_count - long_count AS null_count",
            "short_count",
            "matching_count",
            "long_count",
        )
        .filter("field_name != 'time'")
    )
