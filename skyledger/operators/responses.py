"""Parse geocoding and weather API response bodies. Malformed bodies never raise."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyledger.functions import json_text
from skyledger.functions.labels import UNKNOWN
from skyledger.functions.parsing import finite_decimal, local_time
from skyledger.operators.rows import with_parsed
from skyledger.schemas import MEASURES, REQUEST_KEY


def resolve_places(geocode_payloads: DataFrame, *request_columns: str) -> DataFrame:
    """Return each request's first match plus ``request_columns``, dropping matches that lack a name or coordinates."""
    country_expr = f"IF(variant_get(match, '$.country') IS NULL, '{UNKNOWN}', variant_get(match, '$.country', 'string'))"
    return (
        with_parsed(
            geocode_payloads,
            match=f"variant_get({json_text.json_object('body')}, '$.results[0]')",
        )
        .selectExpr(
            *REQUEST_KEY,
            f"{json_text.json_string('match', '$.name')} AS city",
            f"{country_expr} AS country",
            f"{json_text.json_number('match', '$.latitude')} AS latitude",
            f"{json_text.json_number('match', '$.longitude')} AS longitude",
            *request_columns,
        )
        .filter("city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    )


def parse_bodies(
    weather_payloads: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse each ``body`` once, adding a ``verdict`` and an ``hourly`` struct of the ``time`` and ``measures`` arrays.

    Elements are read as strings, with numbers in their original notation, so one invalid element does not
    invalidate the whole array.
    """
    parse_json = json_text.spelled_object if measures else json_text.json_object
    array_exprs = (
        f"try_variant_get(document, '$.hourly.{key}', 'array<string>') AS {key}"
        for key in ("time", *measures)
    )
    verdict_expr = """
        CASE WHEN body IS NULL THEN 'no_payload'
             WHEN document IS NULL THEN 'malformed'
             WHEN array_size(hourly.time) > 0 THEN 'ok'
             WHEN schema_of_variant(variant_get(document, '$.hourly')) LIKE 'OBJECT%' THEN 'no_time'
             ELSE 'no_hourly' END"""
    documents = with_parsed(weather_payloads, document=parse_json("body"))
    parsed_payloads = with_parsed(documents, hourly=f"struct({', '.join(array_exprs)})")
    return parsed_payloads.selectExpr(
        *weather_payloads.columns, f"{verdict_expr} AS verdict", "hourly"
    )


def count_hours(parsed_payloads: DataFrame) -> DataFrame:
    """Replace ``hourly`` with counts of all ``hours`` and of ``valid_hours`` (those with a parseable timestamp)."""
    valid_times_expr = f"filter(hourly.time, text -> {local_time('text')} IS NOT NULL)"
    return parsed_payloads.selectExpr(
        "* EXCEPT (hourly)",
        "bigint(coalesce(array_size(hourly.time), 0)) AS hours",
        f"bigint(coalesce(array_size({valid_times_expr}), 0)) AS valid_hours",
    )


def judge_payloads(weather_payloads: DataFrame) -> DataFrame:
    """Validate each weather body, adding a ``verdict`` and the ``hours`` and ``valid_hours`` counts."""
    return count_hours(parse_bodies(weather_payloads, measures=()))


def explode_hourly_arrays(parsed_payloads: DataFrame) -> DataFrame:
    """Explode the output of ``parse_bodies`` into one row per ``time`` element, with the measures at the same index."""
    passthrough_columns, (_, *measures) = (
        parsed_payloads.drop("body", "verdict", "hourly").columns,
        parsed_payloads.schema["hourly"].dataType.names,
    )
    measure_arrays = ", ".join(
        f"coalesce(hourly.{measure}, array())" for measure in measures
    )
    zipped_expr = (
        f"slice(arrays_zip(hourly.time, {measure_arrays}), 1, array_size(hourly.time))"
    )
    return (
        parsed_payloads.selectExpr(
            *passthrough_columns, f"posexplode({zipped_expr}) AS (hour_index, hour)"
        )
        .select(*passthrough_columns, "hour_index", "hour.*")
        .toDF(*passthrough_columns, "hour_index", "timestamp", *measures)
    )


def flatten_hours(weather_payloads: DataFrame) -> DataFrame:
    """Flatten each ``body`` into one row per hour, with ``hour_index``, ``timestamp`` and the raw measure strings.

    The ``time`` array determines the row count: short or missing measure arrays are padded with nulls, and
    extra values are ignored. Other columns are copied to every row.
    """
    return explode_hourly_arrays(parse_bodies(weather_payloads))


def with_header(
    weather_payloads: DataFrame, **extractors: Callable[[str, str], str]
) -> DataFrame:
    """Filter to valid JSON payloads and extract top-level fields with the given ``json_text`` functions."""
    documents = with_parsed(
        weather_payloads, document=json_text.json_object("body")
    ).filter("document IS NOT NULL")
    field_exprs = (
        f"{extract('document', f'$.{key}')} AS {key}"
        for key, extract in extractors.items()
    )
    return documents.selectExpr(*weather_payloads.columns, *field_exprs)


def flatten_temperatures(valid_payloads: DataFrame) -> DataFrame:
    """Flatten each ``body`` into hourly ``local_time`` and ``temperature_c`` rows, dropping unparseable timestamps."""
    measures = ["temperature_2m"]
    hourly_df = explode_hourly_arrays(parse_bodies(valid_payloads, measures))
    typed_df = with_parsed(
        hourly_df,
        local_time=local_time("timestamp"),
        temperature_c=finite_decimal("temperature_2m"),
    )
    return typed_df.filter("local_time IS NOT NULL").drop("timestamp", *measures)
