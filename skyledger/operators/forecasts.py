"""Align fetched readings to UTC to identify forecasts and measure their error."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import minus_seconds, seconds_between
from skyledger.functions.json_text import json_integer, json_number
from skyledger.functions.sql import exprs
from skyledger.operators.responses import flatten_temperatures, with_header
from skyledger.schemas import REQUEST_KEY, SITE_KEY


def utc_aligned_readings(responses: DataFrame) -> DataFrame:
    """Return each fetched temperature with its UTC time, flagged as a forecast if later than ``received_at``."""
    readings = flatten_temperatures(
        with_header(
            responses.filter("body IS NOT NULL"), utc_offset_seconds=json_integer
        )
    )
    utc_time = minus_seconds("local_time", "utc_offset_seconds")
    return readings.selectExpr(
        *REQUEST_KEY,
        "hour_index",
        "city",
        "local_time",
        "utc_offset_seconds",
        f"{utc_time} AS utc_time",
        f"{utc_time} > received_at AS is_forecast",
        "temperature_c",
    )


def _readings_with_lead(responses: DataFrame) -> DataFrame:
    """Return each grid point's temperatures with the lead time rounded up to whole hours; 0 for non-forecasts."""
    parsed = with_header(
        responses,
        latitude=json_number,
        longitude=json_number,
        utc_offset_seconds=json_number,
    ).dropna()
    lead_hours = f"ceil(({seconds_between('received_at', 'local_time')} - utc_offset_seconds) / 3600)"
    return (
        flatten_temperatures(parsed)
        .filter("temperature_c IS NOT NULL")
        .selectExpr(
            "*", "temperature_c AS reading", f"greatest({lead_hours}, 0) AS lead_hours"
        )
    )


def forecast_error_by_lead(responses: DataFrame) -> DataFrame:
    """Compute temperature forecast error per lead hour, against the actuals the API later reported.

    Identical readings are pre-aggregated, leaving at most one row per lead and temperature for each
    grid point and hour. Duplicate responses therefore do not enlarge the window that finds the actual.
    """
    site_hour_window = "OVER (PARTITION BY latitude, longitude, local_time)"
    latest_actual = f"max(IF(lead_hours = 0, struct(received_at, reading), NULL)) {site_hour_window}"
    return (
        _readings_with_lead(responses)
        .groupBy(*SITE_KEY, "local_time", "lead_hours", "reading")
        .agg(*exprs("count(*) AS times", "max(received_at) AS received_at"))
        .selectExpr(
            "lead_hours", "times", f"reading - ({latest_actual}).reading AS error"
        )
        .filter("lead_hours > 0 AND error IS NOT NULL")
        .groupBy("lead_hours")
        .agg(
            *exprs(
                "sum(times) AS forecasts",
                "sum(times * error) / sum(times) AS mean_error_c",
                "sum(times * abs(error)) / sum(times) AS mean_abs_error_c",
                "sqrt(sum(times * error * error) / sum(times)) AS rms_error_c",
            )
        )
    )
