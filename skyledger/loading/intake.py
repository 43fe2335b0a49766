"""Land raw payloads, validate them, and quarantine malformed input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from skyledger.operators import planning
from skyledger.operators.responses import judge_payloads, resolve_places
from skyledger.operators.retries import request_outcomes
from skyledger.schemas import REQUEST_KEY
from skyledger.scratch import materialize
from skyledger.sources.services import Services
from skyledger.sources.tables import Table, Warehouse
from skyledger.sources.text_lines import parse_record_lines

PAYLOADS = "payloads"


def land_payloads(warehouse: Warehouse, **logs: DataFrame) -> Table:
    """Persist each request's final outcome from the per-endpoint attempt logs, so later stages need not refetch."""
    outcomes = (
        request_outcomes(log).selectExpr(f"'{endpoint}' AS endpoint", "*")
        for endpoint, log in logs.items()
    )
    return warehouse.record(PAYLOADS, reduce(DataFrame.union, outcomes))


def fetch_and_land(warehouse: Warehouse, runs: DataFrame, services: Services) -> Table:
    """Geocode the cities in ``runs``, fetch their hourly weather, and persist each request's final outcome."""

    def fetch_attempts(endpoint: str, parameters: DataFrame) -> DataFrame:
        return services.attempts(endpoint, parameters).join(
            parameters, REQUEST_KEY, "left_semi"
        )

    services.note_runs(runs)
    requests = planning.city_requests(runs)
    geocode_log = fetch_attempts("geocode", planning.geocode_parameters(requests))
    weather_log = fetch_attempts(
        "weather",
        planning.weather_parameters(
            requests, resolve_places(request_outcomes(geocode_log))
        ),
    )
    return land_payloads(warehouse, geocode=geocode_log, weather=weather_log)


def validate_payloads(warehouse: Warehouse, weather_payloads: DataFrame) -> DataFrame:
    """Quarantine weather payloads that yield no hourly data, and return every payload's ``verdict`` and hour counts."""
    rejected_body_expr = "IF(verdict = 'ok', NULL, body) AS body"
    validated_df = materialize(
        judge_payloads(weather_payloads).selectExpr(
            *REQUEST_KEY, "verdict", "hours", "valid_hours", rejected_body_expr
        )
    )
    warehouse.quarantine(
        "payloads",
        validated_df.filter("verdict != 'ok'").select(*REQUEST_KEY, "verdict", "body"),
    )
    return validated_df.drop("body")


def validate_record_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Quarantine lines that are not a single JSON object, and return the raw records parsed from the rest."""
    valid_df, rejected_df = parse_record_lines(lines)
    warehouse.quarantine("record_lines", rejected_df)
    return valid_df
