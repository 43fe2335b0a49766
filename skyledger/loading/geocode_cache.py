"""Cache table of geocoding results, so that a resolved city name is never geocoded again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators.planning import (
    cache_entries,
    city_requests,
    geocode_parameters,
)
from skyledger.operators.responses import resolve_places
from skyledger.operators.retries import payloads
from skyledger.operators.rows import first_row_per_key
from skyledger.operators.skew import salted_join
from skyledger.schemas import KNOWN_CITY_SCHEMA, REQUEST_KEY
from skyledger.scratch import materialize
from skyledger.sources.services import Services
from skyledger.sources.tables import Table, Warehouse

GEOCODE_CACHE = "geocode_cache"


def open_cache(warehouse: Warehouse) -> Table:
    """Return the cache table, which has one immutable row per city name as queried."""
    return warehouse.table(GEOCODE_CACHE, KNOWN_CITY_SCHEMA)


def import_known_cities(cache: Table, known_cities: DataFrame) -> None:
    """Insert the latest entry per name from an append-only list, skipping names that are already cached."""
    cache.append(
        cache_entries(known_cities).join(cache.read(), "city_query", "left_anti")
    )


def refresh_cache(cache: Table, runs: DataFrame, services: Services) -> DataFrame:
    """Geocode the uncached city names in ``runs`` and cache the earliest result for each.

    Live services make one call per name, however many runs list it. Returns the new entries with their request keys.
    """
    requests = city_requests(runs, "started_at AS cached_at")
    cached_names = cache.read().select("city_query")
    cache_misses = salted_join(
        requests, cached_names, ["city_query"], "run_id, list_position", "left_anti"
    )
    responses = payloads(services.attempts("geocode", geocode_parameters(cache_misses)))
    resolved_df = resolve_places(
        cache_misses.join(responses.hint("merge"), REQUEST_KEY),
        "city_query",
        "cached_at",
    )
    new_entries = materialize(
        first_row_per_key(
            resolved_df, ["city_query"], "cached_at, run_id, list_position"
        )
    )
    cache.append(new_entries)
    return new_entries
