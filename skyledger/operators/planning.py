"""Plan requests to the geocoding and weather APIs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions.clock import plus_hours, utc_today
from skyledger.functions.sql import exprs, literal
from skyledger.operators.rows import max_row_per_key
from skyledger.operators.skew import salted_join
from skyledger.schemas import MEASURES, PLACE_COLUMNS, REQUEST_KEY, SITE_KEY

# Defaults for runs that specify no cities or no lookback.
DEFAULT_CITIES = ("Chennai", "Mumbai", "Delhi", "Bengaluru", "Hyderabad")
DEFAULT_DAYS_BACK = 7

_TRIM_PATTERN = r"\A\p{IsWhite_Space}++|\p{IsWhite_Space}++\z"


def city_requests(runs: DataFrame, *run_columns: str) -> DataFrame:
    """Explode each run's comma-separated city list into requests with a date range, followed by ``run_columns``.

    Names are trimmed but otherwise unchanged. Duplicate and empty names are kept so that
    ``list_position`` always indexes the original list.
    """
    city_names = (
        f"split(coalesce(nullif(cities, ''), {literal(','.join(DEFAULT_CITIES))}), ',')"
    )
    return runs.selectExpr(
        "*", f"posexplode({city_names}) AS (list_position, typed)"
    ).selectExpr(
        *REQUEST_KEY,
        f"regexp_replace(typed, {literal(_TRIM_PATTERN)}, '') AS city_query",
        f"date_sub(CAST(started_at AS date), coalesce(days_back, {DEFAULT_DAYS_BACK})) AS start_date",
        "CAST(started_at AS date) AS end_date",
        *run_columns,
    )


def geocode_parameters(requests: DataFrame) -> DataFrame:
    """Build geocoding API parameters for each request, one per column, asking for the best match in English."""
    return requests.selectExpr(
        *REQUEST_KEY,
        "city_query AS name",
        "1 AS count",
        "'en' AS language",
        "'json' AS format",
    )


def weather_parameters(requests: DataFrame, places: DataFrame) -> DataFrame:
    """Build weather API parameters for each resolved request, one per column, asking for local times."""
    return requests.join(places.hint("merge"), REQUEST_KEY).selectExpr(
        *REQUEST_KEY,
        *SITE_KEY,
        f"{literal(','.join(MEASURES))} AS hourly",
        "string(start_date) AS start_date",
        "string(end_date) AS end_date",
        "'auto' AS timezone",
        "'iso8601' AS timeformat",
    )


def cache_entries(cache: DataFrame) -> DataFrame:
    """Return the latest entry for each city query in the append-only geocoding cache."""
    return max_row_per_key(cache, ["city_query"], ["cached_at", *PLACE_COLUMNS])


def city_watermarks(observations: DataFrame) -> DataFrame:
    """Return each city's latest stored timestamp as its watermark."""
    return observations.groupBy("city").agg(expr("max(timestamp) AS watermark"))


def narrow_requests(
    requests: DataFrame, cache: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Advance each request's start date to the date of the first hour after its city's watermark."""
    watermark_lookup = cache.select("city_query", "city").join(
        watermarks, "city", "left"
    )
    start = f"greatest(start_date, CAST({plus_hours('watermark', 1)} AS date))"
    total_days, fetch_days = (
        f"bigint(greatest(datediff(end_date, {day}) + 1, 0))"
        for day in ("start_date", start)
    )
    return salted_join(
        requests, watermark_lookup, ["city_query"], "run_id, list_position", "left"
    ).selectExpr(
        *REQUEST_KEY,
        "city",
        "watermark",
        f"{start} AS start_date",
        "end_date",
        f"{fetch_days} AS dates_to_fetch",
        f"{total_days} - {fetch_days} AS dates_saved",
    )


def backfill_ranges(observations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the date ranges to backfill so that each city has a temperature for every hour through ``as_of``.

    Daily coverage is a 24-bit mask, so partial aggregation combines repeated loads before the first shuffle.
    """
    last_day = literal(as_of or utc_today())
    hour_bit = "IF(temperature_c IS NULL, 0, shiftleft(1, hour(timestamp)))"
    daily_coverage = (
        observations.groupBy("city", "date", *SITE_KEY)
        .agg(
            *exprs(f"bit_or({hour_bit}) AS covered", "max(ingested_at) AS ingested_at")
        )
        .groupBy("city", "date")
        .agg(
            *exprs(
                "bit_or(covered) AS covered",
                "max(struct(ingested_at, latitude, longitude)) AS site",
            )
        )
        .selectExpr(
            "city",
            "date AS stored_date",
            "covered",
            "max(site) OVER (PARTITION BY city) AS site",
            f"least(date_sub(lead(date) OVER (PARTITION BY city ORDER BY date), 1), {last_day}) AS until",
        )
        .filter(f"stored_date <= {last_day}")
    )
    incomplete_days = (
        daily_coverage.selectExpr(
            "*", "explode(sequence(unix_date(stored_date), unix_date(until))) AS day"
        )
        .selectExpr(
            "city",
            "site",
            "day",
            "IF(day = unix_date(stored_date), 24 - bit_count(covered), 24) AS missing",
        )
        .filter("missing > 0")
    )
    return (
        incomplete_days.selectExpr(
            "*", "day - row_number() OVER (PARTITION BY city ORDER BY day) AS stretch"
        )
        .groupBy("city", "stretch", "site.latitude", "site.longitude")
        .agg(
            *exprs(
                "date_from_unix_date(min(day)) AS start_date",
                "date_from_unix_date(max(day)) AS end_date",
                "count(*) AS dates",
                "sum(missing) AS missing_hours",
            )
        )
        .select("city", "start_date", "end_date", "dates", "missing_hours", *SITE_KEY)
    )
