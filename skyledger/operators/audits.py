"""Audits of how repeated loads affected the stored table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from skyledger.functions.clock import epoch_minutes, plus_hours, utc_today
from skyledger.functions.names import casefold_key
from skyledger.functions.sql import exprs, literal
from skyledger.operators.planning import DEFAULT_DAYS_BACK
from skyledger.operators.rows import max_row_per_key
from skyledger.operators.sizing import in_ranges
from skyledger.operators.skew import with_preceding_aggregate, with_lag
from skyledger.operators.versions import tie_breakers
from skyledger.schemas import HOUR_KEY

REVISABLE_MEASURES = (
    "temperature_c",
    "apparent_temperature_c",
    "relative_humidity_pct",
    "precipitation",
    "windspeed_kmh",
    "wmo_weather_code",
)

# The number of loads per city or hour is unbounded, so split windows into one-minute slices to limit skew.
_LOAD_WINDOW_ARGS = {"order": "ingested_at", "slice_by": epoch_minutes("ingested_at")}


def load_overlap(observations: DataFrame) -> DataFrame:
    """Count the new city-hours, reloaded city-hours and duplicate rows within each load."""
    key_counts = observations.groupBy(*HOUR_KEY, "ingested_at").agg(
        *exprs("count(*) AS copies")
    )
    load_stats = key_counts.groupBy("ingested_at").agg(
        *exprs(
            "sum(copies) AS row_count",
            "count(DISTINCT city) AS cities",
            "min(timestamp) AS first_timestamp",
            "max(timestamp) AS last_timestamp",
            "count(*) AS keys",
        )
    )
    first_loads = observations.groupBy(*HOUR_KEY).agg(
        *exprs("min(ingested_at) AS ingested_at")
    )
    new_key_counts = first_loads.groupBy("ingested_at").agg(*exprs("count(*) AS added"))
    return load_stats.join(new_key_counts, "ingested_at", "left").selectExpr(
        "* EXCEPT (keys, added)",
        "coalesce(added, 0) AS new_keys",
        "keys - coalesce(added, 0) AS reloaded_keys",
        "row_count - keys AS repeated_rows",
    )


def reading_revisions(observations: DataFrame) -> DataFrame:
    """Build a change feed with one row per city-hour measure that changed from the previous load."""
    partitioned = in_ranges(observations, HOUR_KEY)
    versions = max_row_per_key(
        partitioned, [*HOUR_KEY, "ingested_at"], tie_breakers(REVISABLE_MEASURES)
    )
    readings = versions.select(*HOUR_KEY, "ingested_at", *REVISABLE_MEASURES)
    version_struct = f"struct(ingested_at, {', '.join(REVISABLE_MEASURES)})"
    stack_args = ", ".join(
        f"'{name}', double(before.{name}), double({name})"
        for name in REVISABLE_MEASURES
    )
    return (
        with_lag(readings, "before", version_struct, key=HOUR_KEY, **_LOAD_WINDOW_ARGS)
        .filter("before IS NOT NULL")
        .selectExpr(
            *HOUR_KEY,
            "ingested_at",
            "before.ingested_at AS previous_ingested_at",
            f"stack({len(REVISABLE_MEASURES)}, {stack_args}) AS (measure, old_value, new_value)",
        )
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            *HOUR_KEY,
            "ingested_at",
            "measure",
            "previous_ingested_at",
            "old_value",
            "new_value",
        )
    )


def location_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 city dimension, with a new version whenever a city's country or coordinates change."""
    load_locations = (
        observations.select("city", "ingested_at", "latitude", "longitude", "country")
        .distinct()
        .groupBy("city", "ingested_at")
        .agg(*exprs("max(struct(latitude, longitude, country)) AS location"))
    )
    change_flags = with_lag(
        load_locations, "before", "location", key=["city"], **_LOAD_WINDOW_ARGS
    ).selectExpr(
        *load_locations.columns, "int(location IS DISTINCT FROM before) AS moved"
    )
    # A load that starts a version is also grouped with the previous version to set that version's valid_to.
    return (
        with_preceding_aggregate(
            change_flags,
            "earlier_moves",
            "sum",
            "moved",
            key=["city"],
            **_LOAD_WINDOW_ARGS,
        )
        .selectExpr(
            "*",
            "explode(sequence(int(earlier_moves), int(earlier_moves + moved))) AS version",
        )
        .selectExpr("*", "version < earlier_moves + moved AS closes")
        .filter("version > 0")
        .groupBy("city", "version")
        .agg(
            *exprs(
                "max(location) FILTER (WHERE NOT closes) AS location",
                "min(ingested_at) AS valid_from",
                "max(ingested_at) FILTER (WHERE closes) AS valid_to",
                "count_if(NOT closes) AS loads",
            )
        )
        .select(
            "city",
            "version",
            "location.country",
            "location.latitude",
            "location.longitude",
            "valid_from",
            "valid_to",
            "loads",
        )
    )


def stale_cities(observations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return cities whose next expected hour is dated before ``as_of``, with the lookback needed to catch up."""
    next_date = f"CAST({plus_hours('last_timestamp', 1)} AS date)"
    return (
        observations.groupBy("city")
        .agg(
            *exprs(
                "max(timestamp) AS last_timestamp",
                "max(ingested_at) AS last_ingested_at",
            )
        )
        .selectExpr(
            "*",
            f"datediff({literal(as_of or utc_today())}, {next_date}) AS days_behind",
        )
        .filter("days_behind > 0")
        .selectExpr("*", f"days_behind > {DEFAULT_DAYS_BACK} AS needs_backfill")
    )


def name_variants(observations: DataFrame) -> DataFrame:
    """Return city names that differ only in case or Unicode form, each with the most frequent spelling."""
    partition_clause = "PARTITION BY folded"
    return (
        observations.groupBy("city")
        .agg(*exprs("count(*) AS row_count"))
        .withColumn("folded", casefold_key("city"))
        .selectExpr(
            "* EXCEPT (folded)",
            f"first(city) OVER ({partition_clause} ORDER BY row_count DESC, city) AS commonest_spelling",
            f"count(*) OVER ({partition_clause}) AS spellings",
        )
        .filter("spellings > 1")
    )
