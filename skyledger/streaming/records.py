"""Streaming jobs that consume raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import session_window, window
from pyspark.sql.types import StructType

from skyledger.functions.clock import start_of_week
from skyledger.functions.sql import exprs
from skyledger.operators.cleaning import (
    drop_invalid_timestamps,
    parse_timestamps,
    to_observations,
)
from skyledger.operators.series import DANGEROUS_HEAT_C
from skyledger.operators.versions import newest_versions
from skyledger.schemas import DAY_KEY, HOUR_KEY, MEASURES, OBSERVATION_SCHEMA
from skyledger.sources.tables import Warehouse
from skyledger.streaming.keyed import KeyedTable
from skyledger.streaming.sinks import StreamJob, append_to, merge_into, upsert_into
from skyledger.streaming.state import deduplicate_stream, with_event_time

_CITY_BUCKETS = 8
_CITY_BUCKET = f"int(pmod(xxhash64(city), {_CITY_BUCKETS})) AS bucket"

# Adjacent session windows merge, so use the longest gap that is still under a day.
_ALERT_GAP = "23 hours 59 minutes 59 seconds"
_ALERT_KEY = ["city", "start_time"]


def _observations(records: DataFrame) -> DataFrame:
    return to_observations(records, "fetched_at", keep=("fetched_at",))


def new_or_revised_records(
    warehouse: Warehouse, records: DataFrame, horizon: str | None = None
) -> StreamJob:
    """Append each version of a city-hour when it is first seen, dropping unchanged duplicates."""
    dedup_cols = [*HOUR_KEY, *MEASURES]
    valid_records = drop_invalid_timestamps(parse_timestamps(records)).select(
        *dedup_cols
    )
    deduplicated = deduplicate_stream(valid_records, dedup_cols, "timestamp", horizon)
    versions = deduplicated.selectExpr(
        *dedup_cols, f"{start_of_week('timestamp')} AS week"
    )
    return append_to(
        warehouse.table("record_versions", versions.schema, "week"), versions
    )


def _newer_versions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return incoming rows that supersede the stored ones. Ties are broken by value, so batch order does not matter."""
    versions = stored.selectExpr("*", "true AS stored").unionByName(
        arrived.selectExpr("*", "false AS stored")
    )
    newer = (
        newest_versions(versions, then_by=["stored"], by_date=True)
        .filter("NOT stored")
        .drop("stored")
    )
    # -0.0 and 0.0 compare equal, so normalize to 0.0 to keep the result independent of arrival order.
    return newer.withColumns(
        {name: newer[name] + 0.0 for name, dtype in newer.dtypes if dtype == "double"}
    )


def keyed_observations(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Maintain a table with the latest version of each city-hour. The table itself is the only state."""
    table = KeyedTable.open(
        warehouse,
        "keyed_observations",
        OBSERVATION_SCHEMA,
        HOUR_KEY,
        "date",
        shuffle_by=DAY_KEY,
    )
    # Fetches cover whole days, and rows compress far better when shuffled by city-day than by hour.
    return merge_into(
        table,
        to_observations(records, "fetched_at"),
        DAY_KEY,
        _newer_versions,
        ranged=True,
    )


def current_conditions(warehouse: Warehouse, records: DataFrame) -> StreamJob:
    """Maintain a table of each city's latest observation with a non-null temperature."""
    reading = "struct(timestamp, fetched_at, temperature_c, apparent_temperature_c, windspeed_kmh)"
    latest = (
        _observations(records)
        .filter("temperature_c IS NOT NULL")
        .groupBy("city")
        .agg(*exprs(f"max({reading}) AS latest", "count(*) AS records_seen"))
        .selectExpr("city", "latest.*", "records_seen", _CITY_BUCKET)
    )
    return upsert_into(
        KeyedTable.open(
            warehouse, "current_conditions", latest.schema, ["city"], "bucket"
        ),
        latest,
    )


def daily_digest(
    warehouse: Warehouse, records: DataFrame, horizon: str | None = None
) -> StreamJob:
    """Maintain unrounded daily aggregates per city over all records, including duplicates."""
    aggregations = exprs(
        "count(*) AS row_count",
        "avg(temperature_c) AS avg_temp_c",
        "min(temperature_c) AS min_temp_c",
        "max(temperature_c) AS max_temp_c",
        "avg(apparent_temperature_c) AS avg_feels_like_c",
        "avg(relative_humidity_pct) AS avg_humidity_pct",
        "sum(precipitation) AS total_precipitation_mm",
        "count_if(is_rainy_hour) AS rainy_hours",
        "avg(windspeed_kmh) AS avg_windspeed_kmh",
        f"{start_of_week('date')} AS week",
    )
    end_of_day = "CAST(date_add(date, 1) AS timestamp_ntz)"
    by_day = with_event_time(_observations(records), end_of_day, horizon).groupBy(
        *DAY_KEY, "event_time"
    )
    digest = by_day.agg(*aggregations).drop("event_time")
    return upsert_into(
        KeyedTable.open(warehouse, "daily_digest", digest.schema, DAY_KEY, "week"),
        digest,
    )


def _merge_window_hours(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changed hours into each window's hourly rainfall map and recompute its aggregates."""
    window_key = ["city", "window_start", "window_end", "week"]
    changed = changes.groupBy(*window_key).agg(
        *exprs("map_from_entries(collect_list(struct(timestamp, rain))) AS changed")
    )
    merged_map = (
        "map_zip_with(rain_by_hour, changed, (hour, old, new) -> coalesce(new, old))"
    )
    return (
        changed.join(stored, window_key, "left")
        .selectExpr(*window_key, f"coalesce({merged_map}, changed) AS rain_by_hour")
        .selectExpr(
            "*",
            "size(rain_by_hour) AS hours",
            "size(filter(map_values(rain_by_hour), rain -> rain > 0)) AS rainy_hours",
            "aggregate(map_values(rain_by_hour), 0D, (total, rain) -> total + rain) AS total_rain_mm",
        )
    )


def sliding_rainfall(
    warehouse: Warehouse, records: DataFrame, horizon: str | None = None
) -> StreamJob:
    """Maintain each city's rainfall over 24-hour windows that slide every six hours, counting each hour once.

    The streaming state tracks the latest version of each hour. Each window row stores its hourly values, so a
    revised hour updates the four windows that contain it.
    """
    changes = (
        with_event_time(_observations(records), "timestamp", horizon)
        .groupBy(*HOUR_KEY, "event_time")
        .agg(*exprs("max(struct(fetched_at, precipitation)).precipitation AS rain"))
        .select("*", window("timestamp", "24 hours", "6 hours"))
        .selectExpr(
            *HOUR_KEY,
            "rain",
            "window.start AS window_start",
            "window.end AS window_end",
            f"{start_of_week('window.start')} AS week",
        )
    )
    schema = StructType.fromDDL(
        "city string, window_start timestamp_ntz, window_end timestamp_ntz, hours bigint, rainy_hours bigint,"
        " total_rain_mm double, rain_by_hour map<timestamp_ntz, double>, week date"
    )
    table = KeyedTable.open(
        warehouse, "sliding_rainfall", schema, ["city", "window_start"], "week"
    )
    return merge_into(table, changes, table.key, _merge_window_hours)


def _merge_alerts(stored: DataFrame, hours: DataFrame) -> DataFrame:
    """Re-sessionize stored alerts with ``hours``. Return changed alerts and tombstones for superseded keys."""
    stored_hours = stored.selectExpr("*", "explode(timestamps) AS timestamp")
    merged = (
        stored_hours.select(*hours.columns)
        .union(hours)
        .groupBy("city", "bucket", session_window("timestamp", _ALERT_GAP))
        .agg(
            *exprs(
                "min(timestamp) AS start_time",
                "max(timestamp) AS end_time",
                "size(collect_set(timestamp)) AS dangerous_hours",
                "max(peak_apparent_c) AS peak_apparent_c",
                "min(first_fetched_at) AS first_fetched_at",
                "sort_array(collect_set(timestamp)) AS timestamps",
            )
        )
        .select(*stored.columns)
    )
    tombstones = stored.join(merged, _ALERT_KEY, "left_anti").selectExpr(
        "*", "true AS removed"
    )
    return (
        merged.exceptAll(stored)
        .selectExpr("*", "false AS removed")
        .unionByName(tombstones)
    )


def heat_alerts(
    warehouse: Warehouse, records: DataFrame, horizon: str | None = None
) -> StreamJob:
    """Maintain one alert per city and heat wave (a session of dangerously hot hours less than a day apart).

    Each alert row stores its hours, so late data can extend an alert or merge it with the next.
    """
    dangerous_heat = _observations(records).filter(
        f"apparent_temperature_c >= {DANGEROUS_HEAT_C}"
    )
    hours = (
        with_event_time(dangerous_heat, "timestamp", horizon)
        .groupBy(*HOUR_KEY, "event_time")
        .agg(
            *exprs(
                "max(apparent_temperature_c) AS peak_apparent_c",
                "min(fetched_at) AS first_fetched_at",
            )
        )
        .selectExpr("* EXCEPT (event_time)", _CITY_BUCKET)
    )
    schema = StructType.fromDDL(
        "city string, start_time timestamp_ntz, end_time timestamp_ntz, dangerous_hours bigint, peak_apparent_c double,"
        " first_fetched_at timestamp_ntz, timestamps array<timestamp_ntz>, bucket int"
    )
    table = KeyedTable.open(warehouse, "heat_alerts", schema, _ALERT_KEY, "bucket")
    return merge_into(table, hours, ["city"], _merge_alerts)
