"""Detect ambiguous city names that map to more than one site."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import exprs
from skyledger.schemas import DAY_KEY, PLACE_COLUMNS, SITE_KEY
from skyledger.scratch import materialize
from skyledger.spatial.extremes import diameters


def _conflicting_hours(daily_masks: DataFrame) -> DataFrame:
    """Count, per city name, the hours whose bit is set for more than one site."""
    shared_hours = " + ".join(
        f"int(sum(getbit(present, {hour})) > 1)" for hour in range(24)
    )
    return (
        daily_masks.groupBy(*DAY_KEY, *SITE_KEY)
        .agg(*exprs("bit_or(present) AS present"))
        .groupBy(*DAY_KEY)
        .agg(*exprs(f"{shared_hours} AS shared"))
        .groupBy("city")
        .agg(*exprs("sum(shared) AS clashing_hours"))
    )


def ambiguous_city_names(observations: DataFrame) -> DataFrame:
    """Return city names shared by multiple sites, with their maximum distance and number of conflicting hours.

    The table is scanned once and aggregated into a 24-bit mask of observed hours per name, site and day.
    """
    daily_aggs = exprs(
        "bit_or(shiftleft(1, hour(timestamp))) AS present", "count(*) AS row_count"
    )
    daily_masks = materialize(
        observations.groupBy(*PLACE_COLUMNS, "date").agg(*daily_aggs)
    )
    places = materialize(
        daily_masks.groupBy(*PLACE_COLUMNS).agg(*exprs("sum(row_count) AS row_count"))
    )
    city_aggs = exprs(
        "count(DISTINCT latitude, longitude) AS sites",
        "count(DISTINCT country) AS countries",
        "sum(row_count) AS row_count",
    )
    max_distances = diameters(
        places.selectExpr("city AS grp", *SITE_KEY).distinct()
    ).toDF("city", "max_distance_km")
    return (
        places.groupBy("city")
        .agg(*city_aggs)
        .filter("sites > 1")
        .join(max_distances, "city")
        .join(_conflicting_hours(daily_masks), "city")
        .select(
            "city",
            "sites",
            "countries",
            "max_distance_km",
            "row_count",
            "clashing_hours",
        )
    )
