"""Interpolate site readings onto a regular latitude/longitude grid using inverse distance weighting."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from skyledger.functions.geo import EARTH_RADIUS_KM, great_circle_km
from skyledger.functions.labels import is_plausible_temperature
from skyledger.functions.sql import exprs
from skyledger.operators.versions import max_row_per_site_time, tie_breakers
from skyledger.schemas import SITE_KEY

_POINT_KEY = ["point_latitude", "point_longitude"]
_MIN_DISTANCE_KM = 1
_HOURS = range(24)


def _with_grid_points(
    sites: DataFrame, cell_degrees: float, radius_km: float
) -> DataFrame:
    """Explode each row into one row per cell centre within the radius, with its inverse distance ``weight``."""
    radius_degrees = math.degrees(radius_km / EARTH_RADIUS_KM)
    num_columns = round(360 / cell_degrees)
    half_width = (
        f"degrees(asin(sin(radians({radius_degrees}D)) / cos(radians(latitude))))"
    )
    first_row, last_row = (
        f"floor((latitude {sign} {radius_degrees}D) / {cell_degrees}D)" for sign in "-+"
    )
    first_column, last_column = (
        f"floor((longitude + 180 {sign} {half_width}) / {cell_degrees}D)"
        for sign in "-+"
    )
    covers_pole = f"abs(latitude) + {radius_degrees}D > 89.999"
    column_range = f"IF({covers_pole}, sequence(0L, {num_columns - 1}), sequence({first_column}, {last_column}))"
    distance_km = great_circle_km(*SITE_KEY, *_POINT_KEY)
    return (
        sites.selectExpr("*", f"explode(sequence({first_row}, {last_row})) AS row")
        .selectExpr("*", f"explode({column_range}) AS column")
        .selectExpr(
            *sites.columns,
            f"(row + 0.5D) * {cell_degrees}D AS point_latitude",
            f"(pmod(column, {num_columns}) + 0.5D) * {cell_degrees}D - 180 AS point_longitude",
        )
        .filter(f"abs(point_latitude) < 90 AND {distance_km} <= {radius_km}")
        .selectExpr(
            "*", f"pow(greatest({distance_km}, {_MIN_DISTANCE_KM}), -2) AS weight"
        )
    )


def daily_weather_grid(
    observations: DataFrame, cell_degrees: float = 0.25, radius_km: float = 50
) -> DataFrame:
    """Compute daily mean temperature and total precipitation at each grid cell centre with nearby sites.

    A grid point's hourly value is the mean over the sites within ``radius_km``, weighted by inverse squared
    distance. Only the latest row per site and hour is used, and only if its temperature and precipitation are valid.
    Hours are pivoted into one row per site and day, so gridding shuffles daily rows once, after partial aggregation.
    """
    version_order = ["ingested_at", "city", *tie_breakers(["precipitation"])]
    latest = max_row_per_site_time(observations, ["date", "hour_of_day"], version_order)
    pivot_aggs = (
        f"max(IF(hour_of_day = {hour}, {measure}, NULL)) AS {name}_{hour}"
        for hour in _HOURS
        for name, measure in (("heat", "temperature_c"), ("rain", "precipitation"))
    )
    site_days = (
        latest.filter(
            f"{is_plausible_temperature('temperature_c')} AND precipitation >= 0"
        )
        .groupBy(*SITE_KEY, "date")
        .agg(*exprs(*pivot_aggs))
    )

    def hourly_means(name: str) -> str:
        means = (
            f"sum(weight * {name}_{hour}) / sum(IF(heat_{hour} IS NULL, NULL, weight))"
            for hour in _HOURS
        )
        return f"array_compact(array({', '.join(means)})) AS {name}"

    def array_sum(name: str) -> str:
        return f"aggregate({name}, 0D, (total, value) -> total + value)"

    return (
        _with_grid_points(site_days, cell_degrees, radius_km)
        .groupBy(*_POINT_KEY, "date")
        .agg(*exprs("count(*) AS sites", hourly_means("heat"), hourly_means("rain")))
        .selectExpr(
            "point_latitude AS latitude",
            "point_longitude AS longitude",
            "date",
            "bigint(size(heat)) AS hours",
            "sites",
            f"{array_sum('heat')} / size(heat) AS avg_temp_c",
            f"{array_sum('rain')} AS total_precipitation_mm",
        )
    )
