"""The seven standard reports. They do not deduplicate the table, so an hour loaded twice counts twice."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from skyledger.functions.clock import utc_today
from skyledger.functions.exact import percentage, rounded_mean, rounded_sum
from skyledger.functions.sql import exprs, literal

RECENT_DAYS = 7
HOTTEST_HOURS_LIMIT = 20


def recent_days(
    observations: DataFrame, as_of: date | None = None, days: int = RECENT_DAYS
) -> DataFrame:
    """Keep rows dated ``days`` before ``as_of`` (today in UTC by default) or later. Older partitions are pruned."""
    return observations.filter(
        f"date >= {literal((as_of or utc_today()) - timedelta(days))}"
    )


def daily_summary(observations: DataFrame, as_of: date | None = None) -> DataFrame:
    """Summarize temperature, humidity, rain and wind per city and day over the last week, latest day first."""
    metrics = exprs(
        f"{rounded_mean('temperature_c', 2)} AS avg_temp_c",
        "round(min(temperature_c), 2) AS min_temp_c",
        "round(max(temperature_c), 2) AS max_temp_c",
        f"{rounded_mean('apparent_temperature_c', 2)} AS avg_feels_like_c",
        f"{rounded_mean('relative_humidity_pct', 1)} AS avg_humidity_pct",
        f"{rounded_sum('precipitation', 2)} AS total_precipitation_mm",
        "count_if(is_rainy_hour) AS rainy_hours",
        f"{rounded_mean('windspeed_kmh', 1)} AS avg_windspeed_kmh",
    )
    return (
        recent_days(observations, as_of)
        .groupBy("city", "date")
        .agg(*metrics)
        .orderBy(desc("date"), "city")
    )


def hottest_hours(
    observations: DataFrame, limit: int = HOTTEST_HOURS_LIMIT
) -> DataFrame:
    """Return the top rows by apparent temperature. The other columns break ties, so the result is deterministic."""
    columns = [
        "city",
        "timestamp",
        "temperature_c",
        "apparent_temperature_c",
        "feels_like_delta",
        "heat_index_category",
        "relative_humidity_pct",
    ]
    return (
        observations.select(*columns)
        .orderBy(desc("apparent_temperature_c"), *columns)
        .limit(limit)
    )


def share_of_city(
    observations: DataFrame,
    label_col: str,
    count_col: str = "hours",
    pct_col: str = "pct",
) -> DataFrame:
    """Count rows per city and ``label_col`` value, with their percentage of the city total, most frequent first."""
    pct_of_city = percentage(count_col, f"sum({count_col}) OVER (PARTITION BY city)")
    return (
        observations.groupBy("city", label_col)
        .agg(expr(f"count(*) AS {count_col}"))
        .selectExpr("*", f"{pct_of_city} AS {pct_col}")
        .orderBy("city", desc(count_col), label_col)
    )


def heat_distribution(observations: DataFrame) -> DataFrame:
    """Return the distribution of each city's hours across heat index categories."""
    return share_of_city(
        observations, "heat_index_category", "hour_count", "pct_of_hours"
    )


def condition_frequency(observations: DataFrame) -> DataFrame:
    """Return the distribution of each city's hours across weather conditions."""
    return share_of_city(observations, "weather_description")


def hourly_profile(observations: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity and wind speed per city and hour of the day."""
    means = exprs(
        f"{rounded_mean('temperature_c', 2)} AS avg_temp_c",
        f"{rounded_mean('relative_humidity_pct', 1)} AS avg_humidity_pct",
        f"{rounded_mean('windspeed_kmh', 1)} AS avg_windspeed_kmh",
    )
    return (
        observations.groupBy("city", "hour_of_day")
        .agg(*means)
        .orderBy("city", "hour_of_day")
    )


def rainfall_ranking(observations: DataFrame) -> DataFrame:
    """Return each city's total rainfall and percentage of rainy hours, highest rainfall first."""
    metrics = exprs(
        f"{rounded_sum('precipitation', 2)} AS total_rain_mm",
        "count_if(is_rainy_hour) AS rainy_hours",
        "count(*) AS total_hours",
        f"{percentage('count_if(is_rainy_hour)', 'count(*)')} AS rainy_hour_pct",
    )
    return (
        observations.groupBy("city")
        .agg(*metrics)
        .orderBy(desc("total_rain_mm"), "city")
    )


def duplicate_keys(observations: DataFrame) -> DataFrame:
    """Return the city-hours that are stored more than once, highest row count first."""
    return (
        observations.groupBy("city", "timestamp")
        .agg(expr("count(*) AS row_count"))
        .filter("row_count > 1")
        .orderBy(desc("row_count"), "city", "timestamp")
    )


def standard_reports(
    as_of: date | None = None,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return all seven reports by name, each as a function of the observations DataFrame."""
    return {
        "daily_summary": partial(daily_summary, as_of=as_of),
        "hottest_hours": hottest_hours,
        "heat_distribution": heat_distribution,
        "hourly_profile": hourly_profile,
        "rainfall_ranking": rainfall_ranking,
        "condition_frequency": condition_frequency,
        "duplicate_keys": duplicate_keys,
    }
