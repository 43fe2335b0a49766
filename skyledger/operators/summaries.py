"""Aggregate metrics and rankings over deduplicated city-hours."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import start_of_week
from skyledger.functions.exact import rounded_sum
from skyledger.functions.labels import HEAT_BANDS, MISSING_CODE, UNKNOWN, WIND_BANDS
from skyledger.functions.sql import exprs
from skyledger.operators.rows import top_n_per_key
from skyledger.operators.skew import with_rank
from skyledger.operators.versions import newest_versions
from skyledger.schemas import DAY_KEY
from skyledger.scratch import materialize

# Maps each wind band to its hour-count column.
_WIND_COLUMNS = {
    "calm": "calm_hours",
    "light breeze": "light_hours",
    "moderate breeze": "moderate_hours",
    "strong breeze": "strong_hours",
    "near gale": "near_gale_hours",
    "storm": "storm_hours",
    UNKNOWN: "unknown_hours",
}


def daily_metrics(hourly_df: DataFrame) -> DataFrame:
    """Compute unrounded temperature and rainfall metrics per city and day."""
    return hourly_df.groupBy(*DAY_KEY).agg(
        *exprs(
            "count(*) AS hours",
            "avg(temperature_c) AS avg_temp_c",
            "min(temperature_c) AS min_temp_c",
            "max(temperature_c) AS max_temp_c",
            "sum(precipitation) AS total_precipitation_mm",
            "count_if(is_rainy_hour) AS rainy_hours",
        )
    )


def deduplicated_rainfall_ranking(observations: DataFrame) -> DataFrame:
    """Rank cities by deduplicated rainfall, alongside the totals and ranks that include duplicate loads."""
    total_rain_expr = rounded_sum("precipitation", 2)
    deduplicated_totals = (
        newest_versions(observations, "precipitation", "is_rainy_hour")
        .groupBy("city")
        .agg(
            *exprs(
                "count(*) AS total_hours",
                "count_if(is_rainy_hour) AS rainy_hours",
                f"{total_rain_expr} AS total_rain_mm",
            )
        )
    )
    stored_totals = observations.groupBy("city").agg(
        *exprs("count(*) AS stored_hours", f"{total_rain_expr} AS stored_rain_mm")
    )
    city_totals = materialize(deduplicated_totals.join(stored_totals, "city"))
    deduplicated_ranks = with_rank(
        city_totals.select(*deduplicated_totals.columns),
        "rain_rank",
        "total_rain_mm",
        spread_by="city",
    )
    stored_ranks = with_rank(
        city_totals.select(*stored_totals.columns),
        "stored_rank",
        "stored_rain_mm",
        spread_by="city",
    )
    return deduplicated_ranks.join(stored_ranks, "city")


def weekly_rainfall_ranks(hourly_df: DataFrame) -> DataFrame:
    """Rank cities by rainfall for each week (starting Monday), including the previous week's rank."""
    weekly_totals = hourly_df.groupBy(
        *exprs(f"{start_of_week('date')} AS week_start", "city")
    ).agg(
        *exprs(
            "count(*) AS hours", f"{rounded_sum('precipitation', 2)} AS total_rain_mm"
        )
    )
    ranked_df = with_rank(
        materialize(weekly_totals),
        "rain_rank",
        "total_rain_mm",
        key=["week_start"],
        spread_by="city",
    )
    previous_week_window = "PARTITION BY city ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return ranked_df.selectExpr(
        "*", f"max(rain_rank) OVER ({previous_week_window}) AS previous_rank"
    )


def hottest_hours_per_city(hourly_df: DataFrame, limit: int = 20) -> DataFrame:
    """Return each city's top hours by apparent temperature, numbered in ``heat_rank``. Ties go to the earlier hour."""
    non_null_readings = hourly_df.filter("apparent_temperature_c IS NOT NULL")
    ranked_df = top_n_per_key(
        non_null_readings,
        ["city"],
        "apparent_temperature_c DESC, timestamp",
        limit,
        "heat_rank",
    )
    return ranked_df.selectExpr("city", "heat_rank", "* EXCEPT (city, heat_rank)")


def most_comfortable_hours(hourly_df: DataFrame, limit: int = 3) -> DataFrame:
    """Return the hours of the day that were most often comfortable and dry in each city."""
    pleasant_count_expr = f"count_if({HEAT_BANDS.label('apparent_temperature_c')} = 'comfortable' AND NOT is_rainy_hour)"
    pleasant_shares = (
        hourly_df.filter("apparent_temperature_c IS NOT NULL")
        .groupBy("city", "hour_of_day")
        .agg(
            *exprs(
                "count(*) AS observed_hours", f"{pleasant_count_expr} AS pleasant_hours"
            )
        )
        .selectExpr("*", "pleasant_hours / observed_hours AS pleasant_share")
    )
    ranked_df = top_n_per_key(
        pleasant_shares,
        ["city"],
        "pleasant_share DESC, observed_hours DESC, hour_of_day",
        limit,
        "hour_rank",
    )
    return ranked_df.selectExpr("city", "hour_rank", "* EXCEPT (city, hour_rank)")


def dominant_daily_condition(hourly_df: DataFrame) -> DataFrame:
    """Return the most frequent and most severe known weather condition per city-day. Higher codes are more severe."""
    known_filter = f"FILTER (WHERE weather_description != '{UNKNOWN}')"
    return (
        hourly_df.groupBy(*DAY_KEY, "weather_description")
        .agg(*exprs("count(*) AS hours", "max(wmo_weather_code) AS code"))
        .groupBy(*DAY_KEY)
        .agg(
            *exprs(
                "sum(hours) AS hours",
                f"max(struct(hours, code, weather_description)) {known_filter} AS dominant",
                f"max(struct(code, weather_description)) {known_filter} AS severest",
            )
        )
        .selectExpr(
            *DAY_KEY,
            "hours",
            f"coalesce(dominant.weather_description, '{UNKNOWN}') AS dominant_description",
            "coalesce(dominant.hours, 0) AS dominant_hours",
            f"coalesce(severest.code, {MISSING_CODE}) AS severest_code",
            f"coalesce(severest.weather_description, '{UNKNOWN}') AS severest_description",
        )
    )


def country_month_rollup(hourly_df: DataFrame) -> DataFrame:
    """Aggregate weather by country and month, with subtotals for each and a grand total.

    Rows are pre-aggregated per city and month, so the cube expands only those aggregates to its four grouping sets.
    """
    city_month_totals = hourly_df.groupBy(
        *exprs(
            f"coalesce(country, '{UNKNOWN}') AS country",
            "trunc(date, 'month') AS month_start",
            "city",
        )
    ).agg(
        *exprs(
            "count(*) AS hours",
            "sum(temperature_c) AS degrees",
            "count(temperature_c) AS readings",
            "max(apparent_temperature_c) AS max_apparent_c",
            "count_if(is_rainy_hour) AS rainy_hours",
        )
    )
    # A zero-count placeholder row ensures a grand total even when the input is empty.
    placeholder_df = hourly_df.sparkSession.sql("SELECT 0L AS hours, 0L AS rainy_hours")
    return (
        city_month_totals.unionByName(placeholder_df, allowMissingColumns=True)
        .cube("country", "month_start")
        .agg(
            *exprs(
                "array('country_month', 'country', 'month', 'total')[int(grouping_id())] AS grouping_level",
                "count(DISTINCT city) AS cities",
                "sum(hours) AS hours",
                "try_divide(sum(degrees), sum(readings)) AS avg_temp_c",
                "max(max_apparent_c) AS max_apparent_c",
                "sum(rainy_hours) AS rainy_hours",
            )
        )
        .filter("hours > 0 OR grouping_level = 'total'")
        .selectExpr("grouping_level", "* EXCEPT (grouping_level)")
    )


def wind_distribution(hourly_df: DataFrame) -> DataFrame:
    """Pivot each city's hour counts by wind band and add its exact median and 95th percentile wind speed."""
    band_count_exprs = (
        f"sum(IF(band = '{band}', hours, 0)) AS {column}"
        for band, column in _WIND_COLUMNS.items()
    )
    return (
        hourly_df.groupBy("city", "windspeed_kmh")
        .agg(
            *exprs("count(*) AS hours", f"{WIND_BANDS.label('windspeed_kmh')} AS band")
        )
        .groupBy("city")
        .agg(
            *exprs(
                *band_count_exprs,
                "percentile(windspeed_kmh, array(0.5D, 0.95D), hours) AS speeds",
            )
        )
        .selectExpr(
            "* EXCEPT (speeds)", "speeds[0] AS median_kmh", "speeds[1] AS p95_kmh"
        )
    )
