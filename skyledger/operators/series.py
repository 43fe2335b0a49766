"""Operators on each city's hourly time series: gaps, streaks, events and rolling windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.clock import EPOCH, epoch_hours, plus_hours
from skyledger.functions.labels import HEAT_BANDS
from skyledger.functions.sql import exprs

DANGEROUS_HEAT_C = HEAT_BANDS.lower_bounds["danger"]
EXTREME_HEAT_C = HEAT_BANDS.lower_bounds["extreme danger"]

_CITY_TIME_WINDOW = "PARTITION BY city ORDER BY hour"
_TIME_SPAN_AGGREGATES = ("min(timestamp) AS start_time", "max(timestamp) AS end_time")


def with_hour_number(hourly_df: DataFrame) -> DataFrame:
    """Add ``hour``, the number of clock hours since the epoch."""
    return hourly_df.selectExpr("*", f"{epoch_hours('timestamp')} AS hour")


def _with_streak_id(hourly_df: DataFrame, continue_condition: str) -> DataFrame:
    """Add a per-city streak ID, ``stretch``. A new streak starts wherever ``continue_condition`` is false or null.

    The condition may reference ``step``, the hours since the city's previous row.
    """
    return (
        hourly_df.selectExpr(
            "*", f"hour - lag(hour) OVER ({_CITY_TIME_WINDOW}) AS step"
        )
        .selectExpr("*", f"NOT coalesce({continue_condition}, false) AS opens")
        .selectExpr(
            "*",
            f"count_if(opens) OVER ({_CITY_TIME_WINDOW} ROWS UNBOUNDED PRECEDING) AS stretch",
        )
    )


def missing_hour_gaps(observations: DataFrame) -> DataFrame:
    """Find the gaps between each city's first and last stored hour.

    Each city-day is shuffled as a single 24-bit mask, regardless of its row count.
    """
    daily_masks = observations.groupBy("city", "date").agg(
        *exprs("bit_or(shiftleft(1, hour(timestamp))) AS present")
    )
    # Only the first and last hour of a consecutive run within a day can be adjacent to a gap.
    run_boundaries = (
        daily_masks.selectExpr("*", "explode(sequence(0, 23)) AS bit")
        .filter(
            "getbit(present & ~(shiftleft(present, 1) & shiftright(present, 1)), bit) = 1"
        )
        .selectExpr(
            "city",
            "unix_date(date) * 24L + bit AS hour",
            "getbit(shiftleft(present, 1), bit) = 0 AS opens",
        )
    )
    return (
        run_boundaries.selectExpr(
            "*", f"hour - lag(hour) OVER ({_CITY_TIME_WINDOW}) - 1 AS missing_hours"
        )
        .filter("opens AND missing_hours > 0")
        .selectExpr(
            "city",
            f"{plus_hours(EPOCH, 'hour - missing_hours')} AS gap_start",
            f"{plus_hours(EPOCH, 'hour - 1')} AS gap_end",
            "missing_hours",
        )
    )


def interpolate_temperature(hourly_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Return a row for every hour in each city's time range, linearly interpolating gaps of up to ``max_gap_hours``.

    ``origin`` labels each row as ``observed``, ``interpolated`` or ``missing``. Nothing is extrapolated.
    """
    is_endpoint = f"lag(hour) OVER ({_CITY_TIME_WINDOW}) IS NULL OR lead(hour) OVER ({_CITY_TIME_WINDOW}) IS NULL"
    series = with_hour_number(hourly_df).selectExpr("*", f"{is_endpoint} AS at_an_end")
    interpolation_expr = f"IF(span <= {max_gap_hours + 1}, temperature_c + (next_c - temperature_c) * step / span, NULL)"
    origin_expr = "CASE WHEN temperature_c IS NULL THEN 'missing' WHEN step = 0 THEN 'observed' ELSE 'interpolated' END"
    return (
        series.filter("temperature_c IS NOT NULL OR at_an_end")
        .selectExpr(
            "*",
            f"coalesce(lead(hour) OVER ({_CITY_TIME_WINDOW}) - hour, 1) AS span",
            f"lead(temperature_c) OVER ({_CITY_TIME_WINDOW}) AS next_c",
        )
        .selectExpr("*", "explode(sequence(0, span - 1)) AS step")
        .selectExpr(
            "city",
            f"{plus_hours('timestamp', 'step')} AS timestamp",
            f"IF(step = 0, temperature_c, {interpolation_expr}) AS temperature_c",
            "step",
        )
        .selectExpr("* EXCEPT (step)", f"{origin_expr} AS origin")
    )


def stuck_temperature_runs(hourly_df: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours with an identical temperature."""
    non_null_readings = with_hour_number(hourly_df.filter("temperature_c IS NOT NULL"))
    lagged_df = non_null_readings.selectExpr(
        "*", f"lag(temperature_c) OVER ({_CITY_TIME_WINDOW}) AS previous_c"
    )
    return (
        _with_streak_id(lagged_df, "step = 1 AND temperature_c = previous_c")
        .groupBy("city", "stretch")
        .agg(
            *exprs(
                *_TIME_SPAN_AGGREGATES,
                "count(*) AS hours",
                "max(temperature_c) AS temperature_c",
            )
        )
        .filter(f"hours >= {min_hours}")
        .drop("stretch")
    )


def temperature_spikes(hourly_df: DataFrame, threshold_c: float = 10) -> DataFrame:
    """Find readings more than ``threshold_c`` above both adjacent hours, or that far below both."""
    previous_temp_expr, next_temp_expr = (
        f"IF(abs({offset_function}(hour) OVER ({_CITY_TIME_WINDOW}) - hour) = 1, {offset_function}(temperature_c) OVER ({_CITY_TIME_WINDOW}), NULL)"
        for offset_function in ("lag", "lead")
    )
    clamped_temp_expr = "least(greatest(temperature_c, least(before_c, after_c)), greatest(before_c, after_c))"
    return (
        with_hour_number(hourly_df)
        .selectExpr(
            "city",
            "timestamp",
            "temperature_c",
            f"{previous_temp_expr} AS before_c",
            f"{next_temp_expr} AS after_c",
        )
        .dropna()
        .selectExpr(
            "*", f"rint((temperature_c - {clamped_temp_expr}) * 1e6) / 1e6 AS spike_c"
        )
        .filter(f"abs(spike_c) > {threshold_c}")
    )


def heat_spells(hourly_df: DataFrame) -> DataFrame:
    """Find runs of consecutive hours of dangerous heat, with each run's peak and the first hour that reached it."""
    dangerous_hours = with_hour_number(
        hourly_df.filter(f"apparent_temperature_c >= {DANGEROUS_HEAT_C}")
    )
    aggregates = exprs(
        *_TIME_SPAN_AGGREGATES,
        "count(*) AS hours",
        f"count_if(apparent_temperature_c >= {EXTREME_HEAT_C}) AS extreme_hours",
        "max(apparent_temperature_c) AS peak_apparent_c",
        "max_by(timestamp, struct(apparent_temperature_c, -hour)) AS peak_time",
    )
    return (
        _with_streak_id(dangerous_hours, "step = 1")
        .groupBy("city", "stretch")
        .agg(*aggregates)
        .drop("stretch")
    )


def rain_events(hourly_df: DataFrame, max_step_hours: int = 6) -> DataFrame:
    """Sessionize rainy hours at most ``max_step_hours`` apart into events.

    Each event has its total rainfall, peak hourly rainfall and the hours since the previous event.
    """
    rainy_hours = with_hour_number(hourly_df.filter("precipitation > 0"))
    aggregates = exprs(
        *_TIME_SPAN_AGGREGATES,
        "count(*) AS rainy_hours",
        "sum(precipitation) AS total_rain_mm",
        "max(precipitation) AS peak_mm",
        "max(IF(opens, step, NULL)) AS hours_since_previous",
    )
    return (
        _with_streak_id(rainy_hours, f"step <= {max_step_hours}")
        .groupBy("city", "stretch")
        .agg(*aggregates)
        .drop("stretch")
    )


def peak_rolling_rainfall(
    hourly_df: DataFrame, window_hours: Sequence[int] = (3, 24, 72)
) -> DataFrame:
    """Return each city's maximum rolling rainfall per window length in clock hours. Ties go to the earliest window.

    Each window is summed independently, so readings outside it cannot affect its total.
    """

    def rolling_expr(aggregate: str, length: int) -> str:
        return f"{aggregate} OVER ({_CITY_TIME_WINDOW} RANGE BETWEEN {length - 1} PRECEDING AND CURRENT ROW)"

    window_exprs = [
        f"struct(rint({rolling_expr('sum(precipitation)', length)} * 1e6) / 1e6 + 0D AS max_rain_mm, -hour AS earliness,"
        f" timestamp AS window_end, {rolling_expr('count(*)', length)} AS hours_present) AS last_{length}"
        for length in window_hours
    ]
    peak_map_entries = ", ".join(
        f"{length}, max(last_{length})" for length in window_hours
    )
    return (
        with_hour_number(hourly_df)
        .selectExpr("city", *window_exprs)
        .groupBy("city")
        .agg(*exprs(f"map({peak_map_entries}) AS peaks"))
        .selectExpr("city", "explode(peaks) AS (window_hours, peak)")
        .select(
            "city",
            "window_hours",
            "peak.max_rain_mm",
            "peak.window_end",
            "peak.hours_present",
        )
    )


def daily_temperature_anomalies(
    hourly_df: DataFrame, baseline_days: int = 7
) -> DataFrame:
    """Compare each city-day's mean temperature with a trailing calendar-day baseline and with the previous day."""
    window_prefix = "PARTITION BY city ORDER BY day RANGE BETWEEN"
    baseline_window = (
        f"OVER ({window_prefix} {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    return (
        hourly_df.filter("temperature_c IS NOT NULL")
        .groupBy("city", "date")
        .agg(*exprs("avg(temperature_c) AS avg_temp_c", "unix_date(date) AS day"))
        .selectExpr(
            "* EXCEPT (day)",
            f"count(*) {baseline_window} AS baseline_days",
            f"avg(avg_temp_c) {baseline_window} AS baseline_c",
            f"avg_temp_c - avg(avg_temp_c) {baseline_window} AS anomaly_c",
            f"avg_temp_c - max(avg_temp_c) OVER ({window_prefix} 1 PRECEDING AND 1 PRECEDING) AS change_c",
        )
    )
