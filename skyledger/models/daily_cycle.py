"""Model each city's diurnal cycle and detect anomalous days."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.labels import is_plausible_temperature
from skyledger.functions.sql import exprs
from skyledger.operators.skew import with_rank
from skyledger.schemas import DAY_KEY
from skyledger.scratch import materialize

_MIN_HOURS = 12

# Anomaly score inputs: metric -> (expression that nulls invalid readings, minimum standard deviation).
_METRICS = {
    "temperature": (
        f"IF({is_plausible_temperature('temperature_c')}, temperature_c, NULL)",
        1.0,
    ),
    "humidity": (
        "IF(relative_humidity_pct BETWEEN 0 AND 100, relative_humidity_pct, NULL)",
        5.0,
    ),
    "wind": ("IF(windspeed_kmh >= 0, windspeed_kmh, NULL)", 2.0),
    "rain": ("IF(precipitation >= 0, log1p(precipitation), NULL)", 0.2),
}


def _daily_harmonic(hour: str) -> str:
    return f"(cos_c * cos(radians(15 * {hour})) + sin_c * sin(radians(15 * {hour})))"


def diurnal_cycle_fit(hourly_df: DataFrame) -> DataFrame:
    """Fit a 24-hour sinusoid to each city's temperature and return its level, amplitude, peak hour and RMSE.

    Readings from the same hour of day share a phase, so their count, mean and variance are sufficient
    statistics. The least-squares fit is solved in closed form from at most 24 rows per city.
    """

    def demean(expr: str) -> str:
        return f"{expr} - sum(n * {expr}) OVER (PARTITION BY city) / sum(n) OVER (PARTITION BY city)"

    cc, ss, cs, ct, st = (
        f"sum(n * {a} * {b})" for a, b in ("cc", "ss", "cs", "ct", "st")
    )
    determinant = f"({cc} * {ss} - {cs} * {cs})"
    intercept = f"aggregate(slots, 0D, (total, slot) -> total + slot.n * (slot.mean - {_daily_harmonic('slot.hour')})) / readings"
    squared_error = f"slot.n * (slot.variance + pow(slot.mean - level_c - {_daily_harmonic('slot.hour')}, 2))"
    # Round so that floating-point error does not break ties for the peak hour.
    harmonic_values = (
        f"transform(sequence(0, 23), hour -> rint({_daily_harmonic('hour')} * 1e10))"
    )
    return (
        hourly_df.filter(is_plausible_temperature("temperature_c"))
        .groupBy(*exprs("city", "hour(timestamp) AS hour"))
        .agg(
            *exprs(
                "count(*) AS n",
                "avg(temperature_c) AS mean",
                "var_pop(temperature_c) AS variance",
            )
        )
        .selectExpr(
            "*",
            f"{demean('cos(radians(15 * hour))')} AS c",
            f"{demean('sin(radians(15 * hour))')} AS s",
            f"{demean('mean')} AS t",
        )
        .groupBy("city")
        .agg(
            *exprs(
                "sum(n) AS readings",
                f"try_divide({ct} * {ss} - {st} * {cs}, {determinant}) AS cos_c",
                f"try_divide({st} * {cc} - {ct} * {cs}, {determinant}) AS sin_c",
                "collect_list(struct(hour, n, mean, variance)) AS slots",
            )
        )
        .filter(f"size(slots) >= {_MIN_HOURS}")
        .selectExpr("*", f"{intercept} AS level_c", f"{harmonic_values} AS heights")
        .selectExpr(
            "city",
            "readings",
            "level_c",
            "cos_c",
            "sin_c",
            "hypot(cos_c, sin_c) AS amplitude_c",
            "int(array_position(heights, array_max(heights))) - 1 AS peak_hour",
            f"sqrt(aggregate(slots, 0D, (total, slot) -> total + {squared_error}) / readings) AS rms_error_c",
        )
    )


def unusual_weather_days(hourly_df: DataFrame) -> DataFrame:
    """Return each city-day with an anomaly ``score`` and its overall and per-city ranks.

    Each reading is converted to a z-score against the city's mean for that hour of day. A metric's
    score is the root mean square (RMS) of its z-scores over the day, and ``score`` is the RMS of the four
    metric scores. Missing readings get a z-score of 0, so a single outlier hour does not make a day anomalous.
    """
    baseline_window = "OVER (PARTITION BY city, hour(timestamp))"
    z_scores = (
        f"coalesce(({expr} - avg({expr}) {baseline_window}) / greatest(stddev_pop({expr}) {baseline_window}, {min_stddev}D), 0) AS {name}"
        for name, (expr, min_stddev) in _METRICS.items()
    )
    metric_scores = (
        f"round(sqrt(sum(pow({name}, 2)) / 24), 3) AS {name}_score" for name in _METRICS
    )
    sum_of_squares = " + ".join(f"pow({name}_score, 2)" for name in _METRICS)
    score_structs = ", ".join(
        f"struct({name}_score AS score, '{name}' AS name)" for name in _METRICS
    )
    daily_scores = materialize(
        hourly_df.repartition("city")
        .selectExpr("city", "CAST(timestamp AS date) AS date", *z_scores)
        .groupBy(*DAY_KEY)
        .agg(*exprs("count(*) AS hours", *metric_scores))
        .selectExpr(
            "*", f"round(sqrt(({sum_of_squares}) / {len(_METRICS)}), 3) AS score"
        )
        .selectExpr("*", f"greatest({score_structs}).name AS main_cause")
    )
    ranked_df = with_rank(daily_scores, "overall_rank", "score", spread_by="city, date")
    return ranked_df.selectExpr(
        "*", "bigint(rank() OVER (PARTITION BY city ORDER BY score DESC)) AS city_rank"
    )
