"""Forecast hourly temperatures one day ahead.

The baseline is a persistence forecast: tomorrow equals today. The model learns two corrections to it:
one removes today's hourly noise, which will not recur, and the other uses the evening temperature anomaly
as a trend signal. A single model is shared by all cities, so it also applies to unseen cities.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from skyledger.functions.clock import plus_hours
from skyledger.functions.labels import is_plausible_temperature
from skyledger.functions.sql import literal
from skyledger.models.regression import fit_correction, with_correction

_FEATURES = ("wobble", "evening", "fading_evening")
_BASELINE_DAYS = 14
_MIN_HOURS_PER_DAY = 18
_EVENING_HOUR = 21
_MAX_EVENING_ANOMALY_C = 6

# Errors within a day are correlated, so the regularisation prior is sized in whole days of samples.
_PRIOR_HOURS = 10 * 24


def build_forecast_samples(hourly_df: DataFrame, num_partitions: int = 0) -> DataFrame:
    """For each hour with a plausible temperature, build a sample targeting the same hour on the next day.

    Features use only dates before the target date. The label ``temperature_c`` is null if it is not known yet.
    Rows are repartitioned by city into ``num_partitions``; by default Spark chooses the number.
    """
    day_window = "OVER (PARTITION BY city, day)"
    hour_window = "PARTITION BY city, hour ORDER BY day RANGE BETWEEN"
    baseline = f"avg(IF(full_day, swing, NULL)) OVER ({hour_window} {_BASELINE_DAYS - 1} PRECEDING AND CURRENT ROW)"
    evening_anomaly = (
        f"coalesce(avg(IF(hour >= {_EVENING_HOUR}, wobble, NULL)) {day_window}, 0)"
    )
    partitioned_df = (
        hourly_df.repartition(num_partitions, "city")
        if num_partitions
        else hourly_df.repartition("city")
    )
    return (
        partitioned_df.filter(is_plausible_temperature("temperature_c"))
        .selectExpr(
            "*", "unix_date(CAST(timestamp AS date)) AS day", "hour(timestamp) AS hour"
        )
        .selectExpr(
            "*",
            f"temperature_c - avg(temperature_c) {day_window} AS swing",
            f"count(*) {day_window} >= {_MIN_HOURS_PER_DAY} AS full_day",
        )
        .selectExpr(
            "*",
            f"coalesce(swing - {baseline}, 0) AS wobble",
            f"max(temperature_c) OVER ({hour_window} 1 FOLLOWING AND 1 FOLLOWING) AS next_c",
        )
        .selectExpr(
            "city",
            f"{plus_hours('timestamp', 24)} AS timestamp",
            "next_c AS temperature_c",
            "temperature_c AS previous_day_c",
            "wobble",
            f"least(greatest({evening_anomaly}, -{_MAX_EVENING_ANOMALY_C}), {_MAX_EVENING_ANOMALY_C}) AS evening",
        )
        .selectExpr("*", "evening * exp(-hour(timestamp) / 12) AS fading_evening")
    )


def train(
    samples: DataFrame, before: date, outlier_threshold_c: float = 10
) -> LinearRegressionModel:
    """Fit the corrections on all labelled samples dated before ``before``.

    A day-over-day change above ``outlier_threshold_c`` is more often a faulty reading than real weather.
    It gets an inverse-square weight, so it influences the fit no more than a change at the threshold.
    """
    change_expr = "temperature_c - previous_day_c"
    train_df = samples.filter(
        f"CAST(timestamp AS date) < {literal(before)} AND temperature_c IS NOT NULL"
    )
    weight_expr = f"pow({outlier_threshold_c}D / greatest(abs({change_expr}), {outlier_threshold_c}D), 2)"
    return fit_correction(train_df, _FEATURES, change_expr, _PRIOR_HOURS, weight_expr)


def predict(samples: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add the forecast ``predicted_c`` to each sample and drop the feature columns."""
    return with_correction(samples, _FEATURES, model).selectExpr(
        "city",
        "timestamp",
        "temperature_c",
        "previous_day_c",
        "previous_day_c + correction AS predicted_c",
    )
