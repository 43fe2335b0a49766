"""Hourly rain probability, conditioned on the previous hour.

The previous hour's rain, weather code and humidity are binned into a few hundred feature combinations.
The model is a lookup table of how often rain followed each. Rare combinations are smoothed toward their
parent groups, so every probability lies strictly between 0 and 1, even for an unseen combination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import exprs
from skyledger.operators.series import with_hour_number
from skyledger.operators.skew import salted_join

# Inclusive lower bounds of the bands for each of the previous hour's readings.
_BANDS = {
    "precipitation": (0.15, 0.35, 0.75, 1.5, 3),
    "wmo_weather_code": (0, 1, 2, 3, 4, 50, 70, 80),
    "relative_humidity_pct": (0, 50, 70, 85),
}

# Feature columns and their cardinalities, most predictive first.
_FEATURE_CARDINALITIES = {
    "wet": 2,
    **{f"{reading}_band": len(bounds) + 1 for reading, bounds in _BANDS.items()},
}

# Number of samples at which a group's own rain rate has the same weight as its parent's estimate.
_PRIOR_SAMPLES = 20


def _band(reading: str) -> str:
    """Build SQL for a reading's band index: the number of bounds it meets or exceeds, or 0 if it is null."""
    band_index = " + ".join(f"int({reading} >= {bound}D)" for bound in _BANDS[reading])
    return f"coalesce({band_index}, 0) AS {reading}_band"


def build_rain_samples(hourly_observations: DataFrame) -> DataFrame:
    """Return each city-hour that directly follows another, with the previous hour's ``was_rainy`` and features."""
    feature_exprs = ", ".join(["int(is_rainy_hour) AS wet", *map(_band, _BANDS)])
    feature_struct = (
        f"struct(hour AS earlier, is_rainy_hour AS was_rainy, {feature_exprs})"
    )
    return (
        with_hour_number(hourly_observations)
        .selectExpr(
            "*",
            f"lag({feature_struct}) OVER (PARTITION BY city ORDER BY hour) AS before",
        )
        .filter("before.earlier = hour - 1")
        .select("city", "timestamp", "is_rainy_hour", "before.*")
        .drop("earlier")
    )


def _all_feature_combinations(spark: SparkSession) -> DataFrame:
    combinations = spark.range(1, numPartitions=1)
    for column, cardinality in _FEATURE_CARDINALITIES.items():
        combinations = combinations.selectExpr(
            "*", f"explode(sequence(0, {cardinality - 1})) AS {column}"
        )
    return combinations


def train(samples: DataFrame, model_path: str) -> None:
    """Estimate the rain probability per feature combination from ``samples`` and save the model to a new path."""
    features = list(_FEATURE_CARDINALITIES)
    observed_counts = samples.groupBy(*features).agg(
        *exprs("count(*) AS cases", "count_if(is_rainy_hour) AS rainy")
    )

    # Hierarchical smoothing: start from a 0.5 prior and condition on one more feature at each level.
    probability = "0.5D"
    for depth in range(1, len(features) + 1):
        window = f"OVER (PARTITION BY {', '.join(features[:depth])})"
        rainy_count = f"coalesce(sum(rainy) {window}, 0)"
        total_count = f"coalesce(sum(cases) {window}, 0)"
        probability = f"({rainy_count} + {_PRIOR_SAMPLES} * {probability}) / ({total_count} + {_PRIOR_SAMPLES})"

    all_counts = _all_feature_combinations(samples.sparkSession).join(
        observed_counts, features, "left"
    )
    all_counts.selectExpr(
        *features, f"{probability} AS rain_probability"
    ).write.parquet(model_path)


def predict(samples: DataFrame, model_path: str) -> DataFrame:
    """Score each sample with the saved model, replacing its feature columns with ``rain_probability``."""
    model = samples.sparkSession.read.parquet(model_path)
    return salted_join(
        samples, model, list(_FEATURE_CARDINALITIES), "city, timestamp"
    ).drop(*_FEATURE_CARDINALITIES)
