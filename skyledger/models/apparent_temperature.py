"""Impute missing apparent temperatures from temperature, humidity and wind speed."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from skyledger.functions.labels import is_plausible_temperature
from skyledger.models.regression import fit_correction, with_correction

# Saturation vapour pressure in hPa, by the Magnus formula.
_SATURATION_PRESSURE_HPA = (
    "6.105 * exp(17.27 * temperature_c / (237.7 + temperature_c))"
)

# Humidity raises apparent temperature and wind lowers it. Both are clamped to physically plausible ranges.
_FEATURES = {
    "constant": "1D",
    "warmth": "temperature_c",
    "vapour_hpa": f"least(greatest(relative_humidity_pct, 0), 100) / 100 * {_SATURATION_PRESSURE_HPA}",
    "wind": "least(greatest(windspeed_kmh, 0), 400)",
}


def prepare_model_rows(hourly_df: DataFrame) -> DataFrame:
    """Filter to rows with usable model inputs and assign each to a split in ``row_role``.

    The split is ``missing`` if apparent temperature is null, ``test`` on every fifth day of the month, else ``train``.
    """
    split_expr = """
        CASE WHEN apparent_temperature_c IS NULL THEN 'missing'
             WHEN day(timestamp) % 5 = 0 THEN 'test'
             ELSE 'train' END"""
    return (
        hourly_df.filter(is_plausible_temperature("temperature_c"))
        .filter("relative_humidity_pct IS NOT NULL AND windspeed_kmh IS NOT NULL")
        .selectExpr("*", f"{split_expr} AS row_role")
    )


def _with_features(samples: DataFrame) -> DataFrame:
    return samples.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )


def train(samples: DataFrame, model_path: str) -> None:
    """Fit apparent minus actual temperature on the ``train`` split. Save to ``model_path``, which must not exist."""
    train_df = _with_features(samples.filter("row_role = 'train'"))
    fit_correction(
        train_df,
        list(_FEATURES),
        "apparent_temperature_c - temperature_c",
        prior_weight=1,
    ).save(model_path)


def predict(samples: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_c``, the apparent temperature predicted by the saved model."""
    scored_df = with_correction(
        _with_features(samples), list(_FEATURES), LinearRegressionModel.load(model_path)
    )
    return scored_df.selectExpr(
        *samples.columns, "temperature_c + correction AS predicted_c"
    )
