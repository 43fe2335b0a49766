"""Linear corrections to a baseline estimate, fitted with MLlib in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_correction(
    samples: DataFrame,
    features: Sequence[str],
    target: str,
    prior_weight: float,
    weight: str = "1D",
) -> LinearRegressionModel:
    """Fit a linear regression of the expression ``target`` on ``features``, weighting each sample by ``weight``.

    Each coefficient is shrunk toward zero by a pseudo-observation with a zero label and weight
    ``prior_weight``. Unlike ``regParam``, this regularization weakens as the data grows, and with no
    samples the correction is zero.
    """
    observed = samples.selectExpr(
        *features, f"{target} AS label", f"{weight} AS weight"
    )
    prior = samples.sparkSession.range(len(features), numPartitions=1).selectExpr(
        *(f"double(id = {index})" for index in range(len(features))),
        "0D",
        f"double({prior_weight})",
    )
    regression = LinearRegression(
        solver="normal",
        fitIntercept=False,
        weightCol="weight",
        predictionCol="correction",
    )
    return regression.fit(_assemble_features(observed.union(prior), features))


def with_correction(
    df: DataFrame, features: Sequence[str], model: LinearRegressionModel
) -> DataFrame:
    """Add the model's ``correction`` for each row."""
    return model.transform(_assemble_features(df, features)).drop("features")
