"""Cluster cities into climate types with k-means.

Clusters are initialised from quantile bins of mean temperature, so the result is deterministic and never
worse than those bins. MLlib's k-means does not accept initial centroids, so Lloyd's algorithm is implemented
here: each iteration is one aggregation that returns a row per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sql import exprs
from skyledger.operators.skew import with_preceding_aggregate
from skyledger.scratch import materialize

_FEATURES = {
    "avg_temp_c": "avg(temperature_c)",
    "avg_humidity_pct": "avg(relative_humidity_pct)",
    "avg_windspeed_kmh": "avg(windspeed_kmh)",
    "rainy_share": "count_if(is_rainy_hour) / count(*)",
}
_SCALED_FEATURES = [f"scaled_{name}" for name in _FEATURES]

Centroid = Sequence[float]


def _z_score(column: str, mean: float | None, stddev: float | None) -> str:
    """Return a SQL expression for the column's z-score, or 0 if the column is constant."""
    has_variance = stddev and stddev > 1e-12 * abs(mean)
    return f"({column} - ({mean!r}D)) / {stddev!r}D" if has_variance else "0D"


def _nearest_centroid(centroids: Sequence[Centroid]) -> str:
    """Return a SQL struct expression with the nearest centroid's squared ``distance`` and ``id``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(_SCALED_FEATURES, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {cluster_id} AS id)")
    return f"array_min(array({', '.join(candidates)}))"


def _compute_centroids(
    cities: DataFrame, assignment: str, previous_assignment: str
) -> tuple[list[Centroid], int]:
    """Return the centroids under ``assignment`` and the number of cities reassigned since ``previous_assignment``."""
    aggregates = exprs(
        *(f"avg({name}) AS {name}" for name in _SCALED_FEATURES),
        f"count_if(id != {previous_assignment}) AS moved",
    )
    clusters = sorted(
        cities.selectExpr("*", f"{assignment} AS id")
        .groupBy("id")
        .agg(*aggregates)
        .collect()
    )
    return [[row[name] for name in _SCALED_FEATURES] for row in clusters], sum(
        row.moved for row in clusters
    )


def _reseed_empty_clusters(
    cities: DataFrame, centroids: list[Centroid], num_clusters: int
) -> list[Centroid]:
    """Reseed each empty cluster with the city farthest from its nearest centroid. Stop if all cities match one."""
    while len(centroids) < num_clusters:
        farthest_city_expr = f"max(struct({_nearest_centroid(centroids)}.distance, {', '.join(_SCALED_FEATURES)}))"
        distance, *new_centroid = cities.selectExpr(farthest_city_expr).first()[0]
        if distance < 1e-18:
            break
        centroids = [*centroids, new_centroid]
    return centroids


def _run_lloyd_iterations(
    cities: DataFrame,
    assignment: str,
    num_clusters: int,
    max_reassigned: float,
    most_steps: int,
) -> str:
    """Run Lloyd's algorithm from ``assignment`` until at most ``max_reassigned`` cities would change cluster."""
    means, _ = _compute_centroids(cities, assignment, assignment)
    if not means:
        return assignment
    for _ in range(most_steps):
        centroids = _reseed_empty_clusters(cities, means, num_clusters)
        next_assignment = f"{_nearest_centroid(centroids)}.id"
        next_means, reassigned_count = _compute_centroids(
            cities, next_assignment, assignment
        )
        if reassigned_count <= max_reassigned and len(means) == len(centroids):
            return assignment
        assignment, means = next_assignment, next_means
    raise RuntimeError(f"the clusters have not settled after {most_steps} step(s)")


def climate_clusters(
    hourly_df: DataFrame,
    num_clusters: int = 5,
    unsettled_share: float = 0.02,
    most_steps: int = 1000,
) -> DataFrame:
    """Return the climate features and ``cluster_id`` of each city that has all four features.

    ``unsettled_share`` is the convergence tolerance: the fraction of cities that may be closer to another centroid
    than to their own. 0 requires a fixed point. Raises if k-means does not converge within ``most_steps`` iterations.
    """
    features = (
        hourly_df.groupBy("city")
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in _FEATURES.items())))
        .dropna()
    )
    window_args = {"order": "avg_temp_c, city", "slice_by": "floor(avg_temp_c * 100)"}
    cities = materialize(
        with_preceding_aggregate(
            features, "colder_cities", "sum", "1", key=[], **window_args
        )
    )

    moment_exprs = (
        f"struct(avg({name}), stddev_pop({name})) AS {name}" for name in _FEATURES
    )
    stats = cities.selectExpr("count(*) AS cities", *moment_exprs).first()
    scaled_df = cities.selectExpr(
        "*", *(f"{_z_score(name, *stats[name])} AS scaled_{name}" for name in _FEATURES)
    )
    initial_assignment = (
        f"int(colder_cities * {num_clusters} div {max(stats.cities, 1)})"
    )
    assignment = _run_lloyd_iterations(
        scaled_df,
        initial_assignment,
        num_clusters,
        unsettled_share * stats.cities,
        most_steps,
    )
    return scaled_df.selectExpr("city", *_FEATURES, f"{assignment} AS cluster_id")
