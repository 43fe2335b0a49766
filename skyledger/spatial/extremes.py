"""Minimum and maximum distances between groups of sites, computed by branch and bound.

Two patches (spatial subsets of a group) are compared pairwise only if the number of comparisons is
bounded. Larger patches are subdivided, and a pair of patches is pruned as soon as their bounding
circles show that it cannot affect the result.

``sites`` must have the columns ``grp``, ``latitude`` and ``longitude`` and contain no duplicates. It
should be cheap to scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.functions.geo import EARTH_RADIUS_KM, great_circle_km
from skyledger.functions.sql import exprs
from skyledger.operators.skew import salted_join
from skyledger.schemas import SITE_KEY
from skyledger.scratch import materialize

_MAX_LEAF_SITES = 32
_SPLITS_PER_AXIS = 3
_PATCH_KEY = ["grp", "patch"]
_GROUP_PAIR_KEY = ["grp_a", "grp_b"]
_PATCH_PAIR_KEY = ["grp_a", "patch_a", "grp_b", "patch_b"]


def bounding_circles(
    sites: DataFrame, *key: str, also: Sequence[str] = ()
) -> DataFrame:
    """Return each key's site count, sample site, bounding box and circle, plus the aggregates in ``also``."""
    max_longitude_scale = "cos(radians(greatest(south, -north, 0)))"
    diagonal = f"{EARTH_RADIUS_KM} * radians(hypot(north - south, (east - west) * {max_longitude_scale}))"
    aggs = exprs(
        "count(*) AS sites",
        "first(latitude) AS latitude",
        "first(longitude) AS longitude",
        "min(latitude) AS south",
        "max(latitude) AS north",
        "min(longitude) AS west",
        "max(longitude) AS east",
        *also,
    )
    return (
        sites.groupBy(*key)
        .agg(*aggs)
        .selectExpr(
            "*",
            "(south + north) / 2 AS mid_latitude",
            "(west + east) / 2 AS mid_longitude",
            f"{diagonal} / 2 AS radius",
        )
    )


def _join_both_sides(pairs: DataFrame, patch_rows: DataFrame) -> DataFrame:
    """Join ``patch_rows`` to both sides of each patch pair, suffixing its columns with ``_a`` and ``_b``."""
    for side in "ab":
        renamed = patch_rows.toDF(*(f"{name}_{side}" for name in patch_rows.columns))
        pairs = pairs.join(renamed, [f"grp_{side}", f"patch_{side}"])
    return pairs


def _distance(prefix: str = "") -> str:
    return great_circle_km(
        *(f"{prefix}{axis}_{side}" for side in "ab" for axis in SITE_KEY)
    )


def _split_patches(
    sites: DataFrame, circles: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Subdivide the large patches in ``pairs`` by bounding box. Return the remaining sites and the new pairs."""
    active_patches = pairs.selectExpr(
        "stack(2, grp_a, patch_a, grp_b, patch_b) AS (grp, patch)"
    )
    boxes = circles.join(active_patches, _PATCH_KEY, "left_semi").drop(*SITE_KEY)
    row, column = (
        f"coalesce(width_bucket({axis}, {low}, {high}, {_SPLITS_PER_AXIS}), 0)"
        for axis, low, high in (
            ("latitude", "south", "north"),
            ("longitude", "west", "east"),
        )
    )
    subpatches = materialize(
        salted_join(sites, boxes, _PATCH_KEY, "latitude, longitude").selectExpr(
            *_PATCH_KEY,
            *SITE_KEY,
            f"IF(sites > {_MAX_LEAF_SITES}, concat(patch, {row}, {column}), patch) AS part",
        )
    )
    subpatch_pairs = (
        _join_both_sides(pairs, subpatches.select(*_PATCH_KEY, "part").distinct())
        .filter("grp_a != grp_b OR part_a <= part_b")
        .selectExpr("grp_a", "part_a AS patch_a", "grp_b", "part_b AS patch_b")
    )
    return subpatches.selectExpr("grp", "part AS patch", *SITE_KEY), subpatch_pairs


def _branch_and_bound(
    sites: DataFrame, groups: DataFrame, objective: str, candidate_filter: str
) -> DataFrame:
    """Return the distances ``km`` between sites of ``grp_a`` and ``grp_b``, including all that affect the result.

    ``candidate_filter`` is a SQL predicate selecting the patch pairs to explore. It can use their groups' ``best``
    distance (by ``objective``, ``min`` or ``max``) and their distance bounds, ``nearest`` and ``farthest``.
    """
    sites = sites.selectExpr("grp", "'' AS patch", *SITE_KEY)
    pairs = groups.selectExpr("grp_a", "'' AS patch_a", "grp_b", "'' AS patch_b")
    distances: list[DataFrame] = []
    while True:
        circles = bounding_circles(sites, *_PATCH_KEY)
        bounds = materialize(
            _join_both_sides(pairs, circles).selectExpr(
                *_PATCH_PAIR_KEY,
                f"double(sites_a) * sites_b <= {_MAX_LEAF_SITES**2} AS small",
                f"{_distance()} AS km",
                f"{_distance('mid_')} - radius_a - radius_b AS nearest",
                f"{_distance('mid_')} + radius_a + radius_b AS farthest",
            )
        )
        if distances:
            best_km = bounds.groupBy(*_GROUP_PAIR_KEY).agg(
                *exprs(f"{objective}(km) AS best")
            )
            candidates = salted_join(
                bounds, best_km, _GROUP_PAIR_KEY, "patch_a, patch_b"
            ).filter(candidate_filter)
        else:
            candidates = bounds.selectExpr("*", "km AS best").filter(candidate_filter)
        site_pairs = _join_both_sides(
            candidates.filter("small").select(*_PATCH_PAIR_KEY), sites
        )
        distances += [
            bounds.select(*_GROUP_PAIR_KEY, "km"),
            site_pairs.selectExpr(*_GROUP_PAIR_KEY, f"{_distance()} AS km"),
        ]

        large_pairs = candidates.filter("NOT small").select(*_PATCH_PAIR_KEY)
        if large_pairs.isEmpty():
            return reduce(DataFrame.union, distances)
        sites, pairs = _split_patches(sites, circles, large_pairs)


def diameters(sites: DataFrame) -> DataFrame:
    """Return the maximum distance ``km`` between any two sites in each ``grp``."""
    self_pairs = sites.selectExpr("grp AS grp_a", "grp AS grp_b").distinct()
    distances = _branch_and_bound(sites, self_pairs, "max", "farthest > best")
    return distances.groupBy(*exprs("grp_a AS grp")).agg(*exprs("max(km) AS km"))


def pairs_within_radius(
    sites: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Filter ``candidates`` to the (``grp_a``, ``grp_b``) pairs whose minimum distance is at most ``radius_km``."""
    distances = _branch_and_bound(
        sites, candidates, "min", f"best > {radius_km} AND nearest <= {radius_km}"
    )
    return distances.filter(f"km <= {radius_km}").select(*_GROUP_PAIR_KEY).distinct()
