"""Exact k-nearest-neighbour search with no distance limit."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from skyledger.functions.geo import EARTH_RADIUS_KM, cartesian_km, great_circle_km
from skyledger.functions.sql import exprs
from skyledger.operators.rows import top_n_per_key
from skyledger.operators.skew import salted_join
from skyledger.schemas import SITE_KEY
from skyledger.scratch import materialize

_POSITION = dict(zip("xyz", cartesian_km(*SITE_KEY)))
_CUBE_KEY = ["edge_km", *(f"cube_{axis}" for axis in _POSITION)]
_NEIGHBOUR_KEY = ["neighbour_latitude", "neighbour_longitude"]
_HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM

# This step size quantizes each axis to 21 bits, so all three axes fit in a bigint.
_CURVE_STEP_KM = 0.007

# Distances tie when they round to the same millimetre, so pad the search radius by slightly more than that.
_MARGIN_KM = 1e-5

# Cubes with more sites than this are subdivided instead of searched exhaustively.
_DENSE_CUBE_THRESHOLD = 256


def _z_order() -> str:
    """Return a SQL expression for a site's Z-order (Morton) code."""
    # Parsing binary digits as octal moves them to every third bit, ready for interleaving.
    x, y, z = (
        f"bigint(conv(bin(floor({value} / {_CURVE_STEP_KM}D)), 8, 10))"
        for value in _POSITION.values()
    )
    return f"4 * {x} + 2 * {y} + {z}"


def _with_search_radius(sites: DataFrame, k: int) -> DataFrame:
    """Return each site with a search radius ``reach_km`` covering ``k`` other sites, and the cube size to use."""
    window = "OVER (PARTITION BY stretch ORDER BY place, latitude, longitude)"
    neighbour_distances = ", ".join(
        great_circle_km(
            *SITE_KEY,
            *(f"{window_func}({axis}, {offset}) {window}" for axis in SITE_KEY),
        )
        for window_func in ("lag", "lead")
        for offset in range(1, k + 1)
    )
    radius = f"coalesce(array_sort(array({neighbour_distances}))[{k - 1}], {_HALF_CIRCUMFERENCE_KM}D)"
    return (
        sites.selectExpr(*SITE_KEY, f"{_z_order()} AS place")
        .repartitionByRange("place", *SITE_KEY)
        .selectExpr("*", "spark_partition_id() AS stretch")
        .selectExpr(*SITE_KEY, f"{radius} + {_MARGIN_KM} AS reach_km")
        .selectExpr("*", "pow(4, ceil(log(4, reach_km))) AS edge_km")
    )


def _assign_cubes(sites: DataFrame, cube_sizes: list[float]) -> DataFrame:
    """Assign each site to its containing cube at each of ``cube_sizes``."""
    exploded = sites.selectExpr(
        "*",
        f"explode(array({', '.join(f'{size}D' for size in cube_sizes or [1])})) AS edge_km",
    )
    return exploded.selectExpr(
        "*",
        *(
            f"floor({value} / edge_km) AS cube_{axis}"
            for axis, value in _POSITION.items()
        ),
    )


def _collect_cube_sizes(searches: DataFrame) -> list[float]:
    return [size for (size,) in searches.select("edge_km").distinct().collect()]


def _initial_searches(sites: DataFrame, k: int) -> DataFrame:
    """Pair each site with every occupied cube within its search radius, along with the cube's site count."""
    searches = materialize(_with_search_radius(sites, k))
    occupancy = (
        _assign_cubes(sites, _collect_cube_sizes(searches))
        .groupBy(*_CUBE_KEY)
        .agg(*exprs("count(*) AS sites"))
    )
    for axis, value in _POSITION.items():
        first, last = (f"floor(({value} {sign} reach_km) / edge_km)" for sign in "-+")
        searches = searches.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
        )
    # Force a sort-merge join: the planner underestimates both exploded sides and might broadcast one.
    return materialize(occupancy.join(searches.hint("merge"), _CUBE_KEY))


def _box_distance_bounds(position: dict[str, str]) -> tuple[str, str]:
    """Return lower and upper distance bounds from ``position`` to a row's bounding box, padded for rounding."""

    def arc_length(deltas: Iterable[str]) -> str:
        chord = f"sqrt({' + '.join(f'pow({delta}, 2)' for delta in deltas)})"
        return (
            f"({2 * EARTH_RADIUS_KM} * asin(least({chord} / {2 * EARTH_RADIUS_KM}, 1)))"
        )

    offsets = [
        (f"min_{axis} - {_MARGIN_KM} - {value}", f"{value} - max_{axis} - {_MARGIN_KM}")
        for axis, value in position.items()
    ]
    return arc_length(f"greatest({a}, {b}, 0)" for a, b in offsets), arc_length(
        f"least({a}, {b})" for a, b in offsets
    )


def _refine_searches(
    searches: DataFrame, sites: DataFrame, cube_sizes: list[float], k: int
) -> DataFrame:
    """Replace searches of dense cubes with searches of the subcubes that may contain a nearest neighbour.

    Any subcube with more than ``k`` sites caps the search radius at the maximum distance to their bounding box.
    """
    box_aggs = (
        f"{bound}({value}) AS {bound}_{axis}"
        for axis, value in _POSITION.items()
        for bound in ("min", "max")
    )
    subcubes = (
        _assign_cubes(sites, [size / 4 for size in cube_sizes])
        .groupBy(*_CUBE_KEY)
        .agg(*exprs("count(*) AS sites", *box_aggs))
        .selectExpr(
            f"* EXCEPT ({', '.join(_CUBE_KEY)})",
            f"struct({', '.join(_CUBE_KEY)}) AS part",
            "edge_km * 4 AS edge_km",
            *(f"cube_{axis} div 4 AS cube_{axis}" for axis in _POSITION),
        )
        .join(searches.select(*_CUBE_KEY).distinct(), _CUBE_KEY, "left_semi")
    )
    # Bounds are loose for boxes on the far side of the globe, so also compute them from the site's antipode.
    lower_bound, upper_bound = _box_distance_bounds(_POSITION)
    antipode_bounds = _box_distance_bounds(
        {
            axis: f"({2 * EARTH_RADIUS_KM} - {value})"
            for axis, value in _POSITION.items()
        }
    )
    lower_bound = (
        f"greatest({lower_bound}, {_HALF_CIRCUMFERENCE_KM}D - {antipode_bounds[1]})"
    )
    upper_bound = (
        f"least({upper_bound}, {_HALF_CIRCUMFERENCE_KM}D - {antipode_bounds[0]})"
    )
    radius_bound = f"min(IF(sites > {k}, {upper_bound}, NULL)) OVER (PARTITION BY latitude, longitude)"
    return materialize(
        salted_join(searches.drop("sites"), subcubes, _CUBE_KEY, "latitude, longitude")
        .selectExpr(
            "* EXCEPT (reach_km)", f"least(reach_km, {radius_bound}) AS reach_km"
        )
        .filter(f"{lower_bound} <= reach_km")
        .select(*SITE_KEY, "reach_km", "part.*", "sites")
    )


def nearest_sites(observations: DataFrame, k: int = 3) -> DataFrame:
    """Return each site's ``k`` nearest neighbours, for use as fallbacks when its own fetch fails.

    A site's neighbours along a Z-order curve give an upper bound on the distance to its true neighbours. The few
    surrounding cubes of about that size are then searched. Sites in dense regions use small cubes, and remote sites
    subdivide dense cubes and search only the nearest subcubes, so no join key has more than a few hundred sites.
    """
    site_names = observations.select(*SITE_KEY, "city").distinct()
    sites = materialize(site_names.groupBy(*SITE_KEY).agg(*exprs("min(city) AS city")))
    levels = [_initial_searches(sites, k)]
    while cube_sizes := _collect_cube_sizes(
        dense_searches := levels[-1].filter(f"sites > {_DENSE_CUBE_THRESHOLD}")
    ):
        levels.append(_refine_searches(dense_searches, sites, cube_sizes, k))
    searches = reduce(DataFrame.unionByName, levels).filter(
        f"sites <= {_DENSE_CUBE_THRESHOLD}"
    )

    # No remaining search targets a dense cube, so the limit only keeps those cubes' sites out of the shuffle.
    cube_sites = top_n_per_key(
        _assign_cubes(sites, _collect_cube_sizes(searches)),
        _CUBE_KEY,
        "latitude, longitude",
        _DENSE_CUBE_THRESHOLD,
        "place",
    )
    candidates = (
        cube_sites.withColumnsRenamed(
            {name: f"neighbour_{name}" for name in sites.columns}
        )
        .join(searches.hint("merge"), _CUBE_KEY)
        .filter("latitude != neighbour_latitude OR longitude != neighbour_longitude")
        .selectExpr(
            "*", f"{great_circle_km(*SITE_KEY, *_NEIGHBOUR_KEY)} AS distance_km"
        )
        .filter("distance_km <= reach_km")
    )
    distance_order = f"round(distance_km, 6), {', '.join(_NEIGHBOUR_KEY)}"
    nearest = top_n_per_key(candidates, SITE_KEY, distance_order, k, "neighbour_rank")
    return nearest.select(
        *SITE_KEY, "neighbour_rank", *_NEIGHBOUR_KEY, "neighbour_city", "distance_km"
    )
