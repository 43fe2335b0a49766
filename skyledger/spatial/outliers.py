"""Spatial outlier detection for temperature readings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.geo import great_circle_km
from skyledger.functions.sql import exprs
from skyledger.operators.sizing import (
    repartition_by_key,
    target_parallelism,
    task_count,
)
from skyledger.operators.skew import salted_join
from skyledger.operators.versions import latest_site_readings
from skyledger.schemas import SITE_KEY
from skyledger.scratch import materialize
from skyledger.spatial.extremes import bounding_circles
from skyledger.spatial.grid import Grid

_MIN_NEIGHBOURS = 2
_READING_COLUMNS = [*SITE_KEY, "timestamp", "temperature_c"]
_CELL_HOUR_KEY = ["cell", "timestamp"]
_PATCH_HOUR_KEY = ["patch", "timestamp"]

# A site is compared pairwise with its neighbours if the surrounding cells hold at most this many sites.
_MAX_SPARSE_SITES = 256

# Sparse sites are partitioned into tiles of this width, so only readings near a tile boundary are replicated.
_TILE_KM = 1000

# Patches on the search radius boundary are subdivided while they exceed this many sites, down to millimetre scale.
_MAX_LEAF_SITES = 24
_MAX_LEVEL = 24

# Each patch's temperatures are summarized by evenly spaced approximate quantiles with this maximum relative rank error.
_QUANTILES = 50
_RANK_ERROR = 0.001

_MARGIN = 1e-6


def _candidate_cell_hours(
    readings: DataFrame, near_cells: DataFrame, tolerance_c: float
) -> DataFrame:
    """Return cell-hours that differ from a nearby temperature by more than the tolerance, with their ``near`` cells."""
    ranges = readings.groupBy(*_CELL_HOUR_KEY).agg(
        *exprs("min(temperature_c) AS low", "max(temperature_c) AS high")
    )
    max_above = "max(IF(near = cell, high, NULL)) - min(low)"
    max_below = "max(high) - min(IF(near = cell, low, NULL))"
    return (
        ranges.withColumnRenamed("cell", "near")
        .join(near_cells, "near")
        .groupBy(*_CELL_HOUR_KEY)
        .agg(*exprs(f"greatest({max_above}, {max_below}) AS widest"))
        .filter(f"widest > {tolerance_c}")
        .join(near_cells, "cell")
        .select(*_CELL_HOUR_KEY, "near")
    )


def _summarize_patches(
    readings: DataFrame, grid: Grid, level: int, lookups: DataFrame
) -> DataFrame:
    """Compute bounding circles and temperature quantiles for patches at ``level`` whose parent is in ``lookups``."""
    indexed = readings.selectExpr(
        "*", f"{grid.patch(level - 1)} AS parent", f"{grid.patch(level)} AS patch"
    )
    parents = lookups.select("parent", "timestamp").distinct()
    matched = (
        salted_join(
            indexed, parents, parents.columns, "latitude, longitude", "left_semi"
        )
        if level
        else indexed
    )
    probabilities = ", ".join(f"{step / _QUANTILES}D" for step in range(_QUANTILES + 1))
    quantiles = f"percentile_approx(temperature_c, array({probabilities}), {round(1 / _RANK_ERROR)}) AS quantiles"
    return bounding_circles(
        matched, "parent", *_PATCH_HOUR_KEY, also=[quantiles]
    ).select(
        "parent",
        *_PATCH_HOUR_KEY,
        "sites",
        "mid_latitude",
        "mid_longitude",
        "radius",
        "quantiles",
    )


def _compare_with_patches(
    lookups: DataFrame, patches: DataFrame, radius_km: float, tolerance_c: float
) -> DataFrame:
    """Join each reading to the patches that overlap its search radius.

    ``whole`` flags fully contained patches. ``colder`` and ``warmer`` are upper bounds on the number of
    sites beyond the tolerance in each direction.
    """

    def count_upper_bound(condition: str) -> str:
        num_matches = f"size(filter(quantiles, other_c -> {condition}))"
        return f"least(sites, ceil(sites * ({num_matches} / {_QUANTILES} + sign({num_matches}) * {2 * _RANK_ERROR})))"

    centre_distance = great_circle_km(*SITE_KEY, "mid_latitude", "mid_longitude")
    return (
        salted_join(lookups, patches, ["parent", "timestamp"], "latitude, longitude")
        .filter(f"{centre_distance} - radius <= {radius_km + _MARGIN}")
        .selectExpr(
            *_READING_COLUMNS,
            "patch",
            "sites",
            f"{centre_distance} + radius <= {radius_km - _MARGIN} AS whole",
            f"{count_upper_bound(f'temperature_c - other_c > {tolerance_c - _MARGIN}')} AS colder",
            f"{count_upper_bound(f'other_c - temperature_c > {tolerance_c - _MARGIN}')} AS warmer",
        )
    )


def _prune_candidates(comparisons: DataFrame) -> DataFrame:
    """Keep readings for which at least half the neighbours could be beyond the tolerance in one direction.

    Boundary patches assume the worst case: only the sites that deviate in that direction are within the radius.
    """

    def majority_margin(side: str) -> str:
        return f"sum(IF(whole, 2 * {side} - sites, {side})) OVER (PARTITION BY {', '.join(_READING_COLUMNS)})"

    # Add 1 because the site counts include the reading itself, which is not a neighbour.
    is_candidate = f"greatest({majority_margin('colder')}, {majority_margin('warmer')}) + 1 >= 0 AS suspect"
    return comparisons.selectExpr("*", is_candidate).filter("suspect").drop("suspect")


def _neighbour_values(
    comparisons: DataFrame,
    readings: DataFrame,
    patch_exprs: list[str],
    radius_km: float,
) -> DataFrame:
    """Count each reading's neighbours by temperature (``other_c``).

    Patches fully within the radius contribute pre-aggregated counts. Only boundary patches need a
    per-site distance check.
    """
    patch_keys = comparisons.select(*_PATCH_HOUR_KEY, "whole").distinct()
    indexed = readings.selectExpr(
        "*", f"explode(array({', '.join(patch_exprs)})) AS patch"
    )
    value_counts = (
        salted_join(indexed, patch_keys, _PATCH_HOUR_KEY, "latitude, longitude")
        .selectExpr(
            *patch_keys.columns,
            "temperature_c AS other_c",
            *(f"IF(whole, 0, {axis}) AS other_{axis}" for axis in SITE_KEY),
        )
        .groupBy(*patch_keys.columns, "other_c", "other_latitude", "other_longitude")
        .agg(*exprs("count(*) AS readings"))
    )
    return (
        salted_join(
            comparisons,
            materialize(value_counts),
            patch_keys.columns,
            "latitude, longitude",
        )
        .filter(
            f"whole OR {great_circle_km(*SITE_KEY, 'other_latitude', 'other_longitude')} <= {radius_km}"
        )
        .groupBy(*_READING_COLUMNS, "other_c")
        # Subtract the reading's self-match.
        .agg(*exprs("sum(readings) - int(other_c = temperature_c) AS neighbours"))
    )


def _dense_neighbour_medians(
    all_readings: DataFrame, near_cells: DataFrame, grid: Grid, tolerance_c: float
) -> DataFrame:
    """Compute the neighbour count and median for each candidate outlier in the cells of ``near_cells``.

    The temperature range around each grid cell prunes nearly all readings. For the rest, dense patches on the
    search radius boundary are subdivided level by level, and each level's tighter bounds prune more. Medians are
    computed only for the final candidates, and only sites in their boundary patches are compared pairwise.
    """
    radius_km = grid.radius_km
    required_cells = materialize(near_cells.selectExpr("near AS cell").distinct())
    nearby = materialize(
        salted_join(
            all_readings, required_cells, ["cell"], "latitude, longitude", "left_semi"
        )
    )
    candidates = materialize(_candidate_cell_hours(nearby, near_cells, tolerance_c))
    readings = materialize(
        nearby.join(
            candidates.selectExpr("near AS cell", "timestamp"),
            _CELL_HOUR_KEY,
            "left_semi",
        )
    )

    lookups = readings.join(candidates, _CELL_HOUR_KEY).selectExpr(
        *_READING_COLUMNS, "near AS parent"
    )
    resolved = None
    needs_split = f"NOT whole AND sites > {_MAX_LEAF_SITES}"
    for level in range(_MAX_LEVEL + 1):
        matches = _compare_with_patches(
            lookups,
            materialize(_summarize_patches(readings, grid, level, lookups)),
            radius_km,
            tolerance_c,
        )
        comparisons = materialize(
            _prune_candidates(matches if resolved is None else matches.union(resolved))
        )
        lookups = comparisons.filter(needs_split).selectExpr(
            *_READING_COLUMNS, "patch AS parent"
        )
        if lookups.isEmpty():
            break
        resolved = comparisons.filter(f"NOT ({needs_split})")

    return (
        _neighbour_values(
            comparisons,
            readings,
            [grid.patch(depth) for depth in range(level + 1)],
            radius_km,
        )
        .groupBy(*_READING_COLUMNS)
        .agg(
            *exprs(
                "sum(neighbours) AS neighbours",
                "percentile(other_c, 0.5D, neighbours) AS neighbour_median_c",
            )
        )
    )


def _neighbour_cells(sites: DataFrame, grid: Grid) -> DataFrame:
    """Pair each ``cell`` with its ``near`` cells and flag dense neighbourhoods as ``crowded``."""
    return (
        grid.near_cells(sites)
        .join(sites.groupBy("cell").count().toDF("near", "sites"), "near")
        .selectExpr(
            "cell",
            "near",
            f"sum(sites) OVER (PARTITION BY cell) > {_MAX_SPARSE_SITES} AS crowded",
        )
    )


def _recipients_by_tile(
    sites: DataFrame, near_cells: DataFrame, radius_km: float
) -> DataFrame:
    """Collect the recipients (``audience``) of each site's readings per ``tile``: its neighbours and itself."""
    tiled = (
        Grid(_TILE_KM)
        .with_cell(sites.join(near_cells, "cell").drop("cell"))
        .withColumnRenamed("cell", "tile")
    )
    other_sites = sites.selectExpr(
        "cell AS near", *(f"{axis} AS other_{axis}" for axis in SITE_KEY)
    )
    return (
        tiled.join(other_sites, "near")
        .filter(
            f"{great_circle_km(*SITE_KEY, 'other_latitude', 'other_longitude')} <= {radius_km}"
        )
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY latitude, longitude) - 1 AS neighbours"
        )
        .filter(f"neighbours >= {_MIN_NEIGHBOURS}")
        .groupBy("other_latitude", "other_longitude", "tile")
        .agg(*exprs("collect_list(struct(latitude, longitude)) AS audience"))
        .toDF(*SITE_KEY, "tile", "audience")
    )


def _sparse_neighbour_medians(
    all_readings: DataFrame, recipients: DataFrame, tasks: int
) -> DataFrame:
    """Compute the neighbour count and median for each reading of the recipient sites.

    Each site-day is shuffled as one row per tile and exploded to its recipients only after the shuffle.
    """
    site_days = materialize(
        all_readings.filter("timestamp IS NOT NULL")
        .groupBy(*exprs(*SITE_KEY, "CAST(timestamp AS date) AS date"))
        .agg(
            *exprs(
                "map_from_entries(sort_array(collect_list(struct(timestamp, temperature_c)))) AS readings"
            )
        )
    )
    is_same_site = "site.latitude = latitude AND site.longitude = longitude"
    readings_expr = """
        inline(transform(map_entries(own[0]), reading -> struct(
            reading.key AS timestamp,
            reading.value AS temperature_c,
            sort_array(array_compact(transform(around, other -> try_element_at(other, reading.key)))) AS others)))"""
    low = "get(others, int((size(others) - 1) div 2))"
    high = "get(others, int(size(others) div 2))"
    median = f"IF({low} = {high}, {low}, {low} / 2 + {high} / 2)"
    return (
        repartition_by_key(
            site_days.join(recipients, SITE_KEY), ["tile", "date"], tasks
        )
        .selectExpr("* EXCEPT (audience)", "explode(audience) AS site")
        .selectExpr("tile", "date", "site.*", "readings", f"{is_same_site} AS is_own")
        .groupBy("tile", "date", *SITE_KEY)
        .agg(
            *exprs(
                "collect_list(readings) FILTER (WHERE is_own) AS own",
                "collect_list(readings) FILTER (WHERE NOT is_own) AS around",
            )
        )
        .filter(f"size(own) = 1 AND size(around) >= {_MIN_NEIGHBOURS}")
        .selectExpr(*SITE_KEY, readings_expr)
        .selectExpr(
            *_READING_COLUMNS,
            "bigint(size(others)) AS neighbours",
            f"{median} AS neighbour_median_c",
        )
    )


def neighbour_temperature_check(
    observations: DataFrame, radius_km: float = 50, tolerance_c: float = 8
) -> DataFrame:
    """Return readings more than ``tolerance_c`` from the exact median of the other sites within ``radius_km``.

    In sparse areas, neighbour pairs are computed once and reused for all hours. Dense areas would produce too many
    pairs, so their readings are first pruned using patch-level statistics.
    """
    grid = Grid(radius_km)
    tasks = task_count(observations)
    with target_parallelism(observations.sparkSession, tasks):
        all_readings = materialize(latest_site_readings(observations, "temperature_c"))
        sites = materialize(grid.with_cell(all_readings.select(*SITE_KEY).distinct()))
        near_cells = materialize(_neighbour_cells(sites, grid))
        sparse, dense = (
            near_cells.filter(predicate).drop("crowded")
            for predicate in ("NOT crowded", "crowded")
        )
        medians = _sparse_neighbour_medians(
            all_readings, _recipients_by_tile(sites, sparse, radius_km), tasks
        )
        if not dense.isEmpty():
            medians = medians.unionByName(
                _dense_neighbour_medians(
                    grid.with_cell(all_readings), dense, grid, tolerance_c
                )
            )
    deviations = medians.selectExpr(
        "*", "round(temperature_c - neighbour_median_c, 6) AS deviation_c"
    )
    return deviations.filter(
        f"neighbours >= {_MIN_NEIGHBOURS} AND abs(deviation_c) > {tolerance_c}"
    )
