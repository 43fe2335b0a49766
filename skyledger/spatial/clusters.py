"""Spatial and spatiotemporal single-linkage clustering of sites."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.names import casefold_key
from skyledger.functions.sql import exprs
from skyledger.operators.series import with_hour_number
from skyledger.operators.skew import salted_join
from skyledger.operators.versions import latest_site_readings
from skyledger.schemas import SITE_KEY
from skyledger.scratch import materialize
from skyledger.spatial.components import connected_components
from skyledger.spatial.extremes import pairs_within_radius
from skyledger.spatial.grid import Grid


def with_cluster(points: DataFrame, radius_km: float) -> DataFrame:
    """Add a ``cluster`` ID shared by all transitively connected points.

    ``points`` must be unique on ``latitude``, ``longitude`` and ``hour``. Two points are connected if they
    are within ``radius_km`` and one hour of each other. Points in the same grid cell and hour are always
    connected, so they are merged into a single graph node, which bounds the number of edges per node.
    """
    grid = Grid(radius_km)
    indexed = materialize(
        grid.with_cell(points).selectExpr("*", f"hour * {grid.cells}L + cell AS grp")
    )
    candidates = (
        indexed.select("grp", "cell")
        .distinct()
        .join(materialize(grid.near_cells(indexed)), "cell")
        .selectExpr("grp AS grp_a", "grp - cell + near AS same_hour")
        .selectExpr(
            "grp_a", f"explode(array(same_hour, same_hour + {grid.cells})) AS grp_b"
        )
        .filter("grp_a < grp_b")
    )
    components = connected_components(
        pairs_within_radius(indexed, candidates, radius_km)
    ).toDF("grp", "component")
    return indexed.join(components, "grp", "left").selectExpr(
        *points.columns, "coalesce(component, grp) AS cluster"
    )


def metro_areas(observations: DataFrame, radius_km: float = 20) -> DataFrame:
    """Assign each site to a metro area: a cluster of nearby sites, identified by its southernmost site."""
    site_names = materialize(observations.select(*SITE_KEY, "city").distinct())
    sites = materialize(
        with_cluster(
            site_names.selectExpr(*SITE_KEY, "0 AS hour").distinct(), radius_km
        )
    )
    areas = sites.groupBy("cluster").agg(
        *exprs("min(struct(latitude, longitude)) AS anchor", "count(*) AS area_sites")
    )
    cities = (
        site_names.join(sites, SITE_KEY)
        .groupBy("cluster")
        .agg(*exprs("count(DISTINCT city) AS area_cities"))
    )
    return salted_join(
        sites, areas.join(cities, "cluster"), ["cluster"], "latitude, longitude"
    ).selectExpr(
        *SITE_KEY,
        "anchor.latitude AS area_latitude",
        "anchor.longitude AS area_longitude",
        "area_sites",
        "area_cities",
    )


def places(observations: DataFrame, radius_km: float = 5) -> DataFrame:
    """Assign a ``place_id`` to each distinct combination of city name and site.

    Entries within ``radius_km`` are merged transitively if their names match, ignoring case and Unicode form.
    """
    grid = Grid(radius_km)
    entries = (
        observations.select("city", *SITE_KEY)
        .distinct()
        .withColumn("name", casefold_key("city"))
    )
    entries = materialize(grid.with_cell(entries))
    nodes = entries.select("name", "cell").distinct()
    nodes = materialize(nodes.selectExpr("*", "monotonically_increasing_id() AS grp"))
    indexed = materialize(
        salted_join(entries, nodes, ["name", "cell"], "latitude, longitude")
    )
    candidates = (
        salted_join(
            nodes.toDF("name", "cell", "grp_a"),
            materialize(grid.near_cells(nodes)),
            ["cell"],
            "name",
        )
        .join(nodes.toDF("name", "near", "grp_b"), ["name", "near"])
        .filter("grp_a < grp_b")
    )
    edges = pairs_within_radius(
        materialize(indexed.select("grp", *SITE_KEY).distinct()), candidates, radius_km
    )
    labelled = salted_join(
        indexed,
        connected_components(edges).toDF("grp", "component"),
        ["grp"],
        "latitude",
        "left",
    )
    return labelled.selectExpr(
        "city", *SITE_KEY, "coalesce(component, grp) AS place_id"
    )


def rain_systems(observations: DataFrame, radius_km: float = 30) -> DataFrame:
    """Cluster rainfall in space and time, and return each system's origin, extent and peak precipitation."""
    rain = with_hour_number(
        latest_site_readings(observations, "precipitation").filter("precipitation > 0")
    )
    site_aggs = exprs(
        "min(timestamp) AS start_time",
        "max(timestamp) AS end_time",
        "count(*) AS cells",
        "max(precipitation) AS peak",
    )
    system_aggs = exprs(
        "min(struct(start_time, latitude, longitude)) AS origin",
        "max(end_time) AS end_time",
        "count(*) AS sites",
        "sum(cells) AS cells",
        "max(peak) AS peak_mm",
    )
    return (
        with_cluster(rain, radius_km)
        .groupBy("cluster", *SITE_KEY)
        .agg(*site_aggs)
        .groupBy("cluster")
        .agg(*system_aggs)
        .select("origin.*", "end_time", "sites", "cells", "peak_mm")
    )
