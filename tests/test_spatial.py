"""Tests for the spatial operators against brute-force, all-pairs reference implementations."""

from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from skyledger.loading import derived
from skyledger.plans import places, result_sql
from skyledger.scratch import materialize
from skyledger.session import temporary_settings
from skyledger.spatial import clusters, nearest, outliers
from skyledger.spatial.components import connected_components
from skyledger.spatial.grid import Grid
from tests.support import (
    START,
    assert_rows_equal,
    assert_tables_equal,
    at,
    data_dir,
    make_dataframe,
    observation,
    observations,
    collect_plan_metrics,
    query,
    collect_tuples,
)


def find_connected_components(nodes, edges):
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - component
        ):
            component = component | frontier
        unvisited -= component
        components.append(sorted(component))
    return sorted(components)


def make_edge_case_sites():
    """Generate dense clusters around the distance threshold, polar and antimeridian sites, a chain and isolated sites."""
    rng = np.random.default_rng(4)

    def make_cluster(latitude, longitude, spread, size):
        return rng.uniform(-spread, spread, (size, 2)) + (latitude, longitude)

    site_clusters = [
        make_cluster(0, 10 + offset, 0.02, 120) for offset in (0, 0.215, 0.437, 0.74)
    ]
    site_clusters += [
        make_cluster(40, 40, 1e-6, 40),
        make_cluster(-30, 180, 0.6, 60),
        make_cluster(89.7, 0, 0.3, 30) * (1, 600),
        make_cluster(0, 0, 89, 40),
    ]
    chain = [(-50 + 0.17 * step, -70) for step in range(40)]
    sites = np.vstack(
        [*site_clusters, chain, [(90, 0), (90, 120), (-90, 0), (5, 180), (0, 12)]]
    )
    sites[:, 1] = np.where(sites[:, 1] > 180, sites[:, 1] - 360, sites[:, 1])
    return [*sites.tolist(), (5.0, -180.0)]


@pytest.fixture(scope="module")
def awkward_folder(spark, tmp_path_factory):
    rng = np.random.default_rng(5)
    rows = [
        observation(
            hour,
            "Springfield" if rng.random() < 0.4 else f"Town {index // 50}",
            load=int(rng.integers(3)),
            latitude=float(latitude),
            longitude=float(longitude),
            temperature_c=rng.choice(
                [round(rng.normal(20, 3), 1), 12.0, 28.0, 99.9, None],
                p=[0.8] + [0.05] * 4,
            ),
            precipitation=float(rng.random() < 0.4) * (1 + hour),
        )
        for index, (latitude, longitude) in enumerate(make_edge_case_sites())
        for hour in (0, 1, 1, 2, 4)
    ]
    folder = tmp_path_factory.mktemp("sites")
    observations(spark, rows).write.parquet(str(folder / "hourly_observations.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "nearest_sites",
        "metro_areas",
        "ambiguous_city_names",
        "neighbour_temperature_check",
        "daily_weather_grid",
    ],
)
def test_edge_case_sites_match_brute_force(spark, awkward_folder, name):
    expected = query(awkward_folder, result_sql(name))
    assert expected.num_rows
    assert_tables_equal(
        getattr(places, name)(spark, awkward_folder).toArrow(), expected
    )


def test_nearest_sites_are_independent_of_partition_boundaries(spark, awkward_folder):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, small_partition_conf):
        nearest_df = places.nearest_sites(spark, awkward_folder)
    assert_tables_equal(
        nearest_df.toArrow(), query(awkward_folder, result_sql("nearest_sites"))
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4])
def test_nearest_sites_returns_all_pairs_for_few_sites(spark, tmp_path, size):
    sites = [(0.0, 0.0), (0.0, 180.0), (90.0, 0.0), (-45.0, -90.0)][:size]
    rows = (
        observation(0, latitude=latitude, longitude=longitude)
        for latitude, longitude in sites
    )
    observations(spark, rows).write.parquet(
        str(tmp_path / "hourly_observations.parquet")
    )
    assert places.nearest_sites(spark, str(tmp_path)).count() == size * (size - 1)


def make_dense_grid_cell(spark, size, *extra_sites):
    rng = np.random.default_rng(size)
    sites = np.vstack([rng.uniform(0, 1, (size, 2)) + (40, 10), *extra_sites])
    temperatures = rng.normal(20, 3, len(sites)).round(1)
    rows = (
        observation(
            0, latitude=latitude, longitude=longitude, temperature_c=temperature
        )
        for (latitude, longitude), temperature in zip(
            sites.tolist(), temperatures.tolist()
        )
    )
    return materialize(observations(spark, rows)), np.radians(sites), temperatures


def haversine_distances_km(sites, index):
    haversines = np.sin((sites - sites[index]) / 2) ** 2
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                haversines[:, 0]
                + np.cos(sites[:, 0]) * np.cos(sites[index, 0]) * haversines[:, 1]
            )
        )
    )


def test_dense_cell_outlier_check_is_exact_and_scales_near_linearly(spark, monkeypatch):
    join_row_counts = []

    def materialize_with_metrics(df):
        join_row_counts[-1] += sum(collect_plan_metrics(df, "Join", "numOutputRows"))
        return materialize(df)

    monkeypatch.setattr(outliers, "materialize", materialize_with_metrics)
    for size in (4000, 8000):
        join_row_counts.append(0)
        input_df, sites, temperatures = make_dense_grid_cell(spark, size)
        flagged_df = materialize_with_metrics(
            outliers.neighbour_temperature_check(input_df)
        )
    assert (
        join_row_counts[1] < 2.6 * join_row_counts[0]
        and join_row_counts[1] < size**2 / 50
    )

    expected = []
    for index, temperature in enumerate(temperatures):
        neighbour_temps = temperatures[
            (haversine_distances_km(sites, index) <= 50) & (np.arange(size) != index)
        ]
        if abs(round(temperature - np.median(neighbour_temps), 6)) > 8:
            expected.append(
                (temperature, len(neighbour_temps), np.median(neighbour_temps))
            )
    assert_rows_equal(
        flagged_df.select("temperature_c", "neighbours", "neighbour_median_c"), expected
    )


def test_remote_site_search_prunes_dense_cell_candidates(spark, monkeypatch):
    input_df, sites, _ = make_dense_grid_cell(spark, 8000, (-35.0, -150.0))
    search_dfs = []
    monkeypatch.setattr(
        nearest,
        "materialize",
        lambda df: search_dfs.append(materialize(df)) or search_dfs[-1],
    )
    nearest_df = (
        nearest.nearest_sites(input_df).filter("latitude < 0").orderBy("neighbour_rank")
    )

    assert [km for (km,) in collect_tuples(nearest_df, "distance_km")] == pytest.approx(
        np.sort(haversine_distances_km(sites, -1))[1:4]
    )
    candidate_counts = [
        size
        for level_df in search_dfs[2:]
        for (size,) in collect_tuples(
            level_df.filter("latitude < 0 AND sites <= 256"), "sites"
        )
    ]
    assert 3 <= sum(candidate_counts) < 1000


def test_rekey_by_place_merges_only_connected_sites_with_same_name(spark, warehouse):
    connected = [
        ("Caf\u00e9", 179.97, 1),
        ("CAFE\u0301", -179.99, 3),
        ("Caf\u00e9", -179.95, 2),
    ]
    separate = [("Caf\u00e9", -179.9, 4), ("Cafe", 179.97, 5)]
    make_equator_row = partial(observation, latitude=0.0)
    rows = [
        make_equator_row(0, name, load, longitude=x, temperature_c=float(load))
        for name, x, load in connected + separate
    ]
    rows += [
        make_equator_row(1, "Caf\u00e9", 1, longitude=179.97, temperature_c=degrees)
        for degrees in (None, 7.0, 7.0)
    ]
    rekeyed_df = derived.rekey_by_place(warehouse, observations(spark, rows)).read()

    assert_rows_equal(
        rekeyed_df.select("city", "longitude", "timestamp", "temperature_c", "copies"),
        [
            ("CAFE\u0301", -179.99, at(0), 3.0, 3),
            ("CAFE\u0301", -179.99, at(1), 7.0, 3),
            ("Caf\u00e9", -179.9, at(0), 4.0, 1),
            ("Cafe", 179.97, at(0), 5.0, 1),
        ],
    )
    entry_counts_df = (
        spark.table(f"{warehouse.namespace}.{derived.PLACE_ENTRIES}")
        .groupBy("place_id")
        .count()
    )
    assert sorted(
        collect_tuples(entry_counts_df.join(rekeyed_df, "place_id"), "count")
    ) == [(1,), (1,), (3,), (3,)]


def expected_rain_systems(folder):
    cells_sql = """
        SELECT timestamp, latitude, longitude,
            first(precipitation ORDER BY ingested_at DESC, precipitation DESC) AS rain,
            row_number() OVER (ORDER BY timestamp, latitude, longitude) AS id
        FROM hourly_observations GROUP BY timestamp, latitude, longitude HAVING rain > 0"""
    edges_sql = f"""
        WITH cells AS ({cells_sql})
        SELECT a.id AS a, b.id AS b
        FROM cells a JOIN ({result_sql("shared/site_pairs")}) USING (latitude, longitude)
        JOIN cells b ON b.latitude = other_latitude AND b.longitude = other_longitude
        WHERE km <= 30 AND b.timestamp BETWEEN a.timestamp AND a.timestamp + INTERVAL 1 HOUR"""
    cells_by_id = {
        cell.pop("id"): tuple(cell.values())
        for cell in query(folder, cells_sql).to_pylist()
    }
    for component in find_connected_components(
        cells_by_id, zip(*query(folder, edges_sql).to_pydict().values())
    ):
        members = [cells_by_id[cell_id] for cell_id in component]
        sites = {member[1:3] for member in members}
        yield *members[0][:3], members[-1][0], len(sites), len(members), max(
            member[3] for member in members
        )


def test_rain_systems_match_breadth_first_search(spark, awkward_folder):
    for folder in (awkward_folder, data_dir("sf0.01")):
        assert_rows_equal(
            places.rain_systems(spark, folder), expected_rain_systems(folder)
        )


def test_rain_systems_handle_no_rain_and_single_cell(spark):
    assert clusters.rain_systems(observations(spark, [observation(0)])).isEmpty()
    single_cell_df = clusters.rain_systems(
        observations(spark, [observation(0, precipitation=2.0)])
    )
    assert_rows_equal(single_cell_df, [(START, 10.0, 20.0, START, 1, 1, 2.0)])


@pytest.mark.parametrize("last_chunk", [0, 1000, 10_000])
def test_connected_components_across_many_partitions(spark, last_chunk):
    rng = np.random.default_rng(6)
    path = rng.permutation(3000) - 1500
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(5001, 7000)),
        (9000, 9000),
    ]
    edges = np.array([*edges, *rng.integers(10_000, 14_000, (1800, 2))]).tolist()
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }
    with temporary_settings(spark, small_partition_conf):
        labels = collect_tuples(
            connected_components(
                make_dataframe(spark, "a bigint, b bigint", edges), last_chunk
            )
        )
    assert len(labels) == len(np.unique(edges))
    assert find_connected_components(dict(labels), labels) == find_connected_components(
        np.unique(edges).tolist(), edges
    )
    assert len(set(dict(labels).values())) == len(
        find_connected_components(dict(labels), labels)
    )


def test_grid_rejects_unsupported_radius():
    with pytest.raises(ValueError, match="radius"):
        Grid(0.1)
