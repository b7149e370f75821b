"""Compare neighbour searches with brute force, also with a third of all stations colocated."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isotherm.functions import sphere
from isotherm.functions.sphere import position, within_km
from isotherm.operators import cells, cross_check, crowds, neighbours, proximity
from isotherm.operators.components import connected_components
from isotherm.plans import network
from isotherm.plans.catalog import all_queries
from isotherm.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    parse_date,
    make_df,
    make_observation,
    collect_rows,
    make_station,
    write_tables,
)

KM_PER_DEGREE = 111.195
DENSE_CLUSTER_SIZE = 4000


def make_dense_locations(rng):
    def make_cluster(count, latitude, longitude, km):
        return [
            tuple(
                centre + rng.uniform(-km, km) / KM_PER_DEGREE
                for centre in (latitude, longitude)
            )
            for _ in range(count)
        ]

    return [
        *[(10.0, 20.0)] * 330,
        *make_cluster(280, 10.0, 20.0, 1.5),
        *make_cluster(30, 10.0, 20.1, 0.002),
        *make_cluster(150, 10.0, 20.0, 120),
        *make_cluster(60, 10.05, 20.0, 0.1),
        *make_cluster(60, 10.05 + 1.17 / KM_PER_DEGREE, 20.0, 0.1),
        *make_cluster(60, 10.05 + 2.4 / KM_PER_DEGREE, 20.0, 0.1),
        *[(-30 + step * 0.99 / KM_PER_DEGREE, 180.0) for step in range(70)],
        *[(90 - rng.random() / 2, rng.uniform(-180, 180)) for _ in range(30)],
    ]


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    rng = random.Random(2)
    locations = make_dense_locations(rng)
    rng.shuffle(locations)
    stations = [
        make_station(f"S{i}", *location) for i, location in enumerate(locations)
    ]
    daily_errors = [(0,), (0,) * 20 + (100, 101, -300), (0, 150), (0, 0, 0, 200, -200)]
    observations = [
        make_observation(
            station_id,
            parse_date("1990-01-01", offset),
            "TMAX",
            rng.randint(0, 9) + rng.choice(errors),
        )
        for station_id, *_ in stations[:-100]
        for offset, errors in enumerate(daily_errors * 2)
        if rng.random() < (0.9 if offset < len(daily_errors) else 0.01)
    ]
    folder = tmp_path_factory.mktemp("crowded")
    return write_tables(folder, stations=stations, observations=observations)


@pytest.fixture
def places(spark, crowded_tables):
    stations = load_table(spark, crowded_tables, "stations")
    return proximity.located(stations).select("station_id", "point")


@pytest.mark.parametrize(
    "name", ["nearest_stations", "neighbour_check", "colocated_station_groups"]
)
def test_query_matches_sql_on_dense_clusters(spark, crowded_tables, name):
    query = all_queries()[name]
    assert_matches_sql(query.run(spark, crowded_tables), query.sql, crowded_tables)


def test_colocated_groups_match_sql_when_probes_miss_edges(
    spark, crowded_tables, monkeypatch
):
    monkeypatch.setattr(proximity, "PROBES_PER_CUBE", 1)
    groups = network.colocated_station_groups(spark, crowded_tables)
    assert_matches_sql(groups, network.COLOCATED_STATION_GROUPS_SQL, crowded_tables)


@pytest.mark.parametrize("per_cell, to_screen", [(40, 10**6), (500, 2)])
def test_optimizations_preserve_results(
    spark, crowded_tables, monkeypatch, per_cell, to_screen
):
    monkeypatch.setattr(cells, "POINTS_PER_CELL", per_cell)
    monkeypatch.setattr(crowds, "MIN_STATIONS_TO_SCREEN", to_screen)
    outliers = network.neighbour_check(spark, crowded_tables)
    assert_matches_sql(outliers, network.NEIGHBOUR_CHECK_SQL, crowded_tables)


def test_prefilter_keeps_only_the_outlier_in_a_dense_cluster(places):
    cluster = places.filter(
        within_km(F.col("point"), position(F.lit(10.0), F.lit(20.0)), 3)
    )
    outlier = collect_rows(cluster, "station_id")[0]
    days = F.array(F.when(F.col("station_id") == outlier[0], 500).otherwise(0))
    station_months = cluster.withColumns(
        {"month_start": F.lit(parse_date("1990-01-01")), "days": days}
    )
    assert collect_rows(
        crowds.prefilter_spatial_inliers(station_months, cluster, 50, 100), "station_id"
    ) == [outlier]


@pytest.fixture
def distances_taken(spark, monkeypatch):
    """Return an accumulator counting point and box distance computations before any filter."""
    counter = spark.sparkContext.accumulator(0)
    original_length = sphere._length

    @F.arrow_udf("double")
    def count_distances(values: pa.Array) -> pa.Array:
        counter.add(len(values))
        return values

    monkeypatch.setattr(
        sphere,
        "_length",
        lambda components: count_distances(original_length(components)),
    )
    return counter


def make_stations_with_distances(spark, offsets_km):
    """Return stations at (north, east) km offsets from 0N 20E, and their distance matrix."""
    coordinates = offsets_km / KM_PER_DEGREE + (0, 20)
    lat, lon = np.radians(coordinates).T
    haversines = np.sin((lat[:, None] - lat) / 2) ** 2
    haversines += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    rows = [
        make_station(f"{i:04d}", *location) for i, location in enumerate(coordinates)
    ]
    return make_df(spark, "stations", rows), 2 * 6371 * np.arcsin(np.sqrt(haversines))


def test_k_nearest_avoids_all_pairs_in_a_ten_metre_square(spark, distances_taken):
    stations, distances = make_stations_with_distances(
        spark, np.random.default_rng(0).uniform(0, 0.01, (DENSE_CLUSTER_SIZE, 2))
    )
    points = proximity.located(stations)
    actual = collect_rows(proximity.find_k_nearest(points, points, k=5, radius_km=100))
    np.fill_diagonal(distances, np.inf)
    expected = np.argsort(np.round(distances * 1000), axis=1, kind="stable")[:, :5]
    assert [int(row[2]) for row in actual] == expected.ravel().tolist()
    assert 0 < distances_taken.value < DENSE_CLUSTER_SIZE**2 / 10


def test_clustering_avoids_all_pairs_with_a_ring_just_outside_the_radius(
    spark, distances_taken
):
    angles = np.linspace(0, 2 * np.pi, 400)
    ring = 1.02 * np.stack([np.sin(angles), np.cos(angles)], axis=1)
    cluster = np.random.default_rng(0).uniform(-0.005, 0.005, (DENSE_CLUSTER_SIZE, 2))
    stations, _ = make_stations_with_distances(spark, np.concatenate([cluster, ring]))
    groups = (
        proximity.cluster_by_distance(proximity.located(stations), 1.0)
        .groupBy("group")
        .count()
    )
    assert collect_rows(groups, "count") == [(400,), (DENSE_CLUSTER_SIZE,)]
    assert 0 < distances_taken.value < DENSE_CLUSTER_SIZE**2 / 10


@pytest.mark.parametrize("side_km, odd_share", [(0.01, 0.4), (100, 0.01)])
def test_spatial_outlier_search_avoids_all_pairs(
    spark, distances_taken, side_km, odd_share
):
    rng = np.random.default_rng(0)
    stations, distances = make_stations_with_distances(
        spark, rng.uniform(0, side_km, (DENSE_CLUSTER_SIZE, 2))
    )
    values = rng.integers(0, 60, DENSE_CLUSTER_SIZE) + 200 * (
        rng.random(DENSE_CLUSTER_SIZE) < odd_share
    )
    date = parse_date("1990-01-01")
    rows = [
        make_observation(f"{n:04d}", date, "TMAX", int(value))
        for n, value in enumerate(values)
    ]
    outliers = cross_check.find_spatial_outliers(
        make_df(spark, "observations", rows), stations
    )
    np.fill_diagonal(distances, np.inf)
    neighbourhoods = [values[in_radius] for in_radius in distances <= 50]
    assert collect_rows(outliers, "station_id", "n_neighbours", "neighbour_median") == [
        (f"{n:04d}", len(neighbour_values), np.median(neighbour_values))
        for n, neighbour_values in enumerate(neighbourhoods)
        if abs(values[n] - np.median(neighbour_values)) > 100
    ]
    assert 0 < distances_taken.value < DENSE_CLUSTER_SIZE**2 / 10


@pytest.mark.parametrize("radius_km", [300.0, 5000.0, 30_000.0])
def test_distance_join_returns_each_pair_within_radius_once(spark, radius_km):
    coordinates = np.random.default_rng(0).uniform((-90, -180), (90, 180), (300, 2))
    lat, lon = np.radians(coordinates).T
    cosines = np.outer(np.sin(lat), np.sin(lat))
    cosines += np.outer(np.cos(lat), np.cos(lat)) * np.cos(lon[:, None] - lon)
    expected = np.argwhere(6371 * np.arccos(cosines.clip(-1, 1)) <= radius_km)
    stations = make_df(
        spark,
        "stations",
        [make_station(str(n), *location) for n, location in enumerate(coordinates)],
    )
    points = proximity.located(stations).withColumn("reach_km", F.lit(radius_km))
    actual = collect_rows(
        proximity.distance_join(points, points), "station_id", "host.station_id"
    )
    assert sorted([int(a), int(b)] for a, b in actual) == expected.tolist()


def test_dense_cube_is_split_across_multiple_tiles(places):
    _, tiled_points = proximity.assign_self_join_tiles(
        places.filter(F.col("point.z").between(0, 2000)), 5000
    )
    assert tiled_points.select("tile").distinct().count() > 1


def test_constant_series_has_null_correlation(spark):
    series = {"flat": lambda n: 7, "up": lambda n: n % 9, "down": lambda n: -(n % 9)}
    rows = [
        make_observation(station_id, parse_date("1990-01-01", n), "TMAX", value_fn(n))
        for station_id, value_fn in series.items()
        for n in range(100)
    ]
    stations = make_df(
        spark, "stations", [make_station(station_id, 1.0, 1.0) for station_id in series]
    )
    pairs = collect_rows(
        neighbours.neighbour_correlations(
            make_df(spark, "observations", rows), stations
        )
    )
    assert [pair[2:] for pair in pairs] == [
        (100, None),
        (100, pytest.approx(-1)),
        (100, None),
    ]


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1400)),
        (-1, -1),
    ]
    roots = collect_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges * 2))
    )
    assert roots == [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 1400), 1500)
    ]
