"""Spatial proximity queries on stations, using grid equi-joins that are exact at any density."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import sphere
from isotherm.operators.cells import OctreeLevel, bounding_box_aggs, build_octree_levels
from isotherm.operators.components import connected_components
from isotherm.operators.records import union_inputs
from isotherm.sources.scratch import materialize

POINTS_PER_TILE = 256
MAX_TILES = 1024
PROBES_PER_CUBE = 8


def located(stations: DataFrame) -> DataFrame:
    """Keep stations with valid coordinates and add ``point``. Excludes the (0, 0) placeholder."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return stations.filter(in_range & ((latitude != 0) | (longitude != 0))).withColumn(
        "point", sphere.position(latitude, longitude)
    )


def assign_tiles(
    queries: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``tile`` join key that matches each query to every candidate in range exactly once.

    Both inputs need a ``point`` and a search radius, ``reach_km``; only rows with equal radii
    match. A candidate gets one tile, while a query is replicated across the tiles of up to eight
    surrounding grid cells. Dense cells are salted into several tiles to mitigate skew. The key
    also matches candidates outside the radius, so the join must still filter by distance.
    """
    point, radius = F.col("point"), F.col("reach_km")
    cell_size = radius * 2.001
    cell_key = ["reach_km", "tile_cube"]
    gridded = candidates.withColumn("tile_cube", sphere.grid_cell_id(point, cell_size))
    dense_cells = materialize(
        gridded.groupBy(cell_key)
        .agg(
            F.least(F.ceil(F.count("*") / POINTS_PER_TILE), F.lit(MAX_TILES)).alias(
                "n_tiles"
            )
        )
        .filter(F.col("n_tiles") > 1)
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    tile = F.xxhash64(*cell_key, "tile_part").alias("tile")
    query_tiles = (
        queries.withColumn(
            "tile_cube",
            F.explode(sphere.nearby_grid_cell_ids(point, cell_size, radius)),
        )
        .join(dense_cells, cell_key, "left")
        .withColumn("tile_part", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    )
    salt = F.pmod(F.xxhash64(point), n_tiles)
    candidate_tiles = gridded.join(dense_cells, cell_key, "left").withColumn(
        "tile_part", salt
    )
    return query_tiles.select(*queries.columns, tile), candidate_tiles.select(
        *candidates.columns, tile
    )


def assign_self_join_tiles(
    places: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Return the tiled query and candidate sides of a self-join that carries each place's data.

    Replicating a query copies its data, so tiles are pruned when the bounding box of their
    candidates is outside the radius.
    """
    with_radius = _with_search_radius(places, radius_km)
    query_tiles, candidate_tiles = (
        df.drop("reach_km") for df in assign_tiles(with_radius, with_radius)
    )
    min_distance = sphere.gap_km(sphere.point_box(), sphere.box())
    boxes = candidate_tiles.groupBy("tile").agg(*bounding_box_aggs())
    return (
        query_tiles.join(boxes, "tile")
        .filter(min_distance <= radius_km)
        .select(query_tiles.columns),
        candidate_tiles,
    )


def distance_join(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join queries to candidates in their radius, adding a ``host`` struct and ``distance_km``."""
    query_tiles, candidate_tiles = assign_tiles(queries, candidates)
    return (
        query_tiles.join(
            candidate_tiles.select("tile", F.struct(*candidates.columns).alias("host")),
            "tile",
        )
        .withColumn(
            "distance_km", sphere.distance_km(F.col("point"), F.col("host.point"))
        )
        .filter(F.col("distance_km") <= F.col("reach_km"))
        .drop("tile")
    )


def fixed_radius_join(
    queries: DataFrame, candidates: DataFrame, radius_km: float
) -> DataFrame:
    """Run :func:`distance_join` with the same search radius for every row."""
    return distance_join(
        _with_search_radius(queries, radius_km),
        _with_search_radius(candidates, radius_km),
    )


def find_k_nearest(
    places: DataFrame, candidates: DataFrame, k: int, radius_km: float
) -> DataFrame:
    """Find each located place's ``k`` nearest candidates within the radius, excluding itself.

    Neighbours are ranked by distance in whole metres, then by id. The search radius is adaptive:
    if a place's grid cell holds more than ``k`` candidates, none beyond twice the cell size can
    be among the nearest. Places in a dense cell share a candidate set, which is pruned as the
    cell is subdivided, so they need no more comparisons than places in sparse areas.
    """
    radii = [float(radius_km)]
    while radii[-1] / 4 >= sphere.MIN_CUBE_KM:
        radii.append(radii[-1] / 2)

    def explode_radii(df: DataFrame) -> DataFrame:
        return df.select(
            "station_id", "point", F.explode(F.lit(radii)).alias("reach_km")
        )

    # Among co-located candidates only the lowest ids can qualify. Keep k + 1 for the self-match.
    rank_at_point = F.row_number().over(
        Window.partitionBy("point").orderBy("station_id")
    )
    ranked = candidates.select("station_id", "point", rank_at_point.alias("rank"))
    eligible = explode_radii(materialize(ranked.filter(F.col("rank") <= k + 1)))
    cell_id = sphere.grid_cell_id(F.col("point"), F.col("reach_km") / 2).alias("cube")
    cells_over_k = materialize(
        eligible.groupBy("reach_km", cell_id).count().filter(F.col("count") > k)
    )
    radius_bound = F.when(F.col("count").isNotNull(), F.col("reach_km")).otherwise(
        radii[0]
    )
    queries = (
        explode_radii(places)
        .select("*", cell_id)
        .join(cells_over_k, ["reach_km", "cube"], "left")
        .groupBy("station_id", "point")
        .agg(F.min(radius_bound).alias("reach_km"))
    )
    levels = build_octree_levels(
        queries.withColumn("cell", F.xxhash64("reach_km", cell_id))
    )
    pairs = union_inputs(*_find_knn_candidates(levels, eligible, k + 1))
    outside_radius = F.col("distance_km") > radius_km
    sort_keys = outside_radius, _to_metres(F.col("distance_km")), "neighbour_id"
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy(*sort_keys))
    return (
        pairs.withColumn("neighbour_id", F.col("host.station_id"))
        .filter(F.col("station_id") != F.col("neighbour_id"))
        .select("station_id", rank.alias("place"), "neighbour_id", "distance_km")
        .filter((F.col("place") <= k) & ~outside_radius)
    )


def cluster_by_distance(places: DataFrame, radius_km: float) -> DataFrame:
    """Add a ``group`` id by single-linkage clustering, linking places within the radius.

    All places in a small enough grid cell are connected, so the graph's nodes are cells. A few
    sampled points per cell find nearly all edges. The rest are compared only across cells still
    in different groups, and only if each point is near the other's cell. The result is exact.
    """
    gridded = places.withColumn(
        "node", sphere.fine_grid_cell_id(F.col("point"), radius_km)
    )
    points = gridded.select("node", "point").distinct()
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("point")))
    probes = materialize(
        points.withColumn("rank", rank).filter(F.col("rank") <= PROBES_PER_CUBE)
    )
    components = connected_components(_find_cube_edges(probes, radius_km))
    if not probes.filter(F.col("rank") == PROBES_PER_CUBE).isEmpty():
        missed_edges = _find_cross_group_edges(
            _with_group(points, components), radius_km
        )
        components = connected_components(components.union(missed_edges))
    return _with_group(gridded, components).drop("node")


def _to_metres(distance_km: Column) -> Column:
    return F.round(distance_km * 1000)


def _find_knn_candidates(
    levels: Iterator[OctreeLevel], candidates: DataFrame, n: int
) -> Iterator[DataFrame]:
    """Yield query-candidate pairs that include each query's ``n`` nearest within its radius."""
    queries, cells, has_dense_cells = top_level = next(levels)
    columns = [
        "station_id",
        F.col("host").dropFields("reach_km").alias("host"),
        "distance_km",
    ]
    dense_cells = cells.filter("crowded")
    yield distance_join(
        queries.join(dense_cells, "cell", "left_anti"), candidates
    ).select(columns)
    if not has_dense_cells:
        return
    # A dense cell is smaller than its radius, so twice the radius from any member covers them all.
    member = F.min(F.struct("point", "reach_km")).alias("member")
    representatives = (
        queries.join(dense_cells, "cell", "left_semi").groupBy("cell").agg(member)
    )
    widened_inputs = (
        df.withColumn("reach_km", F.col("reach_km") * 2)
        for df in (representatives.select("cell", "member.*"), candidates)
    )
    cell_candidates = distance_join(*widened_inputs).withColumn(
        "reach_km", F.col("reach_km") / 2
    )
    distance = sphere.distance_km(F.col("point"), F.col("host.point"))
    for queries, cells, _ in (top_level, *levels):
        parent_candidates = cell_candidates.select(
            F.col("cell").alias("parent"), "reach_km", "host"
        )
        cell_candidates = materialize(
            _prune_candidates(parent_candidates.join(cells, "parent"), n)
        )
        pairs = queries.join(cell_candidates.filter(~F.col("split")), "cell")
        yield pairs.withColumn("distance_km", distance).select(columns)


def _prune_candidates(candidates: DataFrame, n: int) -> DataFrame:
    """Drop candidates outranked on (metres, id) by ``n`` others in range throughout the cell."""
    boxes = (sphere.box(), sphere.point_box("host.point"))
    radius_m = _to_metres(F.col("reach_km"))
    lower_bound, upper_bound = (
        F.struct(
            _to_metres(sphere.arc_km(bound(*boxes))).alias("metres"), "host.station_id"
        )
        for bound in (sphere.gap_km, sphere.span_km)
    )
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("bar"))
    thresholds = (
        candidates.select("cell", "reach_km", upper_bound.alias("bar"))
        .withColumn("rank", rank)
        .filter((F.col("rank") == n) & (F.col("bar.metres") < radius_m))
        .select("cell", "bar")
    )
    default_threshold = F.struct(
        (radius_m + 1).alias("metres"), F.lit("").alias("station_id")
    )
    return (
        candidates.join(thresholds, "cell", "left")
        .filter(lower_bound <= F.coalesce("bar", default_threshold))
        .select("cell", "split", "reach_km", "host")
    )


def _with_search_radius(places: DataFrame, radius_km: float) -> DataFrame:
    return places.withColumn("reach_km", F.lit(float(radius_km)))


def _find_cube_edges(points: DataFrame, radius_km: float) -> DataFrame:
    return fixed_radius_join(points, points, radius_km).select(
        "node", F.col("host.node").alias("other")
    )


def _with_group(gridded: DataFrame, components: DataFrame) -> DataFrame:
    joined = gridded.join(components, "node", "left")
    return joined.withColumn("group", F.coalesce("root", "node")).drop("root")


def _find_cross_group_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Find pairs of cells in different groups that have points within the radius of each other."""
    cells = points.groupBy("node", "group").agg(
        F.min("point").alias("point"), *bounding_box_aggs()
    )
    adjacent_cells = (
        fixed_radius_join(cells, cells, 3 * radius_km)
        .filter(F.col("group") != F.col("host.group"))
        .filter(sphere.gap_km(sphere.box(), sphere.box("host")) <= radius_km)
    )
    boundary_points = materialize(
        points.join(adjacent_cells.select("node", "host"), "node")
        .filter(sphere.gap_km(sphere.point_box(), sphere.box("host")) <= radius_km)
        .select("node", F.col("host.node").alias("other"), "point")
    )
    return (
        boundary_points.filter(F.col("node") < F.col("other"))
        .join(boundary_points.toDF("other", "node", "there"), ["node", "other"])
        .filter(sphere.distance_km(F.col("point"), F.col("there")) <= radius_km)
        .select("node", "other")
    )
