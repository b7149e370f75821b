"""Check each daily maximum against neighbouring stations on the same day.

Stations are joined by grid cell and month. A dense cell entirely within a station's radius is
joined as a single histogram of its values, and one that crosses the boundary is subdivided, so
only stations in sparse cells or near the boundary are joined individually.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import sphere
from isotherm.operators.cells import OctreeLevel, build_octree_levels
from isotherm.operators.crowds import prefilter_spatial_inliers
from isotherm.operators.daily import (
    build_monthly_arrays,
    filter_tmax,
    explode_monthly_arrays,
)
from isotherm.operators.layout import hint_shuffle_join
from isotherm.operators.proximity import located
from isotherm.operators.records import union_inputs
from isotherm.sources.scratch import broadcast_if_small, materialize

_DAILY_TMAX_KEY = ["station_id", "month_start", "offset", "tmax"]


def find_spatial_outliers(
    observations: DataFrame,
    stations: DataFrame,
    radius_km: float = 50.0,
    tolerance: int = 100,
    min_neighbours: int = 2,
) -> DataFrame:
    """Return daily maxima more than ``tolerance`` from their neighbours' median for that day.

    A maximum can be that far from the median only if it is that far from at least half of its
    neighbours. Neighbours are therefore counted first, within the join task, and the median is
    computed only for the few remaining candidates. Self-matches are subtracted from the counts.
    """
    locations = located(stations).select("station_id", "point")
    side_km = 2.001 * radius_km
    levels = list(
        build_octree_levels(
            locations.withColumn("cell", sphere.grid_cell_id(F.col("point"), side_km))
        )
    )
    monthly_tmax = materialize(
        build_monthly_arrays(filter_tmax(observations)).drop("element")
    )
    probe_tiles = broadcast_if_small(
        _assign_probe_tiles(locations, levels, side_km, radius_km)
    )
    tile_counts = _build_tile_value_counts(monthly_tmax, levels)

    def join_neighbour_values(probes: DataFrame) -> DataFrame:
        is_near = sphere.within_km(F.col("point"), F.col("there"), radius_km)
        joined = probes.join(probe_tiles, "station_id").join(
            hint_shuffle_join(tile_counts), ["tile", "month_start"]
        )
        return joined.filter(F.isnull("there") | is_near).select("*", F.inline("tally"))

    probes = monthly_tmax
    if levels[0].has_crowds:
        located_tmax = monthly_tmax.join(broadcast_if_small(locations), "station_id")
        probes = prefilter_spatial_inliers(
            located_tmax, locations, radius_km, tolerance
        ).drop("point")
    tmax = F.col("tmax").cast("double")
    n_far = F.sum(F.when(F.abs(F.col("value") - tmax) > tolerance, F.col("count")))
    candidates = (
        join_neighbour_values(probes)
        .withColumns({"offset": F.col("at"), "tmax": F.get("days", "at")})
        .filter(F.isnotnull("tmax"))
        .groupBy(_DAILY_TMAX_KEY)
        .agg(
            (F.sum("count") - 1).cast("int").alias("n_neighbours"), n_far.alias("n_far")
        )
        .filter(F.col("n_neighbours").between(min_neighbours, F.col("n_far") * 2))
    )
    obs_date = F.date_add("month_start", "offset").alias("obs_date")
    return (
        _leave_one_out_medians(
            join_neighbour_values(candidates).filter(F.col("at") == F.col("offset"))
        )
        .filter(F.abs(tmax - F.col("neighbour_median")) > tolerance)
        .select("station_id", obs_date, "tmax", "n_neighbours", "neighbour_median")
    )


def _tile_id(as_whole: Column) -> Column:
    return F.xxhash64("cell", as_whole).alias("tile")


def _assign_probe_tiles(
    locations: DataFrame, levels: list[OctreeLevel], side_km: float, radius_km: float
) -> DataFrame:
    """Assign each station the tiles that cover every station within its radius exactly once."""
    nearby_cell_ids = sphere.nearby_grid_cell_ids(F.col("point"), side_km, radius_km)
    boxes = (sphere.point_box(), sphere.box())
    chord_km = sphere.arc_to_chord_km(radius_km)
    as_whole = F.col("crowded") & (sphere.span_km(*boxes) <= chord_km)
    should_descend = F.col("split") & ~as_whole
    frontier = locations.withColumn("parent", F.explode(nearby_cell_ids))
    tiles_by_level = []
    for level in levels:
        in_range = frontier.join(level.cells, "parent").filter(
            sphere.gap_km(*boxes) <= chord_km
        )
        in_range = materialize(in_range) if level.has_crowds else in_range
        tiles_by_level.append(
            in_range.filter(~should_descend).select(
                *locations.columns, _tile_id(as_whole)
            )
        )
        frontier = in_range.filter(should_descend).select(
            *locations.columns, F.col("cell").alias("parent")
        )
    return union_inputs(*tiles_by_level)


def _build_tile_value_counts(
    monthly_tmax: DataFrame, levels: list[OctreeLevel]
) -> DataFrame:
    """Build monthly value counts (``tally``) per tile, for a station at ``there`` or a whole cell."""

    def get_tmax_in_cells(cell_filter: Column, as_whole: bool) -> DataFrame:
        members = (
            level.members.join(level.cells.filter(cell_filter), "cell", "left_semi")
            for level in levels
        )
        station_tiles = union_inputs(*members).select(
            "station_id", "point", _tile_id(F.lit(as_whole))
        )
        return monthly_tmax.join(broadcast_if_small(station_tiles), "station_id")

    def build_count_entry(offset: Column, value: Column, count: Column) -> Column:
        return F.struct(
            offset.alias("at"),
            value.alias("value"),
            count.cast("bigint").alias("count"),
        )

    daily_entries = F.transform(
        "days",
        lambda x, offset: F.when(
            F.isnotnull(x), build_count_entry(offset, x, F.lit(1))
        ),
    )
    station_counts = get_tmax_in_cells(~F.col("split"), as_whole=False).select(
        "tile",
        "month_start",
        F.col("point").alias("there"),
        F.array_compact(daily_entries).alias("tally"),
    )
    if not levels[0].has_crowds:
        return station_counts
    dense_cell_counts = (
        explode_monthly_arrays(get_tmax_in_cells(F.col("crowded"), as_whole=True))
        .groupBy("tile", "month_start", "offset", "value")
        .count()
        .groupBy("tile", "month_start")
        .agg(
            F.collect_list(
                build_count_entry(*map(F.col, ("offset", "value", "count")))
            ).alias("tally")
        )
    )
    return station_counts.unionByName(dense_cell_counts, allowMissingColumns=True)


def _leave_one_out_medians(value_counts: DataFrame) -> DataFrame:
    """Compute each maximum's neighbour median from value counts, excluding the maximum itself."""
    n, value = F.col("n_neighbours"), F.col("value")
    count_excluding_self = F.sum("count") - (value == F.col("tmax")).cast("int")
    median_ranks = (F.shiftright(n + 1, 1), F.shiftright(n, 1) + 1)
    low, high = (F.min(F.when(F.col("rank") >= rank, value)) for rank in median_ranks)
    return (
        value_counts.groupBy(*_DAILY_TMAX_KEY, n, value)
        .agg(count_excluding_self.alias("count"))
        .withColumn(
            "rank",
            F.sum("count").over(Window.partitionBy(_DAILY_TMAX_KEY).orderBy(value)),
        )
        .groupBy(*_DAILY_TMAX_KEY, n)
        .agg((low / 2 + high / 2).alias("neighbour_median"))
    )
