"""Exact outlier prefilter for dense regions where pairwise station joins are too expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import sphere
from isotherm.operators.cells import bounding_box_aggs
from isotherm.operators.daily import explode_monthly_arrays
from isotherm.operators.layout import hint_shuffle_join
from isotherm.operators.proximity import fixed_radius_join
from isotherm.sources.scratch import broadcast_if_small, materialize

MIN_STATIONS_TO_SCREEN = 16


def prefilter_spatial_inliers(
    monthly_arrays: DataFrame, places: DataFrame, radius_km: float, tolerance: int
) -> DataFrame:
    """Null out daily values that histograms prove are within ``tolerance`` of the neighbour median.

    ``monthly_arrays`` must have a ``point`` column.

    Stations are bucketed into small grid cells. For a given cell, cells fully within the radius of
    its entire bounding box hold definite neighbours, and cells partly within it hold possible
    neighbours. If definite neighbours within tolerance of a value outnumber possible neighbours
    outside it, fewer than half of the actual neighbours are outside tolerance. The check is only
    worth its cost for dense cells.
    """
    cell_id = sphere.grid_cell_id(F.col("point"), radius_km / 4)
    cells = places.groupBy(cell_id.alias("cube")).agg(
        F.min("point").alias("point"),
        F.count("*").alias("n_stations"),
        *bounding_box_aggs()
    )
    dense_cells = materialize(
        cells.filter(F.col("n_stations") >= MIN_STATIONS_TO_SCREEN)
    )
    if dense_cells.isEmpty():
        return monthly_arrays
    boxes = (sphere.box(), sphere.box("host"))
    chord_km = sphere.arc_to_chord_km(radius_km)
    neighbour_cells = (
        fixed_radius_join(cells, dense_cells, 2 * radius_km)
        .filter(sphere.gap_km(*boxes) <= chord_km)
        .withColumns(
            {"crowd": F.col("host.cube"), "sure": sphere.span_km(*boxes) <= chord_km}
        )
        .select("cube", "crowd", "sure")
    )
    with_cells = monthly_arrays.withColumn("cube", cell_id)
    key = ["cube", "obs_date", "value"]
    day_window = Window.partitionBy("cube", "obs_date")
    tolerance_window = day_window.orderBy(F.col("value").cast("double")).rangeBetween(
        -tolerance, tolerance
    )
    n_outside_tolerance = F.sum("possible").over(day_window) - F.sum("possible").over(
        tolerance_window
    )
    n_definite = F.sum(F.when(F.col("sure"), F.col("count")))
    inliers = (
        explode_monthly_arrays(with_cells)
        .groupBy(key)
        .count()
        .join(broadcast_if_small(neighbour_cells), "cube")
        .groupBy(F.col("crowd").alias("cube"), "obs_date", "value")
        .agg(F.sum("count").alias("possible"), n_definite.alias("sure"))
        .withColumn(
            "is_usual", F.sum("sure").over(tolerance_window) - 1 > n_outside_tolerance
        )
        .filter("is_usual")
    )
    candidates_by_offset = F.map_from_entries(
        F.collect_list(F.struct("offset", "value"))
    ).alias("doubtful")
    days = F.transform(
        F.lit(list(range(31))), lambda offset: F.try_element_at("doubtful", offset)
    )
    dense_candidates = (
        explode_monthly_arrays(with_cells.join(dense_cells, "cube", "left_semi"))
        .drop("days")
        .join(hint_shuffle_join(inliers), key, "left_anti")
        .groupBy(monthly_arrays.drop("days").columns)
        .agg(candidates_by_offset)
        .withColumn("days", days)
    )
    sparse_rows = with_cells.join(dense_cells, "cube", "left_anti")
    return sparse_rows.select(monthly_arrays.columns).union(
        dense_candidates.select(monthly_arrays.columns)
    )
