"""Subdivide dense cells into an octree, so point clusters can be compared by bounding box."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import sphere
from isotherm.sources.scratch import materialize

POINTS_PER_CELL = 64

# Points less than a micrometre apart cannot be distinguished reliably.
_ONE_SPOT_KM = 1e-9


class OctreeLevel(NamedTuple):
    """One level of an octree.

    ``members`` holds the points with their assigned ``cell``. ``cells`` has the columns
    ``parent, cell, low, high, crowded, split``.
    """

    members: DataFrame
    cells: DataFrame
    has_crowds: bool


def bounding_box_aggs() -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corners of a group's bounding box."""
    return [
        F.struct(*(agg_fn(f"point.{axis}").alias(axis) for axis in sphere.AXES)).alias(
            name
        )
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]


def build_octree_levels(members: DataFrame) -> Iterator[OctreeLevel]:
    """Yield octree levels top-down for rows with a ``point`` and an initial ``cell``.

    A cell with more than ``POINTS_PER_CELL`` points is split at the centre of its bounding box
    unless its points coincide. Boxes halve at every level, which guarantees termination. If no cell
    exceeds the limit, only the first level is yielded.
    """
    low = F.col("low")
    high = F.col("high")
    point = F.col("point")
    octant = (point[axis] > (low[axis] + high[axis]) / 2 for axis in sphere.AXES)
    child_columns = {"parent": F.col("cell"), "cell": F.xxhash64("cell", *octant)}
    members = members.withColumn("parent", F.col("cell"))
    while True:
        members = materialize(members)
        cells = materialize(
            members.groupBy("parent", "cell")
            .agg(
                *bounding_box_aggs(), (F.count("*") > POINTS_PER_CELL).alias("crowded")
            )
            .withColumn(
                "split", F.col("crowded") & (sphere.chord_km(low, high) > _ONE_SPOT_KM)
            )
        )
        has_dense_cells, needs_split = cells.agg(
            F.bool_or("crowded"), F.bool_or("split")
        ).first()
        yield OctreeLevel(members, cells, bool(has_dense_cells))
        if not needs_split:
            return
        boxes = cells.filter("split").select("cell", "low", "high")
        members = (
            members.join(boxes, "cell").withColumns(child_columns).drop("low", "high")
        )
