"""Remove step changes caused by station relocations and instrument changes from annual series.

Inspired by Menne and Williams, "Homogenization of Temperature Series via Pairwise Comparisons"
(2009). Neighbouring stations share the same weather, so it cancels in their same-day differences,
while a site change does not. Each series is compressed into one row and replicated to every spatial
tile with stations within the search radius. Its pairwise differences are computed only inside the
task for its home tile, which detects all its steps and estimates their sizes jointly.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import sphere
from isotherm.models.steps import detect_station_steps, aggregate_pair_years
from isotherm.operators.daily import (
    SERIES_KEY,
    build_monthly_arrays,
    with_monthly_totals,
)
from isotherm.operators.proximity import located, assign_self_join_tiles
from isotherm.sources.scratch import broadcast_if_small, materialize
from isotherm.sources.shipping import ship_package

_KEY = list(SERIES_KEY)
_STEPS_SCHEMA = pa.schema(
    {
        "station_id": pa.string(),
        "element": pa.string(),
        "year": pa.int32(),
        "shift": pa.float64(),
    }
)


def homogenize(
    observations: DataFrame,
    stations: DataFrame,
    *,
    radius_km: float = 150.0,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Return annual means of daily values, adjusted to the level of each station's latest site.

    ``shift`` is the size of the step detected at the start of that year, or null if there is none.
    ``adjustment`` is the sum of all later steps; a series may have any number of them. A series'
    neighbours are all stations within the radius that report the element on overlapping days.
    Stations without coordinates or with fewer than two neighbours are returned unadjusted.
    """

    def detect_tile_steps(tile: pa.Table) -> pa.Table:
        step_rows = [
            {**key, "year": year, "shift": shift}
            for key, diffs in _daily_differences(tile, radius_km)
            for year, shift in detect_station_steps(
                aggregate_pair_years(*diffs), min_z_score
            ).items()
        ]
        return pa.Table.from_pylist(step_rows, _STEPS_SCHEMA)

    ship_package(observations.sparkSession)
    series = materialize(_packed_series(observations))
    # A single-year series can neither contain a step nor help detect one in a neighbour.
    records = series.filter(
        F.array_min("months.year") < F.array_max("months.year")
    ).drop("months")
    tiled_records = records.join(
        broadcast_if_small(_assign_tiles(stations, radius_km)), "station_id"
    )
    schema = "station_id string, element string, year int, shift double"
    steps = tiled_records.groupBy("tile", "element").applyInArrow(
        detect_tile_steps, schema
    )
    return _adjust_annual_means(series.select(*_KEY, F.inline("months")), steps)


def _assign_tiles(stations: DataFrame, radius_km: float) -> DataFrame:
    """Return coordinates per station and assigned ``tile``; ``at_home`` marks the home tile."""
    replicas, home_tiles = assign_self_join_tiles(
        located(stations).select("station_id", "point"), radius_km
    )
    home_tiles = home_tiles.select("station_id", F.col("tile").alias("home"))
    is_home_tile = (F.col("tile") == F.col("home")).alias("at_home")
    return replicas.join(home_tiles, "station_id").select(
        "station_id", "point.*", "tile", is_home_tile
    )


def _packed_series(observations: DataFrame) -> DataFrame:
    """Return one row per series: compressed daily values in ``record``, totals in ``months``."""
    monthly_array = F.struct(F.unix_date("month_start").alias("start"), "days")
    totals = F.struct(F.year("month_start").alias("year"), "n_days", "total")
    record = F.arrow_udf(_pack, "binary")(F.sort_array("sheets"))
    return (
        with_monthly_totals(build_monthly_arrays(observations).repartition(*_KEY))
        .groupBy(_KEY)
        .agg(
            F.collect_list(monthly_array).alias("sheets"),
            F.collect_list(totals).alias("months"),
        )
        .select(*_KEY, "months", record.alias("record"))
    )


def _pack(series: pa.Array) -> pa.Array:
    """Losslessly compress each series' monthly arrays, byte-shuffling to group similar bytes."""
    monthly_arrays = pc.list_flatten(series)
    days = pc.list_flatten(monthly_arrays.field("days"))
    month_idx, offset = np.divmod(np.flatnonzero(days.is_valid()), 31)
    rows = np.stack(
        [
            np.asarray(monthly_arrays.field("start"))[month_idx] + offset,
            days.drop_null(),
        ]
    )
    ends = np.searchsorted(month_idx, np.cumsum(pc.list_value_length(series)))
    records = []
    for dates, values in np.split(rows, ends, axis=1)[:-1]:
        encoded = np.concatenate([dates[:1], np.diff(dates), values]).astype("<i8")
        records.append(
            zlib.compress(encoded.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)
        )
    return pa.array(records, pa.binary())


def _unpack(record: bytes) -> np.ndarray:
    """Decompress a record into a two-row array of dates (days since the epoch) and values."""
    byte_planes = np.frombuffer(zlib.decompress(record), np.uint8).reshape(8, -1)
    rows = byte_planes.T.copy().view("<i8").reshape(2, -1)
    rows[0] = np.cumsum(rows[0])
    return rows


def _daily_differences(
    tile: pa.Table, radius_km: float
) -> Iterator[tuple[dict, tuple]]:
    """Yield same-day differences from neighbours for each series whose home tile is ``tile``.

    Each item is the series key and a tuple of (pair index, year, difference) arrays.
    """
    tile = tile.sort_by("station_id")
    keys = tile.select(_KEY).to_pylist()
    points = np.column_stack([tile[axis] for axis in sphere.AXES])
    records = [_unpack(record) for record in tile["record"].to_pylist()]
    series_ids = np.repeat(
        np.arange(len(records)), [record.shape[1] for record in records]
    )
    dates, values = np.hstack(records)
    date_order = np.argsort(dates, kind="stable")
    series_ids, dates, values = (
        series_ids[date_order],
        dates[date_order],
        values[date_order],
    )
    for target in np.flatnonzero(tile["at_home"]):
        is_neighbour = np.linalg.norm(
            points - points[target], axis=1
        ) <= sphere.arc_to_chord_km(radius_km)
        is_neighbour[target] = False
        target_dates, target_values = records[target]
        starts, ends = (
            np.searchsorted(dates, target_dates, side) for side in ("left", "right")
        )
        left_idx = np.repeat(np.arange(len(target_dates)), ends - starts)
        right_idx = (
            np.arange(len(left_idx)) + (ends - np.cumsum(ends - starts))[left_idx]
        )
        is_match = is_neighbour[series_ids[right_idx]]
        if is_match.any():
            left_idx = left_idx[is_match]
            right_idx = right_idx[is_match]
            neighbour_ids = series_ids[right_idx]
            pair = (np.cumsum(np.bincount(neighbour_ids) > 0) - 1)[neighbour_ids]
            years = (
                target_dates.astype("datetime64[D]").astype("datetime64[Y]").astype(int)
                + 1970
            )
            yield keys[target], (
                pair,
                years[left_idx],
                target_values[left_idx].astype(float) - values[right_idx],
            )


def _adjust_annual_means(monthly_totals: DataFrame, steps: DataFrame) -> DataFrame:
    year_desc_window = Window.partitionBy(_KEY).orderBy(F.desc("year"))
    later_years_window = year_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        monthly_totals.unionByName(steps, allowMissingColumns=True)
        .groupBy(*_KEY, "year")
        .agg(
            F.sum("n_days").alias("n_days"),
            (F.sum("total") / F.sum("n_days")).alias("raw_mean"),
            F.sum("shift").alias("shift"),
        )
        .withColumn(
            "adjustment",
            F.coalesce(F.sum("shift").over(later_years_window), F.lit(0.0)),
        )
        .withColumn("adjusted_mean", F.col("raw_mean") + F.col("adjustment"))
    )
