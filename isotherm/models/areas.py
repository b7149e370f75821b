"""A hierarchical spatial model that estimates each station's value from the surrounding stations.

The value is a sum of effects at decreasing scales: a network-wide effect, then those of the
station's zone, region and district. Each is estimated from the stations in its area and shrunk
toward the parent estimate when these are few or noisy. Areas are cubic cells in several mutually
offset grids. A station contributes to every grid but takes its estimate from the one where it is
most central in its district, so no cell boundary separates it from close neighbours.

All work is aggregations and joins on cells, so cost is linear in the station count at any density.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.sphere import AXES, grid_cell_id
from isotherm.operators.layout import deterministic_salt, hint_shuffle_join
from isotherm.sources.shipping import ship_package

AREA_SIDES_KM = (3200.0, 800.0, 200.0)

# A fifth of the largest side is also a multiple of a fifth of the others. On each axis, a station
# is then within a tenth of a side of a boundary in at most one grid, so one of four grids is clear.
_SHIFTS_KM = tuple(AREA_SIDES_KM[0] * fifths / 5 for fifths in range(4))
_PRIOR_STATIONS = 20
_MIN_SHARE = 0.02
_AREA_LEVELS = ("zone", "region", "district")

Numbers = TypeVar("Numbers", Column, np.ndarray)


class Variances(NamedTuple):
    """Variance components: ``shared`` (network, zone, region, district) and ``own`` (station)."""

    shared: Sequence[float]
    own: float


def grid_columns() -> dict[str, Column]:
    """Build the ``grids`` (area ids) and ``own_grid`` (index) columns from a nullable ``point``."""
    grids = []
    candidates = []
    side = AREA_SIDES_KM[-1]
    for grid_idx, shift in enumerate(_SHIFTS_KM):
        point = {axis: F.col("point")[axis] + shift for axis in AXES}
        grids.append(
            F.array(*(grid_cell_id(point, side_km) for side_km in AREA_SIDES_KM))
        )
        cell_coords = (F.pmod(coord, F.lit(side)) for coord in point.values())
        off_centre = F.greatest(*(F.abs(coord - side / 2) for coord in cell_coords))
        candidates.append(
            F.struct(off_centre.alias("off_centre"), F.lit(grid_idx).alias("number"))
        )
    return {"grids": F.array(*grids), "own_grid": F.least(*candidates)["number"]}


def fit_variances(df: DataFrame, period_cols: list[str], prior: Variances) -> Variances:
    """Estimate variance components from materialized rows with a ``value`` and ``noise`` variance.

    Two stations differ only by the effects they do not share, so pairs in the same region but
    different districts give the district variance, and so on. The prior has the weight of a few
    stations, so it dominates only when data is sparse.
    """
    value, noise = F.col("value"), F.col("noise")
    weight = 1 / (noise + prior.own) ** 2
    areas = [f"area{scale}" for scale in range(len(AREA_SIDES_KM))]
    total = F.sum(weight)
    sum_squares = F.sum(weight * (value**2 - noise))
    spread = total * sum_squares - F.sum(weight * value) ** 2 + F.sum(weight**2 * noise)
    aggs = {
        "spread": spread,
        "pairs": total**2 - F.sum(weight**2),
        "freedom": F.count("*") - 1,
    }
    grouping_sets = [[*period_cols, *areas[:depth]] for depth in range(len(areas) + 1)]
    level_stats = (
        df.withColumns(
            {name: F.col("grids")[0][scale] for scale, name in enumerate(areas)}
        )
        .dropna(subset=["value", *areas])
        .groupingSets(grouping_sets, *period_cols, *areas)
        .agg(
            F.grouping_id().alias("level"),
            *(column.alias(name) for name, column in aggs.items()),
        )
        .groupBy("level")
        .agg(*map(F.sum, aggs))
    )
    level_totals = [(0, 0, 0), *(row[1:] for row in sorted(level_stats.collect()))]
    prior_vars = [prior.own, *reversed(prior.shared[1:])]
    fitted = []
    for (inner, outer), prior_var in zip(pairwise(level_totals), prior_vars):
        spread, pairs, dof = (
            outer_sum - inner_sum for inner_sum, outer_sum in zip(inner, outer)
        )
        estimate = spread / pairs - sum(fitted) if dof and pairs > 0 else prior_var
        shrunk_estimate = (estimate * dof + prior_var * _PRIOR_STATIONS) / (
            dof + _PRIOR_STATIONS
        )
        fitted.append(max(shrunk_estimate, _MIN_SHARE * prior_var))
    station_var, *shared_vars = fitted or prior_vars
    return Variances((prior.shared[0], *reversed(shared_vars)), station_var)


def with_expectation(
    df: DataFrame, period_cols: list[str], variances: Sequence[float]
) -> DataFrame:
    """Add ``expected``, the leave-one-out estimate of ``value``, and its variance, ``doubt``.

    The input must be materialized, with a null ``weight`` wherever the value is null. Larger areas
    are rolled up from districts (about 20,000 worldwide), so the input is joined only once.
    """
    terms = {"weights": F.col("weight"), "totals": F.col("weight") * F.col("value")}
    areas = [F.lit(0), *(F.get("areas", scale) for scale in range(len(AREA_SIDES_KM)))]
    keys = [*period_cols, "grid"]

    def sum_by_scale(name: str) -> Column:
        sums = (
            (area, F.sum(name).over(Window.partitionBy(*keys, area))) for area in areas
        )
        return F.array(
            *(F.when(area.isNotNull(), total) for area, total in sums)
        ).alias(name)

    is_own_grid = F.col("grid") == F.col("own_grid")
    exploded = df.select("*", F.posexplode("grids").alias("grid", "areas"))
    districts = (
        exploded.filter(is_own_grid | F.isnotnull("weight"))
        .groupBy(*keys, "areas")
        .agg(
            F.bool_or(is_own_grid).alias("asked"),
            *(F.sum(terms[name]).alias(name) for name in terms),
        )
        .repartition(*keys)
        .select(*keys, "areas", "asked", *map(sum_by_scale, terms))
        .filter("asked")
    )
    df = df.withColumns(
        {"grid": F.col("own_grid"), "areas": F.get("grids", F.col("own_grid"))}
    )
    df = df.join(hint_shuffle_join(districts), [*keys, "areas"])
    df = df.withColumns({"expected": F.lit(0.0), "doubt": F.lit(0.0)})
    for scale, variance in enumerate(variances):
        weight, total = (
            F.zeroifnull(F.col(name)[scale] - F.zeroifnull(terms[name]))
            for name in terms
        )
        mean, posterior_var = _update_posterior(
            F.col("expected"), F.col("doubt") + variance, weight, total
        )
        df = df.withColumns({"expected": mean, "doubt": posterior_var})
    return df.drop("grid", "areas", "asked", *terms)


def map_zones(
    df: DataFrame, keys: list[str], contributes: Column, func: Callable, schema: str
) -> DataFrame:
    """Group rows by ``keys``, grid and zone, and apply ``func`` to each group as an Arrow table.

    A row is marked ``asked`` in its own grid and is replicated to the others only if it
    ``contributes`` to its neighbours. Rows without a position have no areas; salting avoids skew.
    """
    areas = {name: F.get("areas", scale) for scale, name in enumerate(_AREA_LEVELS)}
    ship_package(df.sparkSession)
    return (
        df.select("*", F.posexplode("grids").alias("grid", "areas"))
        .withColumns({**areas, "asked": F.col("grid") == F.col("own_grid")})
        .filter(F.col("asked") | (contributes & F.isnotnull("zone")))
        .withColumn(
            "share", F.when(F.isnull("zone"), deterministic_salt(df, "station_id"))
        )
        .drop("grids", "own_grid", "areas")
        .groupBy(*keys, "grid", "zone", "share")
        .applyInArrow(func, schema)
    )


def expectation_in_zone(
    zone: pa.Table,
    row_idx: np.ndarray,
    period_idx: np.ndarray,
    terms: np.ndarray,
    network_sums: np.ndarray,
    variances: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :func:`with_expectation` in NumPy for a zone's ``(row_idx, period_idx)`` entries.

    ``terms`` has two rows: the entries' weights and their weighted values. ``network_sums`` has
    the sums of both over all stations, for each period.
    """
    n_periods = network_sums.shape[1]
    mean, posterior_var = _update_posterior(
        0.0, variances[0], *(network_sums[:, period_idx] - terms)
    )
    for name, variance in zip(_AREA_LEVELS, variances[1:]):
        neighbour_sums = (0.0, 0.0)
        if not zone[name].null_count:
            group = (
                np.unique(zone[name], return_inverse=True)[1][row_idx] * n_periods
                + period_idx
            )
            neighbour_sums = (np.bincount(group, term)[group] - term for term in terms)
        mean, posterior_var = _update_posterior(
            mean, posterior_var + variance, *neighbour_sums
        )
    return mean, posterior_var


def _update_posterior(
    mean: Numbers, variance: Numbers, weight: Numbers, weighted_sum: Numbers
) -> tuple[Numbers, Numbers]:
    """Return the posterior mean and variance after observing the values in a smaller area."""
    prior_precision = 1 / variance
    variance = 1 / (weight + prior_precision)
    return (weighted_sum + mean * prior_precision) * variance, variance
