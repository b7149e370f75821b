"""Estimate a network-wide annual series, corrected for changes in station coverage.

Each annual mean is modelled as a year effect plus a station offset. The optimal offsets follow from
the year effects, which leaves one linear equation per year. Spark aggregates these equations over
all stations, so the system to solve is n_years by n_years regardless of the input size.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from isotherm.models.linear import nested_literal
from isotherm.operators.daily import SERIES_KEY
from isotherm.operators.trends import compute_annual_series
from isotherm.sources.scratch import materialize


def network_series(observations: DataFrame) -> DataFrame:
    """Return the mean of station means and the least-squares year effect per element and year.

    Station offsets average zero within each group of stations connected by overlapping years.
    """
    annual_means = materialize(compute_annual_series(observations))
    years = sorted(row.year for row in annual_means.select("year").distinct().collect())
    equations = _build_normal_equations(annual_means, years).collect() if years else []
    year_effects = {
        element: _solve_year_effects(
            [row for row in equations if row.element == element], years
        )
        for element in {row.element for row in equations}
    }
    effect_lookup = nested_literal(year_effects, "map<string, map<string, double>>")
    return (
        annual_means.groupBy("element", "year")
        .agg(F.count("*").alias("n_stations"), F.avg("mean").alias("plain_mean"))
        .withColumn(
            "adjusted_mean",
            effect_lookup[F.col("element")][F.col("year").cast("string")],
        )
    )


def _build_normal_equations(annual_means: DataFrame, years: list[int]) -> DataFrame:
    """Aggregate station contributions into one normal equation per element and year."""
    weight = 1 / F.size("means")
    station_years = F.col("means.year")
    year_weights = F.transform(
        F.lit(years), lambda y: F.array_contains(station_years, y).cast("int") * weight
    )
    return (
        annual_means.groupBy(*SERIES_KEY)
        .agg(
            F.collect_list(F.struct("year", "mean")).alias("means"),
            F.avg("mean").alias("usual"),
        )
        .withColumns({"share": weight, "shares": array_to_vector(year_weights)})
        .select("element", "usual", "share", "shares", F.inline("means"))
        .groupBy("element", "year")
        .agg(
            F.count("*").alias("n_stations"),
            Summarizer.sum(F.col("shares")).alias("overlap"),
            F.sum(F.col("mean") - F.col("usual")).alias("departure"),
            F.sum("share").alias("weight"),
            F.sum(F.col("mean") * F.col("share")).alias("weighted_mean"),
        )
    )


def _solve_year_effects(equations: list[Row], years: list[int]) -> dict[int, float]:
    year_idx = np.searchsorted(years, [row.year for row in equations])
    overlap = np.array([row.overlap.toArray()[year_idx] for row in equations])
    n_stations, departure, weight, weighted_mean = np.array(
        [
            (row.n_stations, row.departure, row.weight, row.weighted_mean)
            for row in equations
        ]
    ).T
    # The equations only identify differences within each connected component of years. Adding the
    # constraint that each component's station offsets sum to zero makes the system nonsingular.
    connected = _transitive_closure(overlap > 0)
    matrix = np.diag(n_stations) - overlap + connected * weight
    year_effects = np.linalg.solve(matrix, departure + connected @ weighted_mean)
    return {row.year: float(effect) for row, effect in zip(equations, year_effects)}


def _transitive_closure(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency @ adjacency
    return (
        adjacency
        if np.array_equal(reachable, adjacency)
        else _transitive_closure(reachable)
    )
