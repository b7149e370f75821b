"""Neighbour analysis: nearest reporting stations, correlations and co-located sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import sphere
from isotherm.operators.daily import (
    build_monthly_arrays,
    filter_tmax,
    with_monthly_totals,
)
from isotherm.operators.layout import hint_shuffle_join, with_group_totals
from isotherm.operators.proximity import (
    cluster_by_distance,
    located,
    assign_self_join_tiles,
    find_k_nearest,
)
from isotherm.operators.records import screen_readings
from isotherm.operators.summaries import SUMMARY_COLUMNS, summarize, with_means
from isotherm.sources.scratch import broadcast_if_small, materialize

_CONSTANT_TOLERANCE = 1e-9


def find_nearest_reporting_stations(
    observations: DataFrame, stations: DataFrame, k: int = 5, radius_km: float = 100.0
) -> DataFrame:
    """Find each located station's ``k`` nearest neighbours that have a screened temperature."""
    locations = located(stations)
    reporting_ids = screen_readings(observations).select("station_id").distinct()
    return find_k_nearest(
        locations,
        locations.join(reporting_ids, "station_id", "left_semi"),
        k,
        radius_km,
    )


def compute_site_means(
    observations: DataFrame, stations: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Return each located station with its site and the site's pooled means.

    A site is a connected component of stations, linked when within ``radius_km`` of each other.
    """
    site_members = cluster_by_distance(
        located(stations).select("station_id", "point"), radius_km
    )
    summaries = materialize(
        site_members.join(summarize(observations), "station_id", "left")
    )
    sites = with_group_totals(
        summaries.withColumnsRenamed({name: f"own_{name}" for name in SUMMARY_COLUMNS}),
        ["group"],
        "station_id",
        site_id=(F.min, F.col("station_id")),
        n_stations=(F.sum, F.lit(1)),
        **{name: (F.sum, F.col(f"own_{name}")) for name in SUMMARY_COLUMNS},
    )
    return with_means(sites, prefix="site").select(
        "station_id", "site_id", "n_stations", "site_tmin", "site_tmax"
    )


def neighbour_correlations(
    observations: DataFrame,
    stations: DataFrame,
    radius_km: float = 50.0,
    min_days: int = 100,
) -> DataFrame:
    """Correlate daily TMAX anomalies of nearby stations with at least ``min_days`` days in common.

    Stations are joined by tile and month. Overlapping days are partially aggregated into each
    pair's running moments within the join task, so day-level pairs are never shuffled.
    """
    month_window = Window.partitionBy("station_id", F.month("month_start"))
    monthly_arrays = materialize(
        with_monthly_totals(build_monthly_arrays(filter_tmax(observations)))
        .withColumn(
            "record_days", F.sum("n_days").over(Window.partitionBy("station_id"))
        )
        .filter(F.col("record_days") >= min_days)
        .withColumn(
            "baseline",
            F.sum("total").over(month_window) / F.sum("n_days").over(month_window),
        )
        .select("station_id", "month_start", "days", "baseline")
    )
    station_month = F.struct("station_id", "point", "days", "baseline")
    locations = located(stations).select("station_id", "point")
    left, right = (
        monthly_arrays.join(broadcast_if_small(tiles), "station_id").select(
            "tile", "month_start", station_month.alias(side)
        )
        for side, tiles in zip("ab", assign_self_join_tiles(locations, radius_km))
    )
    has_variance = (
        F.least(*(F.max(side) - F.min(side) for side in "xy")) > _CONSTANT_TOLERANCE
    )
    correlation = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return (
        left.join(hint_shuffle_join(right), ["tile", "month_start"])
        .filter(F.col("a.station_id") < F.col("b.station_id"))
        .filter(sphere.within_km(F.col("a.point"), F.col("b.point"), radius_km))
        .select("a", "b", F.posexplode("a.days").alias("offset", "tmax"))
        .select(
            F.col("a.station_id").alias("station_a"),
            F.col("b.station_id").alias("station_b"),
            (F.col("tmax") - F.col("a.baseline")).alias("x"),
            (F.get("b.days", "offset") - F.col("b.baseline")).alias("y"),
        )
        .dropna(subset=["x", "y"])
        .groupBy("station_a", "station_b")
        .agg(
            F.count("*").alias("n_days"),
            F.when(has_variance, correlation).alias("correlation"),
        )
        .filter(F.col("n_days") >= min_days)
    )
