"""Climate types: k-means over the stations' yearly cycles of maximum temperature."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.dates import MONTHS
from isotherm.models.linear import nested_literal
from isotherm.operators.daily import compute_monthly_totals, filter_tmax
from isotherm.sources.scratch import materialize

Centres = list[list[float]]

_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow(profile[{month - 1}] - centre[{month - 1}], 2)" for month in MONTHS
)


def yearly_cycles(observations: DataFrame) -> DataFrame:
    """Compute the January-December ``profile`` of mean daily TMAX for stations with all months."""

    def monthly_mean(month: int) -> Column:
        in_month = F.col("month") == month
        return F.sum(F.when(in_month, F.col("total"))) / F.sum(
            F.when(in_month, F.col("n_days"))
        )

    return (
        compute_monthly_totals(filter_tmax(observations))
        .groupBy("station_id")
        .agg(F.array_compact(F.array(*map(monthly_mean, MONTHS))).alias("profile"))
        .filter(F.size("profile") == len(MONTHS))
    )


def climate_clusters(
    observations: DataFrame, k: int = 5, tolerance: float = 1e-3
) -> DataFrame:
    """Return each station's profile with its ``cluster`` (one of at most ``k``) and ``centre``.

    Lloyd's algorithm is initialized with equal-sized buckets of stations, coldest to warmest, and
    can only improve on them. Unlike random initialization, this gives the same clusters for any
    input partitioning. An empty cluster is reseeded with the profile farthest from its centre.
    Iteration stops when the relative decrease in total squared distance is within ``tolerance``.
    """
    profiles = _init_clusters(materialize(yearly_cycles(observations)), k)
    centres, cost = _compute_centres(profiles)
    while centres:
        previous_cost = cost
        centres, cost = _compute_centres(_assign_clusters(profiles, centres))
        if len(centres) < k and (
            outlier := _find_farthest_profile(_assign_clusters(profiles, centres))
        ):
            centres.append(outlier)
        elif previous_cost - cost <= tolerance * previous_cost:
            break
    return _assign_clusters(profiles, centres)


def _init_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add an initial ``cluster`` by rank of temperature and id, using per-partition row numbers."""
    profile_sum = F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x)
    position_cols = {
        "slice": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    ordered = materialize(
        profiles.orderBy(profile_sum, "station_id").withColumns(position_cols)
    )
    partitions = sorted(
        ordered.groupBy("slice").agg(F.min("row"), F.count("*")).collect()
    )
    *start_ranks, total = accumulate((size for _, _, size in partitions), initial=0)
    offsets = {
        pid: start - min_id for (pid, min_id, _), start in zip(partitions, start_ranks)
    }
    rank = (
        F.col("row")
        + nested_literal(offsets, "map<string, bigint>")[F.col("slice").cast("string")]
    )
    bounds = (bucket * (total // k) + min(bucket, total % k) for bucket in range(1, k))
    return ordered.withColumn(
        "cluster", sum(((rank >= bound).cast("int") for bound in bounds), F.lit(0))
    )


def _find_farthest_profile(assignments: DataFrame) -> list[float] | None:
    """Return the profile farthest from its centre, or None if all coincide with their centres."""
    candidates = assignments.withColumn(
        "distance", F.expr(_SQUARED_DISTANCE_SQL)
    ).filter(F.col("distance") > 1e-6)
    return candidates.agg(F.max(F.struct("distance", "profile"))["profile"]).first()[0]


def _compute_centres(assignments: DataFrame) -> tuple[Centres, float]:
    """Return each cluster's mean profile and the total within-cluster sum of squares."""
    months = [f"profile[{month - 1}]" for month in MONTHS]
    # Round so that the result does not depend on floating-point summation order across tasks.
    centre = ", ".join(f"round(avg({month}), 8)" for month in months)
    variance = " + ".join(f"var_pop({month})" for month in months)
    clusters = assignments.groupBy("cluster").agg(
        F.expr(f"array({centre})").alias("centre"),
        F.expr(f"({variance}) * count(*)").alias("cost"),
    )
    rows = sorted(clusters.collect())
    return [row.centre for row in rows], sum(row.cost for row in rows)


def _assign_clusters(profiles: DataFrame, centres: Centres) -> DataFrame:
    """Assign each profile to its nearest centre, adding ``cluster`` and ``centre`` columns."""
    distances = f"transform(centres, (centre, cluster) -> struct({_SQUARED_DISTANCE_SQL}, cluster))"
    return (
        profiles.withColumn("centres", nested_literal(centres, "array<array<double>>"))
        .withColumn("cluster", F.expr(f"array_min({distances}).cluster"))
        .select(
            "station_id",
            "profile",
            "cluster",
            F.get("centres", "cluster").alias("centre"),
        )
    )
