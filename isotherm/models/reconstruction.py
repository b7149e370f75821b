"""Impute gaps in monthly series from the anomalies observed across the rest of the network.

A missing month is estimated as the station's normal plus the anomaly predicted from the surrounding
areas. Normals are spatially pooled in the same way, which stabilizes those based on few days and
provides estimates for those never observed. The shared variance at each spatial scale is fitted
first. Values are scaled by the pooled within-month standard deviation of daily values.

Spark shuffles one row per series and calendar month, with its years in the ``observed`` array.
Missing years are expanded only inside the task that estimates them.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.dates import MONTHS
from isotherm.models.areas import (
    Numbers,
    Variances,
    expectation_in_zone,
    fit_variances,
    grid_columns,
    map_zones,
    with_expectation,
)
from isotherm.operators.daily import (
    SERIES_KEY,
    build_monthly_arrays,
    with_monthly_totals,
)
from isotherm.operators.layout import rebalance, hint_shuffle_join
from isotherm.operators.proximity import located
from isotherm.sources.scratch import materialize

# Prior variance components for monthly anomalies and for normals.
ANOMALY_PRIOR = Variances(shared=(0.005, 0.005, 0.04, 0.06), own=0.02)
NORMAL_PRIOR = Variances(shared=(1000.0, 10.0, 2.5, 0.3), own=0.3)

_KEY = list(SERIES_KEY)
_PERIOD_KEY = ["element", "year", "month"]
_SEASON_KEY = ["element", "month"]
_ESTIMATES_SCHEMA = (
    "station_id string, element string, month int, "
    "years array<struct<year int, n_days bigint, month_mean double, variance double, error double>>"
)


def reconstruct_months(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return monthly means over each series' date range, with imputed months marked ``filled``.

    ``uncertainty`` is the standard error of an imputed month. It is calibrated so that two standard
    errors cover 95% of the leave-one-out errors on observed months, weighted towards complete
    months. Months with no observations anywhere in the network are omitted.
    """
    calendar, scale = _build_calendar(observations, stations)
    variances = fit_variances(
        _raw_anomalies(calendar, scale), _PERIOD_KEY, ANOMALY_PRIOR
    )
    normals = materialize(_add_normals(calendar, scale, variances))
    network_sums = _network_sums(normals, scale, variances)

    def estimate(zone: pa.Table) -> pa.Table:
        season_key = tuple(zone[name][0].as_py() for name in _SEASON_KEY)
        return _estimate_zone(
            zone, network_sums.get(season_key, np.empty((3, 0))), scale, variances
        )

    nested_estimates = map_zones(
        normals, _SEASON_KEY, F.size("observed") > 0, estimate, _ESTIMATES_SCHEMA
    )
    estimates = materialize(nested_estimates).select(*_KEY, "month", F.inline("years"))
    is_imputed = F.col("n_days") == 0
    # Bin errors by rounded logarithm so the percentile holds few distinct values in memory.
    log_error_p95 = (
        estimates.filter(~is_imputed)
        .groupBy(F.round(F.log(F.col("error") + 1e-9), 2).alias("size"))
        .agg(F.sum(F.col("n_days") * F.col("n_days")).alias("weight"))
        .agg(F.percentile("size", 0.95, F.col("weight")))
        .scalar()
    )
    uncertainty = F.when(
        is_imputed, F.sqrt(F.col("variance") * F.exp(log_error_p95)) / 2 * scale
    )
    return estimates.select(
        *_KEY,
        "year",
        "month",
        "n_days",
        "month_mean",
        is_imputed.alias("filled"),
        uncertainty.alias("uncertainty"),
    )


def _build_calendar(
    observations: DataFrame, stations: DataFrame
) -> tuple[DataFrame, float]:
    """Return twelve monthly rows per series with their ``observed`` years, and the value scale.

    ``first`` and ``last`` are the month indices that bound the series. Series are partitioned by
    region so that map-side aggregation reduces the area sums before the shuffle.
    """
    mean, month = F.col("mean"), F.col("month")
    sum_squares = F.aggregate(
        F.array_compact("days"), F.lit(0.0), lambda acc, x: acc + (x - mean) ** 2
    )
    month_idx = F.col("year") * 12 + month
    year_stats = F.struct("year", "n_days", "mean")
    series = (
        with_monthly_totals(build_monthly_arrays(observations))
        .withColumns({"year": F.year("month_start"), "month": F.month("month_start")})
        .withColumn("mean", F.col("total") / F.col("n_days"))
        .select(*_KEY, "year", "month", "n_days", "mean", sum_squares.alias("squares"))
        .repartition("station_id")
        .groupBy(_KEY)
        .agg(
            F.array(
                *(F.collect_list(F.when(month == n, year_stats)) for n in MONTHS)
            ).alias("months"),
            F.min(month_idx).alias("first"),
            F.max(month_idx).alias("last"),
            F.sum("squares").alias("squares"),
            F.sum(F.col("n_days") - 1).alias("freedom"),
        )
        .join(
            hint_shuffle_join(located(stations).select("station_id", "point")),
            "station_id",
            "left",
        )
        .withColumns(grid_columns())
        .withColumn("region", F.col("grids")[0][1])
    )
    series = materialize(rebalance(series, "region"))
    scale = (
        series.agg(F.sqrt(F.try_divide(F.sum("squares"), F.sum("freedom")))).first()[0]
        or 1.0
    )
    months = F.posexplode("months").alias("month", "observed")
    calendar = series.select(*_KEY, "first", "last", "grids", "own_grid", months)
    return calendar.withColumn("month", month + 1), scale


def _sampling_variance(n_days: Numbers) -> Numbers:
    """Return the sampling variance of a monthly mean due to missing days."""
    return 1 / n_days - 1 / 31


def _year_weight(n_days: Numbers, variances: Variances) -> Numbers:
    """Return the inverse-variance weight of one year's monthly mean in the station's normal."""
    return 1 / (_sampling_variance(n_days) + variances.own + sum(variances.shared))


def _anomaly(
    departure: Numbers, n_days: Numbers, normal_weight: Numbers, variances: Variances
) -> tuple[Numbers, Numbers]:
    """Return a month's anomaly relative to the leave-one-out normal, and its weight."""
    other_years_weight = normal_weight - _year_weight(n_days, variances)
    weight = 1 / (_sampling_variance(n_days) + variances.own + 1 / other_years_weight)
    return departure * normal_weight / other_years_weight, weight


def _sum_over_years(term: Callable[[Column], Column]) -> Column:
    """Sum ``term`` over the years in the ``observed`` array."""
    return F.aggregate("observed", F.lit(0.0), lambda acc, year: acc + term(year))


def _raw_anomalies(calendar: DataFrame, scale: float) -> DataFrame:
    """Compute each station's leave-one-year-out anomalies, corrected for variance inflation."""
    terms = {
        "other_days": lambda x: x["n_days"],
        "other_total": lambda x: x["n_days"] * (x["mean"] / scale),
        "other_weather": lambda x: x["n_days"] * x["n_days"],
        "other_noise": lambda x: x["n_days"]
        * x["n_days"]
        * _sampling_variance(x["n_days"]),
    }
    held_out = F.col("this")
    other_days = F.col("other_days")
    inflation = 1 + F.col("other_weather") / other_days**2
    departure = (held_out["mean"] / scale - F.col("other_total") / other_days) / F.sqrt(
        inflation
    )
    noise = (
        _sampling_variance(held_out["n_days"]) + F.col("other_noise") / other_days**2
    ) / inflation
    return (
        calendar.filter(F.size("observed") > 1)
        .withColumns({name: _sum_over_years(term) for name, term in terms.items()})
        .withColumn("this", F.explode("observed"))
        .withColumns(
            {name: F.col(name) - term(held_out) for name, term in terms.items()}
        )
        .withColumns({"year": held_out["year"], "value": departure, "noise": noise})
    )


def _add_normals(calendar: DataFrame, scale: float, variances: Variances) -> DataFrame:
    """Add each calendar month's ``normal`` and ``normal_weight``."""
    columns, noise = calendar.columns, F.col("noise")
    station_sums = {
        "own_weight": _sum_over_years(lambda x: _year_weight(x["n_days"], variances)),
        "own_total": _sum_over_years(
            lambda x: _year_weight(x["n_days"], variances) * (x["mean"] / scale)
        ),
    }
    calendar = (
        calendar.withColumns(station_sums)
        .withColumn("noise", F.try_divide(F.lit(1), "own_weight"))
        .withColumn("value", F.col("own_total") * noise)
    )
    normal_variances = fit_variances(calendar, _SEASON_KEY, NORMAL_PRIOR)
    series_window = Window.partitionBy(_KEY)
    precision = 1 / (noise + F.col("doubt") + variances.own)
    offset_variance = 1 / F.sum(precision).over(series_window)
    offset = (
        F.sum(precision * (F.col("value") - F.col("expected"))).over(series_window)
        * offset_variance
    )
    prior_weight = F.col("borrowed_weight")
    normal_weight = F.zeroifnull("own_weight") + prior_weight
    normal = (
        F.zeroifnull("own_total") + F.col("borrowed_normal") * prior_weight
    ) / normal_weight
    weighted_calendar = calendar.withColumn(
        "weight", 1 / (noise + normal_variances.own)
    )
    return (
        with_expectation(weighted_calendar, _SEASON_KEY, normal_variances.shared)
        .withColumn("borrowed_normal", F.col("expected") + offset)
        .withColumn(
            "borrowed_weight", 1 / (F.col("doubt") + variances.own + offset_variance)
        )
        .withColumns({"normal": normal, "normal_weight": normal_weight})
        .select(*columns, "normal", "normal_weight")
    )


def _network_sums(
    normals: DataFrame, scale: float, variances: Variances
) -> dict[tuple, np.ndarray]:
    """Collect the network's years, weight sums and weighted anomaly sums by element and month.

    Only 24 short lists are collected to the driver, regardless of the number of stations.
    """
    departure = F.col("mean") / scale - F.col("normal")
    anomaly, weight = _anomaly(
        departure, F.col("n_days"), F.col("normal_weight"), variances
    )
    season_sums = (
        normals.select("*", F.inline("observed"))
        .groupBy(_PERIOD_KEY)
        .agg(F.sum(weight).alias("weights"), F.sum(weight * anomaly).alias("totals"))
        .groupBy(_SEASON_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("year", "weights", "totals"))))
    )
    return {
        (element, month): np.array(years).T
        for element, month, years in season_sums.collect()
    }


def _estimate_zone(
    zone: pa.Table, network_sums: np.ndarray, scale: float, variances: Variances
) -> pa.Table:
    """Estimate one calendar month of a zone's series for every network year in their date ranges.

    The spatial prediction is bias-corrected with the station's residuals from its other years,
    because a station with a long gap has normals based on different years than its neighbours.
    """
    row_idx, year_idx, n_days, mean = _zero_fill_gaps(zone, network_sums[0])
    normal, normal_weight = (
        np.asarray(zone[name])[row_idx] for name in ("normal", "normal_weight")
    )
    is_observed = n_days > 0
    clipped_days = np.maximum(n_days, 1)
    departure = is_observed * (mean / scale - normal)
    anomaly, weight = np.zeros((2, len(row_idx)))
    anomaly[is_observed], weight[is_observed] = _anomaly(
        departure[is_observed],
        clipped_days[is_observed],
        normal_weight[is_observed],
        variances,
    )
    station_sums = np.stack([weight, weight * anomaly])
    expected, spatial_variance = expectation_in_zone(
        zone, row_idx, year_idx, station_sums, network_sums[1:], variances.shared
    )

    precision = is_observed / (
        _sampling_variance(clipped_days) + variances.own + spatial_variance
    )
    weighted_residual = precision * (departure - expected)
    precision_sum, residual_sum = (
        np.bincount(row_idx, term)[row_idx] - term
        for term in (precision, weighted_residual)
    )
    # Evaluate each observed month against the station's leave-one-out normal.
    prior_weight = normal_weight - is_observed * _year_weight(clipped_days, variances)
    expected = expected + (residual_sum + precision_sum * (anomaly - departure)) / (
        precision_sum + prior_weight
    )
    prediction_variance = (
        spatial_variance + variances.own + 1 / np.maximum(precision_sum, prior_weight)
    )
    fields = {
        "year": network_sums[0, year_idx].astype(np.int32),
        "n_days": n_days,
        "month_mean": np.where(is_observed, mean, (normal + expected) * scale),
        "variance": prediction_variance,
        "error": (anomaly - expected) ** 2
        / (prediction_variance + _sampling_variance(clipped_days)),
    }
    estimates = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    years = pa.ListArray.from_arrays(
        np.searchsorted(row_idx, np.arange(len(zone) + 1)), estimates
    )
    return (
        zone.select([*_KEY, "month"])
        .append_column("years", years)
        .filter(zone["asked"])
    )


def _zero_fill_gaps(zone: pa.Table, years: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each month's row index, index into ``years``, day count and mean.

    Results are sorted by row and year. Missing months have a zero day count and mean, and are
    included only for rows flagged ``asked``.
    """
    month_indices = years * 12 + zone["month"][0].as_py()
    ends = np.searchsorted(month_indices, zone["last"], "right")
    lengths = ends - np.searchsorted(month_indices, zone["first"])
    offsets = np.cumsum(lengths) - ends
    row_idx = np.repeat(np.arange(len(zone)), lengths)
    year_idx = np.arange(len(row_idx)) - offsets[row_idx]
    observed = pc.list_flatten(zone["observed"].combine_chunks())
    observed_idx = np.repeat(offsets, pc.list_value_length(zone["observed"]))
    observed_idx += np.searchsorted(years, observed.field("year"))
    n_days = np.zeros(len(row_idx), np.int64)
    mean = np.zeros(len(row_idx))
    n_days[observed_idx], mean[observed_idx] = observed.field("n_days"), observed.field(
        "mean"
    )
    output_mask = (n_days > 0) | np.asarray(zone["asked"])[row_idx]
    return (
        row_idx[output_mask],
        year_idx[output_mask],
        n_days[output_mask],
        mean[output_mask],
    )
