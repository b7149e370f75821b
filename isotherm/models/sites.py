"""Predict monthly mean TMAX from location and elevation, including at sites with no readings."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.dates import MONTHS
from isotherm.functions.sphere import EARTH_RADIUS_KM
from isotherm.models.linear import nested_literal
from isotherm.operators.daily import compute_monthly_totals, filter_tmax
from isotherm.operators.proximity import located
from isotherm.sources.scratch import materialize

# Valid surface elevations, in metres. Excludes the station metadata's missing-value sentinel, -999.9.
PLAUSIBLE_ELEVATIONS = (-500, 9000)

_TYPICAL_ERROR = 30.0


def predict_site_temperatures(
    observations: DataFrame, stations: DataFrame, n_folds: int = 10
) -> DataFrame:
    """Return ``observed`` and ``predicted`` mean TMAX by month for each station with coordinates.

    Fits one linear model per calendar month. Stations are hashed into folds and predictions are
    out-of-fold, so a station's readings never leak into its own prediction. A single aggregation
    computes the normal equations for all folds and months.
    """
    normals = (
        compute_monthly_totals(filter_tmax(observations))
        .groupBy("station_id", "month")
        .agg(
            (F.sum("total") / F.sum("n_days")).alias("observed"),
            F.sum("n_days").alias("n_days"),
        )
    )
    features, prior_scales = zip(*_features())
    sites = materialize(
        located(stations)
        .select(
            "station_id",
            F.pmod(F.xxhash64("station_id"), F.lit(n_folds)).cast("int").alias("fold"),
            F.array(*features).alias("features"),
            F.explode(F.lit(list(MONTHS))).alias("month"),
        )
        .join(normals, ["station_id", "month"], "left")
    )
    weights = _fit_ridge_per_fold(
        sites, n_folds, (_TYPICAL_ERROR / np.array(prior_scales)) ** 2
    )
    fold_weights = F.get(nested_literal(weights, "array<array<array<double>>>"), "fold")
    month_weights = F.get(fold_weights, F.col("month") - 1)
    terms = F.zip_with(
        "features", month_weights, lambda feature, weight: feature * weight
    )
    predicted = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return sites.select("station_id", "month", "observed", predicted.alias("predicted"))


def _features() -> list[tuple[Column, float]]:
    """Return each feature with the prior scale of its weight, in tenths of a degree.

    Features cover the intercept, a quadratic in latitude per hemisphere, a longitude harmonic,
    and elevation with a missing-value indicator.
    """
    scaled_lat = F.col("latitude") / 45
    elevation_km = F.when(
        F.col("elevation").between(*PLAUSIBLE_ELEVATIONS), F.col("elevation") / 1000
    )
    return [
        (F.lit(1.0), 1000),
        (scaled_lat, 300),
        (F.abs(scaled_lat), 300),
        (scaled_lat * scaled_lat, 100),
        (scaled_lat * F.abs(scaled_lat), 20),
        (F.col("point.x") / EARTH_RADIUS_KM, 5),
        (F.col("point.y") / EARTH_RADIUS_KM, 5),
        (F.zeroifnull(elevation_km), 100),
        (elevation_km.isNull().cast("double"), 30),
    ]


def _fit_ridge_per_fold(sites: DataFrame, n_folds: int, penalties: np.ndarray) -> list:
    """Fit ridge weights per held-out fold and month, downweighting means based on few days."""
    n_features = len(penalties)
    weighted_feature = F.col("feature") * F.col("n_days") / (F.col("n_days") + 10)
    columns = [
        *(F.col("features")[index] for index in range(n_features)),
        F.col("observed"),
    ]
    sums = (
        sites.filter(F.col("observed").isNotNull())
        .select("*", F.posexplode("features").alias("equation", "feature"))
        .groupBy("fold", "month", "equation")
        .agg(F.array(*(F.sum(weighted_feature * column) for column in columns)))
    )
    equations = np.zeros((n_folds, len(MONTHS), n_features, n_features + 1))
    for fold, month, equation, row in sums.collect():
        equations[fold, month - 1, equation] = row
    train_equations = np.stack(
        [np.delete(equations, fold, axis=0).sum(axis=0) for fold in range(n_folds)]
    )
    weights = np.linalg.solve(
        train_equations[..., :-1] + np.diag(penalties), train_equations[..., -1:]
    )
    return weights[..., 0].tolist()
