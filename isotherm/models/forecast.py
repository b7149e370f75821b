"""Forecast the next day's maximum temperature from a station's recent history.

The model predicts the change from today. Its features capture mean reversion: how far today is
from the previous day and from the station's recent and seasonal means. All features are
differences, so one model applies to every station, including those not seen in training.
"""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.models.linear import clamp, feature_vector, linear_term
from isotherm.operators.daily import SERIES_KEY, get_daily_series, filter_tmax
from isotherm.sources.scratch import materialize

# The ridge penalty, roughly equivalent to adding ten day pairs with no temperature change.
_RIDGE_PENALTY = 300.0
# A difference above twelve degrees is more likely a faulty reading than real weather.
_ORDINARY = 120.0
_REVERSION_FEATURES = ("to_day_before", "to_recent", "to_season")


def build_day_pairs(observations: DataFrame) -> DataFrame:
    """Pair each daily maximum, ``actual``, with the previous day's maximum and features."""
    today = F.col("value").cast("double")
    day = F.col("day")
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(day)
    month_window = Window.partitionBy(*SERIES_KEY, "month").orderBy(day)

    def get_adjacent_value(offset: int) -> Column:
        is_adjacent = F.lead(day, offset).over(series_window) == day + offset
        return F.when(is_adjacent, F.lead("value", offset).over(series_window))

    def diff_to_mean(window: WindowSpec) -> Column:
        """Return the window mean minus today's value, shrunk toward zero for small samples."""
        n_days = F.count("*").over(window)
        return F.zeroifnull((F.sum(today).over(window) - n_days * today) / (n_days + 3))

    return (
        get_daily_series(filter_tmax(observations))
        .withColumns({"day": F.unix_date("obs_date"), "month": F.month("obs_date")})
        .select(
            "station_id",
            F.date_add("obs_date", 1).alias("obs_date"),
            F.col("value").alias("previous"),
            get_adjacent_value(1).alias("actual"),
            F.zeroifnull(get_adjacent_value(-1) - today).alias("to_day_before"),
            diff_to_mean(series_window.rangeBetween(-20, -1)).alias("to_recent"),
            diff_to_mean(month_window.rowsBetween(Window.unboundedPreceding, -1)).alias(
                "to_season"
            ),
        )
        .filter(F.col("actual").isNotNull())
    )


def forecast_maxima(observations: DataFrame, test_from: dt.date) -> DataFrame:
    """Train on the days before ``test_from`` and return a ``predicted`` maximum for the rest.

    The smaller the training set, the closer the forecast stays to the previous day's maximum.
    """
    pairs = materialize(build_day_pairs(observations))
    features = [F.col(name) for name in _REVERSION_FEATURES]
    features += [clamp(feature, -_ORDINARY, _ORDINARY) for feature in features]
    predicted = F.col("previous").cast("double")
    train_df = pairs.filter(F.col("obs_date") < test_from)
    if n_pairs := train_df.count():
        label = (F.col("actual") - predicted).alias("label")
        regression = LinearRegression(
            solver="normal", regParam=_RIDGE_PENALTY / n_pairs
        )
        model = regression.fit(train_df.select(feature_vector(features), label))
        predicted += linear_term(model, features)
    return pairs.filter(F.col("obs_date") >= test_from).select(
        "station_id", "obs_date", "previous", "actual", predicted.alias("predicted")
    )
