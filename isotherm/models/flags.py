"""Predict the data provider's quality flags from the readings' values alone.

A case is a distinct dated temperature reading with four features. ``departure`` is its distance
from the station's calendar-month mean and ``jump`` is the smaller of its distances from the two
adjacent days' values, both in two-degree buckets. ``n_equal`` counts equal values within two days.
``inverted`` is true if it conflicts with the day's other element, putting TMAX below TMIN.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.readings import TMAX, is_measured, is_temperature, when_element
from isotherm.models.linear import clamp, feature_vector, linear_term
from isotherm.operators.daily import (
    SERIES_KEY,
    filter_dated,
    build_monthly_arrays,
    with_monthly_totals,
)
from isotherm.operators.layout import hint_shuffle_join
from isotherm.sources.scratch import materialize

_CASE_COLUMNS = ("station_id", "obs_date", "element", "value")

# Knots of the piecewise-linear spline for each numeric feature.
_SPLINE_KNOTS = {
    "departure": (0, 2, 4, 6, 9, 13, 20),
    "jump": (0, 3, 6, 10, 20),
    "n_equal": (0, 1, 2, 4),
}


def score_readings(observations: DataFrame, test_from: dt.date) -> DataFrame:
    """Train on the flags before ``test_from`` and give each remaining case a ``score`` in [0, 1].

    The features have low cardinality, so the training set aggregates to a few thousand weighted
    rows and the cost of the logistic regression's iterations does not grow with the data. Unless
    the training set has both flagged and unflagged cases, every score is 0.5.
    """
    context = materialize(_build_monthly_context(observations))
    is_training = F.col("obs_date") < test_from
    train_context = context.filter(F.col("month_start") < test_from)
    test_context = context.filter(F.last_day("month_start") >= test_from)
    train_df = _build_cases(observations.filter(is_training), train_context)
    case_counts = materialize(
        train_df.groupBy(*_SPLINE_KNOTS, "inverted", "flagged").count()
    )
    score = F.lit(0.5)
    if case_counts.select("flagged").distinct().count() == 2:
        features = _features()
        label = F.col("flagged").cast("double").alias("label")
        # maxIter is effectively unlimited, so training stops only on convergence.
        params = {"regParam": 1e-4, "tol": 1e-4, "maxIter": 2**31 - 1}
        regression = LogisticRegression(weightCol="count", **params)
        model = regression.fit(
            case_counts.select(feature_vector(features), label, "count")
        )
        score = 1 / (1 + F.exp(-linear_term(model, features)))
    test_df = _build_cases(observations.filter(~is_training), test_context)
    return test_df.select(*_CASE_COLUMNS, "flagged", score.alias("score"))


def _build_monthly_context(observations: DataFrame) -> DataFrame:
    """Build monthly arrays padded two days each side, plus the other element's, ignoring flags."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    month_window = Window.partitionBy(*SERIES_KEY, "month")
    element_window = Window.partitionBy("station_id", "month_start").orderBy("element")
    null_padding = F.array_repeat(F.lit(None).cast("bigint"), 2)

    def get_padding(offset: int, start: int) -> Column:
        is_adjacent = F.lead("month_start", offset).over(series_window) == F.add_months(
            "month_start", offset
        )
        padding = F.slice(F.lead("days", offset).over(series_window), start, 2)
        return F.when(is_adjacent, padding).otherwise(null_padding)

    return (
        with_monthly_totals(
            build_monthly_arrays(observations.withColumn("q_flag", F.lit(None)))
        )
        .withColumn("days", F.slice("days", 1, F.dayofmonth(F.last_day("month_start"))))
        .withColumn("month", F.month("month_start"))
        .repartition("station_id")
        .select(
            *SERIES_KEY,
            "month_start",
            F.concat(get_padding(-1, -2), "days", get_padding(1, 1)).alias("widened"),
            (
                F.sum("total").over(month_window) / F.sum("n_days").over(month_window)
            ).alias("usual"),
            F.coalesce(
                *(F.lead("days", offset).over(element_window) for offset in (-1, 1))
            ).alias("other"),
        )
    )


def _build_cases(observations: DataFrame, context: DataFrame) -> DataFrame:
    """Build the cases and their features. Readings are shuffled once, packed into monthly rows."""
    join_keys = [*SERIES_KEY, "month_start"]
    reading = F.struct(
        "obs_date", "value", F.col("q_flag").isNotNull().alias("flagged")
    )
    value = F.col("value").cast("double")
    day_idx = F.dayofmonth("obs_date") - 1
    diffs = {
        offset: F.abs(value - F.get("widened", day_idx + 2 + offset))
        for offset in (-2, -1, 1, 2)
    }
    other_value = F.get("other", day_idx)
    is_inverted = when_element(TMAX, value < other_value).otherwise(value > other_value)
    features = {
        "departure": _bucketize_distance(F.abs(value - F.col("usual"))),
        "jump": _bucketize_distance(F.least(diffs[-1], diffs[1])),
        "n_equal": sum(diff.eqNullSafe(0).cast("int") for diff in diffs.values()),
        "inverted": is_inverted.eqNullSafe(True),
    }
    return (
        filter_dated(observations.filter(is_temperature() & is_measured()))
        .withColumn("month_start", F.trunc("obs_date", "month"))
        .groupBy(join_keys)
        .agg(F.collect_set(reading).alias("reports"))
        .join(hint_shuffle_join(context), join_keys)
        .select("*", F.inline("reports"))
        .withColumns(features)
        .groupBy(*_CASE_COLUMNS, "month_start", *features)
        .agg(F.bool_or("flagged").alias("flagged"))
    )


def _bucketize_distance(distance: Column) -> Column:
    return F.floor(F.least(F.zeroifnull(distance), F.lit(400)) / 20)


def _features() -> list[Column]:
    spline_terms = [
        clamp(F.col(name), low, high)
        for name, knots in _SPLINE_KNOTS.items()
        for low, high in zip(knots, knots[1:])
    ]
    return [*spline_terms, F.col("inverted")]
