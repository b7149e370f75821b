"""Outlier-resistant means using iterative sigma clipping."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.daily import SERIES_KEY
from isotherm.operators.layout import with_group_totals
from isotherm.operators.records import temperatures, union_inputs
from isotherm.sources.scratch import broadcast_if_small, materialize

MAX_VALUES_IN_ROW = 20_000

_TOLERANCE = 1e-6


def compute_sigma_clipped_means(
    observations: DataFrame,
    sigmas: float = 3.0,
    max_values_in_row: int = MAX_VALUES_IN_ROW,
) -> DataFrame:
    """Compute each series' mean after iteratively clipping at ``sigmas`` standard deviations.

    Clipping runs on value counts. Temperatures have at most a few thousand distinct values, so a
    series normally fits in one row and converges in a single stage. Series with more than
    ``max_values_in_row`` distinct values fall back to one distributed pass per iteration.
    """
    key = list(SERIES_KEY)
    value_counts = materialize(
        temperatures(observations).groupBy(*key, "value").agg(F.count("*").alias("n"))
    )
    large_series = (
        value_counts.groupBy(key).count().filter(F.col("count") > max_values_in_row)
    )
    if large_series.isEmpty():
        return _clip_within_rows(value_counts, sigmas)
    large_series = broadcast_if_small(large_series)
    return union_inputs(
        _clip_within_rows(value_counts.join(large_series, key, "left_anti"), sigmas),
        _clip_across_tasks(value_counts.join(large_series, key, "left_semi"), sigmas),
    )


def _is_outlier(value: Column, mean: Column, variance: Column, sigmas: float) -> Column:
    return F.abs(value - mean) > F.sqrt(variance) * sigmas + _TOLERANCE


def _clip_within_rows(value_counts: DataFrame, sigmas: float) -> DataFrame:
    def drop_outliers(histogram: Column) -> Column:
        def clip_around_mean(mean: Column) -> Column:
            return _let(
                _weighted_mean(histogram, lambda value: (value - mean) ** 2),
                lambda variance: F.filter(
                    histogram,
                    lambda entry: ~_is_outlier(entry["value"], mean, variance, sigmas),
                ),
            )

        return _let(_weighted_mean(histogram), clip_around_mean)

    def build_state(inliers: Column, n_rounds: Column, converged: Column) -> Column:
        return F.struct(
            inliers.alias("kept"),
            n_rounds.alias("n_rounds"),
            converged.alias("settled"),
        )

    def clip_once(state: Column, _: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            dropped_any = F.size(inliers) < F.size(state["kept"])
            return build_state(
                inliers, state["n_rounds"] + dropped_any.cast("int"), ~dropped_any
            )

        return F.when(state["settled"], state).otherwise(
            _let(drop_outliers(state["kept"]), update_state)
        )

    # Each iteration either converges or drops a value, so one per distinct value is always enough.
    final_state = F.aggregate(
        "tallies", build_state(F.col("tallies"), F.lit(0), F.lit(False)), clip_once
    )
    return (
        value_counts.groupBy(*SERIES_KEY)
        .agg(
            F.collect_list(F.struct("value", "n")).alias("tallies"),
            F.sum("n").alias("n"),
        )
        .select(*SERIES_KEY, "n", F.inline(F.array(final_state)))
        .withColumn("n_kept", _total_count(F.col("kept")))
        .select(
            *SERIES_KEY,
            "n_kept",
            (F.col("n") - F.col("n_kept")).alias("n_dropped"),
            "n_rounds",
            _weighted_mean(F.col("kept")).alias("clipped_mean"),
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _total_count(histogram: Column) -> Column:
    return F.aggregate(histogram["n"], F.lit(0).cast("bigint"), lambda acc, n: acc + n)


def _weighted_mean(
    histogram: Column, value_fn: Callable[[Column], Column] = lambda value: value
) -> Column:
    def accumulate(acc: Column, entry: Column) -> Column:
        return acc + value_fn(entry["value"].cast("double")) * entry["n"]

    return F.try_divide(
        F.aggregate(histogram, F.lit(0.0), accumulate), _total_count(histogram)
    )


def _clip_across_tasks(value_counts: DataFrame, sigmas: float) -> DataFrame:
    value = F.col("value").cast("double")
    weight = F.when(F.col("dropped_in").isNull(), F.col("n")).otherwise(0)
    mean = F.try_divide("total", "n_kept")
    marked = value_counts.withColumn("dropped_in", F.lit(None).cast("int"))
    for iteration in count(1):
        with_sums = with_group_totals(
            marked,
            SERIES_KEY,
            "value",
            n_kept=(F.sum, weight),
            total=(F.sum, value * weight),
        )
        with_squares = with_group_totals(
            with_sums,
            SERIES_KEY,
            "value",
            squares=(F.sum, (value - mean) ** 2 * weight),
        )
        is_outlier = _is_outlier(value, mean, F.try_divide("squares", "n_kept"), sigmas)
        dropped_in = F.coalesce("dropped_in", F.when(is_outlier, iteration))
        marked = materialize(
            with_squares.withColumn("dropped_in", dropped_in).select(marked.columns)
        )
        if marked.filter(F.col("dropped_in") == iteration).isEmpty():
            break
    return marked.groupBy(*SERIES_KEY).agg(
        F.sum(weight).alias("n_kept"),
        F.sum(F.col("n") - weight).alias("n_dropped"),
        F.coalesce(F.max("dropped_in"), F.lit(0)).alias("n_rounds"),
        F.try_divide(F.sum(value * weight), F.sum(weight)).alias("clipped_mean"),
    )
