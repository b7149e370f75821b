"""Mergeable temperature summaries, and the means and series derived from them.

A summary holds the sum and count of each element. Summaries are additive in any order, so they
can be computed per file or year, stored, and merged later. Means come from one final division,
never from averaging other means. Spark partially aggregates summaries before the shuffle, so
even a station with a third of all readings causes no skew.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.dates import period_labels
from isotherm.functions.readings import (
    TMAX,
    TMIN,
    exact_mean,
    when_element,
    truncated_mean,
)
from isotherm.operators.records import temperatures, union_inputs

STATION_KEY = ("station_id",)
STATION_YEAR_KEY = ("station_id", "year")

SUMMARY_COLUMNS = ("tmin_sum", "tmin_count", "tmax_sum", "tmax_count")
SUMMARY_SCHEMA = ", ".join(f"{name} bigint" for name in SUMMARY_COLUMNS)


def to_summary_rows(
    observations: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Convert each reading to a summary row that can be merged with stored summaries."""
    return temperatures(observations).select(*keys, *row_summary_columns())


def row_summary_columns() -> list[Column]:
    """Return the summary columns for one row with a value; all zero for non-temperature rows."""
    one = F.lit(1).cast("bigint")
    return [
        when_element(TMIN).otherwise(0).alias("tmin_sum"),
        when_element(TMIN, one).otherwise(0).alias("tmin_count"),
        when_element(TMAX).otherwise(0).alias("tmax_sum"),
        when_element(TMAX, one).otherwise(0).alias("tmax_count"),
    ]


def summary_aggs() -> list[Column]:
    """Return the aggregate expressions that merge a group of summaries into one."""
    return [F.sum(name).alias(name) for name in SUMMARY_COLUMNS]


def decimal_summary_aggs() -> list[Column]:
    """Like :func:`summary_aggs`, but with decimal sums. Use when only the means are returned.

    The high and low 32 bits are summed separately as integers, which is both exact and fast.
    """

    def decimal_sum(name: str) -> Column:
        high = f"sum({name} div {2**32})"
        low = f"sum({name} % {2**32})"
        return F.expr(f"cast({high} AS decimal(19, 0)) * {2**32} + {low}")

    return [
        (decimal_sum(n) if n.endswith("_sum") else F.sum(n)).alias(n)
        for n in SUMMARY_COLUMNS
    ]


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Merge summaries by key. In Spark's ANSI mode, a 64-bit overflow fails the job."""
    return summaries.groupBy(*keys).agg(*summary_aggs())


def merge_station_years(summaries: DataFrame) -> DataFrame:
    """Merge summaries by station and year."""
    return merge_summaries(summaries, STATION_YEAR_KEY)


def summarize(observations: DataFrame, keys: Sequence[str] = STATION_KEY) -> DataFrame:
    """Compute one summary for each key that has at least one reading."""
    return merge_summaries(to_summary_rows(observations, keys), keys)


def with_means(
    summaries: DataFrame, truncate: bool = False, prefix: str = "mean"
) -> DataFrame:
    """Add each element's mean (null if it has no readings), optionally truncated toward zero."""
    mean_fn = truncated_mean if truncate else exact_mean
    return summaries.withColumns(
        {
            f"{prefix}_{element}": mean_fn(
                F.col(f"{element}_sum"), F.col(f"{element}_count")
            )
            for element in ("tmin", "tmax")
        }
    )


def finalize_means(summaries: DataFrame, truncate: bool = False) -> DataFrame:
    """Replace the sum and count columns with ``mean_tmin`` and ``mean_tmax``."""
    return with_means(summaries, truncate).drop(*SUMMARY_COLUMNS)


def finalize_means_with_counts(
    summaries: DataFrame, truncate: bool = False
) -> DataFrame:
    """Like :func:`finalize_means`, but keep the count columns."""
    return with_means(summaries, truncate).drop("tmin_sum", "tmax_sum")


def mean_aggs() -> list[Column]:
    """Return ``mean_tmin`` and ``mean_tmax`` aggregates over readings. Use when no sum is kept.

    The results match the means of a summary, except that a 64-bit overflow falls back to a
    floating-point average instead of failing.
    """

    def mean(element: str) -> Column:
        values = when_element(element)
        return F.coalesce(exact_mean(F.try_sum(values), F.count(values)), F.avg(values))

    return [mean(TMIN).alias("mean_tmin"), mean(TMAX).alias("mean_tmax")]


def station_means(observations: DataFrame) -> DataFrame:
    """Compute each station's mean daily minimum and maximum over all its readings."""
    return temperatures(observations).groupBy("station_id").agg(*mean_aggs())


def yearly_means(observations: DataFrame, truncate: bool = True) -> DataFrame:
    """Compute means per station and ``year``, in whole units unless ``truncate`` is false."""
    return finalize_means(
        compute_yearly_totals(to_summary_rows(observations, STATION_YEAR_KEY)), truncate
    )


def compute_yearly_totals(summaries: DataFrame) -> DataFrame:
    """Aggregate by station and year, using :func:`decimal_summary_aggs` to avoid overflow."""
    return summaries.groupBy(*STATION_YEAR_KEY).agg(*decimal_summary_aggs())


def station_series(yearly: DataFrame) -> DataFrame:
    """Collect each station's yearly means into a sorted array with at most one entry per year."""
    entry = F.struct("year", "mean_tmin", "mean_tmax")
    return yearly.groupBy("station_id").agg(
        F.sort_array(F.collect_list(entry)).alias("series")
    )


def compute_period_means(yearly_summaries: DataFrame) -> DataFrame:
    """Roll up station-year summaries into totals and means per year, per decade and overall."""
    periods = yearly_summaries.withColumn(
        "period", F.explode(period_labels(F.col("year")))
    )
    return with_means(merge_summaries(periods, ("station_id", "period")))


def compute_pooled_means(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Compute station means across named sources, with per-source reading counts in ``n_NAME``."""
    readings = union_inputs(
        *(
            to_summary_rows(df).withColumn("source", F.lit(name))
            for name, df in sources.items()
        )
    )
    source_counts = (
        F.count_if(F.col("source") == name).alias(f"n_{name}") for name in sources
    )
    return finalize_means(
        readings.groupBy("station_id").agg(*source_counts, *decimal_summary_aggs())
    )
