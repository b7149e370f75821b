"""Run all single-station quality checks and compute means that exclude flagged values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.readings import TMAX, TMIN, when_element
from isotherm.operators import quality
from isotherm.operators.daily import (
    SERIES_KEY,
    series_date_window,
    build_monthly_arrays,
    filter_tmax,
    explode_monthly_arrays,
)
from isotherm.sources.scratch import broadcast_if_small, materialize

QUALITY_CHECKS = ("inverted", "stuck", "spike", "outlier", "copied")


def flag_daily_values(observations: DataFrame) -> DataFrame:
    """Return every daily value with a boolean failure flag for each of ``QUALITY_CHECKS``.

    A day with TMIN above TMAX is flagged ``inverted`` for both elements. Among duplicate months,
    all but the earliest are flagged ``copied``. Only that check compares across stations; the
    others share a single shuffle of the monthly arrays.
    """
    monthly_arrays = _with_copied_flag(
        materialize(build_monthly_arrays(observations))
    ).repartition("station_id")
    month_window = Window.partitionBy("station_id", "month_start")
    element_arrays = {
        name: F.max(when_element(name, "days")).over(month_window)
        for name in (TMIN, TMAX)
    }
    daily_values = explode_monthly_arrays(
        quality.with_monthly_stats(monthly_arrays).withColumns(element_arrays)
    ).select(
        *SERIES_KEY,
        "obs_date",
        "value",
        "copied",
        (F.get(TMIN, "offset") > F.get(TMAX, "offset")).alias("inverted"),
        (F.abs(quality.z_score()) > quality.OUTLIER_Z_SCORE).alias("outlier"),
    )
    daily_values = _with_stuck_flag(quality.with_spike_kind(daily_values)).withColumn(
        "spike", F.isnotnull("kind")
    )
    return daily_values.select(
        *SERIES_KEY, "obs_date", "value", *QUALITY_CHECKS
    ).fillna(False, list(QUALITY_CHECKS))


def compute_cleaned_means(checked_values: DataFrame) -> DataFrame:
    """Return each series' failure count per check and its mean with and without flagged days."""
    is_clean = ~F.greatest(*QUALITY_CHECKS)
    return checked_values.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_days"),
        *(F.count_if(check).alias(f"n_{check}") for check in QUALITY_CHECKS),
        F.count_if(is_clean).alias("n_clean"),
        F.avg("value").alias("daily_mean"),
        F.avg(F.when(is_clean, F.col("value"))).alias("clean_mean"),
    )


def _with_copied_flag(monthly_arrays: DataFrame) -> DataFrame:
    month_id = F.struct("month_start", "station_id")
    join_keys = ["element", "days"]
    originals = (
        filter_tmax(monthly_arrays)
        .filter(F.size(F.array_compact("days")) >= quality.COPIED_DAYS)
        .groupBy(join_keys)
        .agg(F.min(month_id).alias("original"), F.count("*").alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )
    joined = monthly_arrays.join(broadcast_if_small(originals), join_keys, "left")
    return joined.select(
        *monthly_arrays.columns, (month_id != F.col("original")).alias("copied")
    )


def _with_stuck_flag(daily_values: DataFrame) -> DataFrame:
    """Flag every day in a run of at least ``STUCK_DAYS`` consecutive days with the same value."""
    series_window = series_date_window()
    max_lag = quality.STUCK_DAYS - 1
    ends_run = (
        F.datediff("obs_date", F.lag("obs_date", max_lag).over(series_window))
        == max_lag
    )
    for lag in range(1, max_lag + 1):
        ends_run &= F.lag("value", lag).over(series_window) == F.col("value")
    is_stuck = F.bool_or("ends_run").over(series_window.rowsBetween(0, max_lag))
    return daily_values.withColumn("ends_run", ends_run).withColumn("stuck", is_stuck)
