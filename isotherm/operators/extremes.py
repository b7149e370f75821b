"""Temperature extremes: record highs and lows, station rankings and heat waves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.readings import TMAX, TMIN, most_extreme, when_element, severity
from isotherm.operators.daily import (
    SERIES_KEY,
    get_daily_series,
    filter_dated,
    compute_monthly_totals,
    filter_tmax,
    run_extent_aggs,
    run_id,
)
from isotherm.operators.records import screen_readings


def station_extremes(observations: DataFrame) -> DataFrame:
    """Return each station's highest TMAX and lowest TMIN, with the first date each occurred."""
    return (
        filter_dated(screen_readings(observations))
        .groupBy("station_id")
        .agg(
            F.max(when_element(TMAX, _extreme_sort_key())).alias("highest"),
            F.max(when_element(TMIN, _extreme_sort_key())).alias("lowest"),
        )
        .select(
            "station_id",
            F.col("highest.value").alias("highest_tmax"),
            F.col("highest.obs_date").alias("highest_date"),
            F.col("lowest.value").alias("lowest_tmin"),
            F.col("lowest.obs_date").alias("lowest_date"),
        )
    )


def compute_monthly_records(observations: DataFrame) -> DataFrame:
    """Return the most extreme value (``old_record``) per series and calendar ``month``."""
    by_month = filter_dated(screen_readings(observations)).groupBy(
        *SERIES_KEY, F.month("obs_date").alias("month")
    )
    return by_month.agg(most_extreme().alias("old_record"))


def record_breaking_days(
    observations: DataFrame, min_prior_years: int = 2
) -> DataFrame:
    """Find values that break a calendar-day record with at least ``min_prior_years`` of history."""
    day_window = Window.partitionBy(*SERIES_KEY, "calendar_day").orderBy("obs_date")
    prior_max_severity = F.max(severity()).over(
        day_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_daily_series(observations)
        .withColumn(
            "calendar_day", F.month("obs_date") * 100 + F.dayofmonth("obs_date")
        )
        .withColumns(
            {
                "to_beat": prior_max_severity,
                "n_earlier": F.row_number().over(day_window) - 1,
            }
        )
        .filter(F.col("to_beat").isNull() | (severity() > F.col("to_beat")))
        .select(
            *SERIES_KEY,
            "obs_date",
            "value",
            F.lag("value").over(day_window).alias("old_record"),
            F.lag("obs_date").over(day_window).alias("old_record_date"),
            "n_earlier",
        )
        .filter(F.col("n_earlier") >= min_prior_years)
    )


def rank_warmest_and_coldest(
    observations: DataFrame, top_n: int = 5, min_days: int = 300
) -> DataFrame:
    """Return each year's ``top_n`` stations by highest mean TMAX and by lowest mean TMIN.

    Spark applies the rank filter in each task before the shuffle, so no single task receives all
    of a year's stations.
    """
    mean = F.col("mean_value")
    rank_window = Window.partitionBy("year", "element").orderBy(
        when_element(TMAX, -mean).otherwise(mean), "station_id"
    )
    return (
        compute_monthly_totals(observations)
        .groupBy(*SERIES_KEY, "year")
        .agg(
            (F.sum("total") / F.sum("n_days")).alias("mean_value"),
            F.sum("n_days").cast("int").alias("n_days"),
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .withColumn(
            "ranking", when_element(TMAX, F.lit("warmest")).otherwise("coldest")
        )
        .select("year", "ranking", "place", "station_id", "mean_value", "n_days")
    )


def heat_waves(
    observations: DataFrame,
    percentile: int = 90,
    min_days: int = 3,
    min_record_days: int = 365,
) -> DataFrame:
    """Find runs of at least ``min_days`` days above the station's own daily TMAX percentile."""
    series_window = Window.partitionBy(*SERIES_KEY)
    reaches_percentile = F.col("n_up_to") * 100 >= F.col("n_values") * percentile
    return (
        get_daily_series(filter_tmax(observations))
        .withColumn(
            "n_up_to",
            F.row_number().over(series_window.orderBy("value")).cast("bigint"),
        )
        .withColumn("n_values", F.count("*").over(series_window))
        .filter((F.col("n_values") >= min_record_days) & reaches_percentile)
        .withColumn("threshold", F.min("value").over(series_window))
        .filter(F.col("value") > F.col("threshold"))
        .withColumn("run", run_id())
        .groupBy(*SERIES_KEY, "run")
        .agg(
            *run_extent_aggs(),
            F.max("threshold").alias("threshold"),
            F.max("value").alias("peak_tmax"),
            F.sum(F.col("value") - F.col("threshold")).alias("excess"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("element", "run")
    )


def _extreme_sort_key() -> Column:
    """Build a sort key whose maximum is the most extreme value, breaking ties by earliest date."""
    return F.struct(
        severity().alias("severity"),
        (-F.unix_date("obs_date")).alias("age"),
        "value",
        "obs_date",
    )
