"""Moving averages, trends and breakpoints for annual series (at most one row per year)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.daily import SERIES_KEY
from isotherm.operators.records import by_file_year, screen_readings, temperatures

_SCORE_TOLERANCE = 1e-6


def compute_annual_series(observations: DataFrame) -> DataFrame:
    """Compute the ``mean`` of screened readings per station, element and file ``year``."""
    yearly = by_file_year(screen_readings(observations)).groupBy(*SERIES_KEY, "year")
    return yearly.agg(F.avg("value").alias("mean"))


def compute_moving_means(observations: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute yearly means, a trailing mean over calendar years and the year-over-year change."""
    year_window = Window.partitionBy(*SERIES_KEY).orderBy("year")
    trailing_window = year_window.rangeBetween(1 - window_years, 0)
    previous_year_window = year_window.rangeBetween(-1, -1)
    return (
        by_file_year(temperatures(observations))
        .groupBy(*SERIES_KEY, "year")
        .agg(F.sum("value").alias("total"), F.count("*").alias("n"))
        .withColumn("year_mean", F.col("total") / F.col("n"))
        .withColumns(
            {
                "moving_mean": F.sum("total").over(trailing_window)
                / F.sum("n").over(trailing_window),
                "window_years": F.count("*").over(trailing_window).cast("int"),
                "change": F.col("year_mean")
                - F.max("year_mean").over(previous_year_window),
            }
        )
        .drop("total", "n")
    )


def station_trends(observations: DataFrame, min_years: int = 5) -> DataFrame:
    """Compute the least-squares and Theil-Sen slopes per decade for each series."""
    return (
        compute_annual_series(observations)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (F.regr_slope("mean", "year") * 10).alias("slope_per_decade"),
            F.collect_list(F.struct("year", "mean")).alias("points"),
        )
        .filter(F.col("n_years") >= max(min_years, 2))
        .withColumn("slopes", _sorted_slopes(F.col("points")))
        .withColumn("robust_slope_per_decade", _middle(F.col("slopes")) * 10)
        .drop("points", "slopes")
    )


def find_breakpoints(observations: DataFrame, min_segment_years: int = 3) -> DataFrame:
    """Find the highest-scoring mean shift in each series, breaking ties by earliest year."""
    series_window = Window.partitionBy(*SERIES_KEY)
    year_window = series_window.orderBy("year")
    n = F.col("n_years")
    k = F.col("n_early")
    early_sum = F.col("early_sum")
    return (
        compute_annual_series(observations)
        .withColumns(
            {
                "n_years": F.count("*").over(series_window).cast("int"),
                "sum": F.sum("mean").over(series_window),
                "n_early": F.row_number().over(year_window),
                "early_sum": F.sum("mean").over(year_window),
                "break_year": F.lead("year").over(year_window),
            }
        )
        .filter((k >= min_segment_years) & (n - k >= min_segment_years))
        .withColumn("shift", (F.col("sum") - early_sum) / (n - k) - early_sum / k)
        .withColumn("score", F.col("shift") ** 2 * k * (n - k) / n)
        .withColumn("best_score", F.max("score").over(series_window))
        .filter(F.col("score") >= F.col("best_score") - _SCORE_TOLERANCE)
        .groupBy(*SERIES_KEY)
        .agg(F.min(F.struct("n_years", "break_year", "shift", "score")).alias("cut"))
        .select(*SERIES_KEY, "cut.*")
    )


def _sorted_slopes(points: Column) -> Column:
    def compute_slopes_to(end: Column, index: Column) -> Column:
        return F.transform(
            F.slice(points, 1, index),
            lambda start: (end["mean"] - start["mean"]) / (end["year"] - start["year"]),
        )

    return F.sort_array(F.flatten(F.transform(points, compute_slopes_to)))


def _middle(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
