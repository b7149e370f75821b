"""Deduplicate temperatures to one per station, element and day for all date-based operators.

The daily value is the highest screened TMAX or the lowest screened TMIN for that date, so
duplicate rows have no effect. After this step a series has at most one row per date, regardless
of input volume, so windows over a station's days are safe from data skew.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions.readings import TMAX, TMIN, when_element
from isotherm.operators.layout import cluster_sorted
from isotherm.operators.records import screen_readings

SERIES_KEY = ("station_id", "element")


def filter_dated(observations: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``obs_date``."""
    return observations.filter(F.col("obs_date").isNotNull())


def build_monthly_arrays(observations: DataFrame) -> DataFrame:
    """Daily values as ``station_id, element, month_start, days``, with 31 nullable ``days``.

    Aggregating into one row per month shuffles up to 31 times fewer rows than one per day, and
    it keeps a month's days together, so that later aggregations shrink before their shuffle too.
    """
    # Flipping all bits of a TMIN reverses its sort order, so one max per day handles both elements.
    # Keep this expression small: the JVM does not JIT-compile very long methods.
    day_exprs = ", ".join(
        f"max(if(day = {day}, value ^ flip, null)) ^ flip" for day in range(1, 32)
    )
    return (
        filter_dated(screen_readings(observations))
        .withColumns(
            {
                "month_start": F.trunc("obs_date", "month"),
                "day": F.dayofmonth("obs_date"),
                "flip": when_element(TMIN, F.lit(-1)).otherwise(0).cast("bigint"),
            }
        )
        .groupBy(*SERIES_KEY, "month_start", "flip")
        .agg(F.expr(f"array({day_exprs})").alias("days"))
        .drop("flip")
    )


def explode_monthly_arrays(monthly_arrays: DataFrame) -> DataFrame:
    """Explode ``days`` into one row per non-null ``value``, adding ``offset`` and ``obs_date``."""
    return (
        monthly_arrays.select("*", F.posexplode("days").alias("offset", "value"))
        .filter(F.col("value").isNotNull())
        .withColumn("obs_date", F.date_add("month_start", "offset"))
    )


def with_monthly_totals(monthly_arrays: DataFrame) -> DataFrame:
    """Add the count (``n_days``) and sum (``total``) of each month's non-null values."""
    values = F.array_compact("days")
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, value: acc + value)
    return monthly_arrays.withColumns(
        {"n_days": F.size(values).cast("bigint"), "total": total}
    )


def get_daily_values(observations: DataFrame) -> DataFrame:
    """Daily values as ``station_id, element, obs_date, value``."""
    return explode_monthly_arrays(build_monthly_arrays(observations)).select(
        *SERIES_KEY, "obs_date", "value"
    )


def get_daily_series(observations: DataFrame) -> DataFrame:
    """Return the rows of :func:`get_daily_values`, partitioned and sorted for series windows.

    The data is shuffled and sorted as monthly arrays, which makes downstream windows cheap.
    """
    monthly_arrays = cluster_sorted(
        build_monthly_arrays(observations), SERIES_KEY, ("month_start",)
    )
    return explode_monthly_arrays(monthly_arrays).select(
        *SERIES_KEY, "obs_date", "value"
    )


def filter_tmax(observations: DataFrame) -> DataFrame:
    """Return the TMAX rows."""
    return observations.filter(F.col("element") == TMAX)


def compute_monthly_totals(observations: DataFrame) -> DataFrame:
    """The daily values' number and sum: ``station_id, element, year, month, n_days, total``."""
    return with_monthly_totals(build_monthly_arrays(observations)).select(
        *SERIES_KEY,
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "n_days",
        "total",
    )


def pivot_daily_values(observations: DataFrame) -> DataFrame:
    """Pivot daily values to ``station_id, obs_date, tmin, tmax``, with nulls where missing."""
    return (
        filter_dated(screen_readings(observations))
        .groupBy("station_id", "obs_date")
        .agg(
            F.min(when_element(TMIN)).alias("tmin"),
            F.max(when_element(TMAX)).alias("tmax"),
        )
    )


def daily_min_max(observations: DataFrame) -> DataFrame:
    """Return TMIN and TMAX per station-day, with their range, midpoint and an ``inverted`` flag."""
    tmin, tmax = F.col("tmin"), F.col("tmax")
    return pivot_daily_values(observations).withColumns(
        {
            "daily_range": tmax - tmin,
            "midpoint": tmin / 2 + tmax / 2,
            "inverted": tmin > tmax,
        }
    )


def fill_short_gaps(observations: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return daily values with gaps of up to ``max_gap_days`` filled by linear interpolation."""
    days_to_next = F.col("distance")
    step = F.col("step")
    n_filled = F.when(days_to_next <= max_gap_days + 1, days_to_next - 1).otherwise(0)
    delta = (F.col("next_value").cast("double") - F.col("value")) * step / days_to_next
    return (
        get_daily_series(observations)
        .withColumns(
            {
                "distance": F.datediff(
                    F.lead("obs_date").over(series_date_window()), "obs_date"
                ),
                "next_value": F.lead("value").over(series_date_window()),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), n_filled)))
        .select(
            *SERIES_KEY,
            F.date_add("obs_date", step).alias("obs_date"),
            (F.col("value") + F.when(step > 0, delta).otherwise(0.0)).alias("value"),
            (step > 0).alias("filled"),
        )
    )


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("obs_date")


def run_id() -> Column:
    """Return an ID for each run of consecutive dates within a series (gaps and islands)."""
    return F.unix_date("obs_date") - F.row_number().over(series_date_window())


def run_extent_aggs() -> list[Column]:
    """Return the ``start_date, end_date, n_days`` aggregates for a run of consecutive days."""
    return [
        F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"),
        F.count("*").cast("int").alias("n_days"),
    ]
