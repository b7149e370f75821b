"""Station climatologies by month, season and day of year, and anomalies relative to them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions import dates
from isotherm.operators.daily import (
    SERIES_KEY,
    pivot_daily_values,
    get_daily_series,
    get_daily_values,
    filter_dated,
    compute_monthly_totals,
)
from isotherm.operators.summaries import (
    finalize_means_with_counts,
    summary_aggs,
    to_summary_rows,
)

# Thresholds for the standard climate indices, in tenths of a degree Celsius.
FREEZING_POINT = 0
SUMMER_DAY_THRESHOLD = 250
TROPICAL_NIGHT_THRESHOLD = 200
DEGREE_DAY_BASE = 180


def monthly_baseline() -> Column:
    """Return the mean daily value per series and calendar month, windowed over monthly totals."""
    month_window = Window.partitionBy(*SERIES_KEY, "month")
    return F.sum("total").over(month_window) / F.sum("n_days").over(month_window)


def monthly_anomalies(observations: DataFrame) -> DataFrame:
    """Compute monthly means and their anomalies from the station's calendar-month baseline."""
    return (
        compute_monthly_totals(observations)
        .withColumns(
            {
                "month_mean": F.col("total") / F.col("n_days"),
                "baseline": monthly_baseline(),
            }
        )
        .withColumn("anomaly", F.col("month_mean") - F.col("baseline"))
        .drop("total")
    )


def seasonal_means(observations: DataFrame) -> DataFrame:
    """Compute means of all dated readings per station and three-month season."""
    obs_date = F.col("obs_date")
    month_bit = F.call_function("shiftleft", F.lit(1), F.month(obs_date))
    return finalize_means_with_counts(
        to_summary_rows(filter_dated(observations), ("station_id", "obs_date"))
        .groupBy(
            "station_id",
            dates.season_year(obs_date).alias("season_year"),
            dates.season(obs_date).alias("season"),
        )
        .agg(F.bit_count(F.bit_or(month_bit)).alias("n_months"), *summary_aggs())
    )


def daily_normals(
    observations: DataFrame, half_window_days: int = 7, min_values: int = 10
) -> DataFrame:
    """Compute the mean daily value in a window centred on each day of year, pooling all years.

    To avoid replicating a value into every window that contains it, the value is added on the day
    it enters the sliding window and subtracted when it exits. A running sum gives the window totals.
    """
    n_days = dates.DAYS_IN_COMMON_YEAR
    entry_day = F.pmod(F.col("number") - half_window_days - 1, n_days) + 1
    exit_day = F.pmod(F.col("number") + half_window_days, n_days) + 1
    wraparound_day = F.when(entry_day >= exit_day, 1)
    sign = F.when(F.col("kind") == 0, -1).otherwise(1)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("since")
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        get_daily_series(observations)
        .filter(~dates.is_leap_day(F.col("obs_date")))
        .withColumn("number", dates.day_of_common_year(F.col("obs_date")))
        .select(
            "*",
            F.posexplode(F.array(exit_day, entry_day, wraparound_day)).alias(
                "kind", "since"
            ),
        )
        .filter(F.col("since").isNotNull())
        .groupBy(*SERIES_KEY, "since")
        .agg(F.sum(sign).alias("n"), F.sum(sign * F.col("value")).alias("total"))
        .withColumns(
            {
                "n_values": F.sum("n").over(running_window),
                "total": F.sum("total").over(running_window),
                "until": F.lead("since", default=n_days + 1).over(series_window) - 1,
            }
        )
        .filter(F.col("n_values") >= max(min_values, 1))
        .select(
            *SERIES_KEY,
            F.explode(F.sequence("since", "until")).alias("day_of_year"),
            "n_values",
            (F.col("total") / F.col("n_values")).alias("normal"),
        )
    )


def compute_climate_indices(observations: DataFrame) -> DataFrame:
    """Compute frost, ice and summer days, tropical nights and degree days per station and year."""
    tmin, tmax = F.col("tmin"), F.col("tmax")
    # Work in twentieths of a degree so the sums stay integers until the final division.
    diff_from_base = tmin + tmax - 2 * DEGREE_DAY_BASE
    count_conditions = {
        "frost_days": tmin < FREEZING_POINT,
        "ice_days": tmax < FREEZING_POINT,
        "summer_days": tmax > SUMMER_DAY_THRESHOLD,
        "tropical_nights": tmin > TROPICAL_NIGHT_THRESHOLD,
        "paired_days": diff_from_base.isNotNull(),
    }
    return (
        pivot_daily_values(observations)
        .groupBy("station_id", F.year("obs_date").alias("year"))
        .agg(
            *(
                F.count_if(condition).cast("int").alias(name)
                for name, condition in count_conditions.items()
            ),
            (F.sum(F.greatest(-diff_from_base, F.lit(0))) / 20).alias(
                "heating_degree_days"
            ),
            (F.sum(F.greatest(diff_from_base, F.lit(0))) / 20).alias(
                "cooling_degree_days"
            ),
        )
    )


def compute_period_change(
    observations: DataFrame, early: tuple[int, int], late: tuple[int, int]
) -> DataFrame:
    """Compute the change in mean between two year ranges, using calendar months present in both."""

    def in_period(period: tuple[int, int]) -> Column:
        return F.col("obs_date").between(
            f"{period[0]:04d}-01-01", f"{period[1]:04d}-12-31"
        )

    def period_mean(period: tuple[int, int]) -> Column:
        return F.avg(F.when(in_period(period), F.col("value")))

    return (
        get_daily_values(observations.filter(in_period(early) | in_period(late)))
        .groupBy(*SERIES_KEY, F.month("obs_date"))
        .agg(period_mean(early).alias("early"), period_mean(late).alias("late"))
        .dropna(subset=["early", "late"])
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").cast("int").alias("n_months"),
            F.avg("early").alias("early_mean"),
            F.avg("late").alias("late_mean"),
        )
        .withColumn("change", F.col("late_mean") - F.col("early_mean"))
    )
