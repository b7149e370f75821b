"""Data quality checks that detect suspect readings and measure their effect on the means."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.readings import is_measured, is_valid_temperature
from isotherm.operators.daily import (
    SERIES_KEY,
    series_date_window,
    get_daily_series,
    filter_dated,
    build_monthly_arrays,
    filter_tmax,
    run_extent_aggs,
    run_id,
    explode_monthly_arrays,
    with_monthly_totals,
)
from isotherm.operators.layout import with_group_totals
from isotherm.operators.records import temperatures
from isotherm.operators.revisions import READING_KEY
from isotherm.sources.scratch import broadcast_if_small, materialize

STUCK_DAYS = 5
SPIKE_JUMP = 250
OUTLIER_Z_SCORE = 4.0
OUTLIER_VALUES = 30
COPIED_DAYS = 20
BUSY_STATION_ROWS = 500_000


def deduplicate(observations: DataFrame) -> DataFrame:
    """Keep one measured observation per station, day and element, with duplicate statistics.

    Unflagged rows take priority, then the most frequent value, then the lowest value and flags,
    so the result never depends on row order.

    Most stations are shuffled once, by station id. Skewed stations, with too many rows for one
    task, are instead pre-aggregated before the shuffle and distributed across all tasks.
    """
    measured = filter_dated(observations).filter(
        F.col("element").isNotNull() & is_measured()
    )
    counts = observations.groupBy("station_id").count()
    skewed_keys = broadcast_if_small(counts.filter(F.col("count") > BUSY_STATION_ROWS))
    non_skewed = measured.join(skewed_keys, "station_id", "left_anti").repartition(
        "station_id"
    )
    return _select_preferred_readings(non_skewed).union(
        _select_preferred_readings(
            measured.join(skewed_keys, "station_id", "left_semi")
        )
    )


def _select_preferred_readings(measured: DataFrame) -> DataFrame:
    flags = F.struct(F.col("q_flag").isNotNull().alias("flagged"), "q_flag", "s_flag")
    negated_count = -F.col("n_rows")
    sort_key = F.struct(
        "flags.flagged", negated_count, "value", "flags.q_flag", "flags.s_flag"
    )
    return (
        measured.groupBy(*READING_KEY, "value")
        .agg(F.count("*").alias("n_rows"), F.min(flags).alias("flags"))
        .groupBy(READING_KEY)
        .agg(
            F.min(sort_key).alias("chosen"),
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_values"),
        )
        .select(
            *READING_KEY,
            "chosen.value",
            "chosen.q_flag",
            "chosen.s_flag",
            "n_rows",
            "n_values",
            F.col("chosen.flagged").alias("all_flagged"),
        )
    )


def compute_screened_means(observations: DataFrame) -> DataFrame:
    """Compute means per station and element, with and without sentinel and flagged readings."""
    return (
        temperatures(observations)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(~is_measured()).alias("n_sentinel"),
            F.count_if(is_measured() & F.col("q_flag").isNotNull()).alias("n_flagged"),
            F.avg("value").alias("raw_mean"),
            F.avg(F.when(is_valid_temperature(), F.col("value"))).alias(
                "screened_mean"
            ),
        )
    )


def find_stuck_runs(observations: DataFrame, min_days: int = STUCK_DAYS) -> DataFrame:
    """Find runs of identical values on at least ``min_days`` consecutive days (minimum two)."""
    is_consecutive = F.lag("obs_date").over(series_date_window()) == F.date_sub(
        "obs_date", 1
    )
    return (
        get_daily_series(observations)
        .withColumn(
            "repeats",
            is_consecutive
            & (F.lag("value").over(series_date_window()) == F.col("value")),
        )
        .filter("repeats")
        .withColumn("run", run_id())
        .groupBy(*SERIES_KEY, "run", "value")
        .agg(*run_extent_aggs())
        .withColumns(
            {"start_date": F.date_sub("start_date", 1), "n_days": F.col("n_days") + 1}
        )
        .filter(F.col("n_days") >= min_days)
        .select(*SERIES_KEY, "start_date", "end_date", "n_days", "value")
    )


def find_spikes(observations: DataFrame, min_jump: int = SPIKE_JUMP) -> DataFrame:
    """Find days at least ``min_jump`` above (a spike) or below (a dip) both adjacent days."""
    return with_spike_kind(get_daily_series(observations), min_jump).filter(
        F.isnotnull("kind")
    )


def with_spike_kind(days: DataFrame, min_jump: int = SPIKE_JUMP) -> DataFrame:
    """Add ``previous_value``, ``next_value`` and a ``kind`` column that labels spikes and dips."""
    window = series_date_window()
    has_adjacent_days = (
        F.datediff(F.lead("obs_date").over(window), F.lag("obs_date").over(window)) == 2
    )
    adjacent_values = {
        "previous_value": F.lag("value").over(window),
        "next_value": F.lead("value").over(window),
    }
    value = F.col("value").cast("double")
    is_spike = value - F.greatest(*adjacent_values) >= min_jump
    is_dip = F.least(*adjacent_values) - value >= min_jump
    kind = F.when(F.col("enclosed"), F.when(is_spike, "spike").when(is_dip, "dip"))
    with_adjacent = days.withColumns({**adjacent_values, "enclosed": has_adjacent_days})
    return with_adjacent.withColumn("kind", kind).drop("enclosed")


def climatological_outliers(
    observations: DataFrame,
    max_z_score: float = OUTLIER_Z_SCORE,
    min_values: int = OUTLIER_VALUES,
) -> DataFrame:
    """Find daily values beyond ``max_z_score`` for their station, element and calendar month."""
    monthly_arrays = with_monthly_stats(build_monthly_arrays(observations), min_values)
    return (
        explode_monthly_arrays(monthly_arrays.filter(F.isnotnull("deviation")))
        .select(
            *SERIES_KEY, "obs_date", "value", "month_mean", z_score().alias("z_score")
        )
        .filter(F.abs("z_score") > max_z_score)
    )


def with_monthly_stats(
    monthly_arrays: DataFrame, min_values: int = OUTLIER_VALUES
) -> DataFrame:
    """Add each calendar month's ``month_mean`` and, given enough values, standard ``deviation``."""
    month_window = Window.partitionBy(*SERIES_KEY, "month")
    n_values = F.col("n_values")
    mean = F.col("month_mean")
    sum_squares = F.aggregate(
        F.array_compact("days"), F.lit(0.0), lambda acc, x: acc + (x - mean) ** 2
    )
    total_sum_squares = F.sum(F.when(n_values >= min_values, sum_squares)).over(
        month_window
    )
    variance = F.try_divide(total_sum_squares, n_values - 1)
    return (
        with_monthly_totals(monthly_arrays)
        .withColumn("month", F.month("month_start"))
        .withColumn("n_values", F.sum("n_days").over(month_window))
        .withColumn("month_mean", F.sum("total").over(month_window) / n_values)
        .withColumn("deviation", F.sqrt(variance))
    )


def z_score() -> Column:
    """Return a daily value's z-score, using the columns added by :func:`with_monthly_stats`."""
    return F.try_divide(F.col("value") - F.col("month_mean"), "deviation")


def find_copied_months(
    observations: DataFrame, min_days: int = COPIED_DAYS
) -> DataFrame:
    """Find duplicate months of daily maxima, each with a reference to its earliest occurrence.

    Months are grouped by their values to avoid pairwise comparison.
    """
    monthly_arrays = with_monthly_totals(
        build_monthly_arrays(filter_tmax(observations))
    )
    months = materialize(
        monthly_arrays.filter(F.col("n_days") >= min_days).drop("element", "total")
    )
    month_key = F.struct("month_start", "station_id")
    return (
        with_group_totals(
            months,
            ["days"],
            month_key,
            n_copies=(F.sum, F.lit(1)),
            first=(F.min, month_key),
        )
        .filter(F.col("n_copies") > 1)
        .select(
            "station_id",
            "month_start",
            F.col("n_days").cast("int"),
            "n_copies",
            F.col("first.station_id").alias("first_station_id"),
            F.col("first.month_start").alias("first_month"),
        )
    )
