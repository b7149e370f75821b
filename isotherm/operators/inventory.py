"""Inventory and completeness checks for the archive.

Distinct days are counted with bitmaps: each block of consecutive dates is one integer, merged with
bitwise OR. A station's days are therefore shuffled as a few rows, regardless of duplicates.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.dates import days_in_year
from isotherm.functions.readings import (
    TMAX,
    TMIN,
    is_measured,
    is_reading,
    when_element,
)
from isotherm.operators.daily import filter_dated
from isotherm.operators.records import screen_readings
from isotherm.sources.scratch import materialize


def element_inventory(observations: DataFrame) -> DataFrame:
    """Summarize year and day coverage and data quality counts per station and element."""
    epoch_day = F.unix_date("obs_date")
    quality_checks = {
        "n_missing": ~is_measured(),
        "n_flagged": F.col("q_flag").isNotNull(),
        "n_undated": F.col("obs_date").isNull(),
        "n_misfiled": F.year("obs_date") != F.col("file_year"),
    }
    key = ("station_id", "element")
    block_window = Window.partitionBy(*key, "block")
    # A block can span several file years, so count its days only under the earliest one.
    days_in_block = F.when(
        F.col("file_year") == F.min("file_year").over(block_window),
        F.bit_count(F.bit_or("days").over(block_window)),
    )
    return (
        observations.filter(F.col("element").isNotNull())
        .groupBy(*key, "file_year", F.shiftright(epoch_day, 6).alias("block"))
        .agg(
            F.bit_or(_bit_mask(epoch_day.bitwiseAND(63))).alias("days"),
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
        .repartition(*key)
        .withColumn("n_days", F.coalesce(days_in_block, F.lit(0)))
        .groupBy(*key)
        .agg(
            F.min("file_year").alias("first_year"),
            F.max("file_year").alias("last_year"),
            F.count_distinct("file_year").alias("n_years"),
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_days", *quality_checks)
            ),
        )
    )


def check_register(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Reconcile station IDs between the observations and the station register.

    Returns every ID from either side with its status and, if unlisted, its likely registered ID.
    """
    canonical_id = F.translate(F.trim("station_id"), ascii_lowercase, ascii_uppercase)
    observation_counts = observations.groupBy("station_id").agg(
        F.count("*").alias("n_rows"), F.count_if(is_reading()).alias("n_readings")
    )
    id_lookup = stations.groupBy(canonical_id.alias("canonical")).agg(
        F.min("station_id").alias("likely_id")
    )
    listed_ids = stations.select("station_id", F.lit(True).alias("listed"))
    is_unlisted = F.col("listed").isNull()
    status = (
        F.when(is_unlisted, "unlisted")
        .when(F.col("n_rows") == 0, "silent")
        .when(F.col("n_readings") == 0, "no_temperature")
        .otherwise("ok")
    )
    return (
        observation_counts.join(listed_ids, "station_id", "full")
        .fillna(0, ["n_rows", "n_readings"])
        .withColumn("canonical", canonical_id)
        .join(id_lookup, "canonical", "left")
        .select(
            "station_id",
            status.alias("status"),
            "n_rows",
            "n_readings",
            F.when(is_unlisted, F.col("likely_id")).alias("likely_id"),
        )
    )


def compute_yearly_completeness(observations: DataFrame) -> DataFrame:
    """Count the days and months with data per station and year.

    Empty years within a station's period of record are included, unless no station reported that
    year, which is treated as a gap in the archive.
    """
    day_bit = _bit_mask(F.dayofmonth("obs_date"))
    yearly_counts = materialize(
        filter_dated(screen_readings(observations))
        .groupBy("station_id", F.trunc("obs_date", "month").alias("month_start"))
        .agg(
            F.bit_or(when_element(TMIN, day_bit)).alias("tmin"),
            F.bit_or(when_element(TMAX, day_bit)).alias("tmax"),
        )
        .groupBy("station_id", F.year("month_start").alias("year"))
        .agg(
            F.sum(F.bit_count("tmin")).alias("tmin_days"),
            F.sum(F.bit_count("tmax")).alias("tmax_days"),
            F.sum(F.bit_count(F.col("tmin").bitwiseAND(F.col("tmax")))).alias(
                "both_days"
            ),
            F.count("*").alias("n_months"),
        )
    )
    archive_years = yearly_counts.agg(F.collect_set("year")).scalar()
    expected_years = (
        yearly_counts.groupBy("station_id")
        .agg(F.sequence(F.min("year"), F.max("year")).alias("span"))
        .select("station_id", F.array_intersect("span", archive_years).alias("years"))
        .select("station_id", F.explode("years").alias("year"))
    )
    return (
        expected_years.join(yearly_counts, ["station_id", "year"], "left")
        .fillna(0, ["tmin_days", "tmax_days", "both_days", "n_months"])
        .withColumn("coverage", F.col("both_days") / days_in_year(F.col("year")))
    )


def reporting_gaps(observations: DataFrame, min_days: int = 30) -> DataFrame:
    """Find gaps of at least ``min_days`` days between a station's screened temperature readings.

    Such a gap cannot fall between two readings in the same block of ``min_days`` dates, so only
    the first and last report dates of each block are shuffled.
    """
    station_window = Window.partitionBy("station_id").orderBy("block")
    return (
        filter_dated(screen_readings(observations))
        .groupBy(
            "station_id", F.floor(F.unix_date("obs_date") / min_days).alias("block")
        )
        .agg(
            F.min("obs_date").alias("first_report"),
            F.max("obs_date").alias("last_report"),
        )
        .select(
            "station_id",
            F.date_add("last_report", 1).alias("gap_start"),
            F.date_sub(F.lead("first_report").over(station_window), 1).alias("gap_end"),
        )
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("missing_days") >= min_days)
    )


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
