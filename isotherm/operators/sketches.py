"""Approximate percentiles and distinct counts using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.dates import period_labels
from isotherm.operators.records import by_file_year, screen_readings, temperatures

# 2^14 HyperLogLog registers take 16 KB and give a standard error of 0.8%.
LOG2_REGISTERS = 14


def compute_yearly_percentiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (1, 10, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of screened values per year and element (rank error ``1/accuracy``)."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        by_file_year(screen_readings(observations))
        .groupBy("year", "element")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("value", quantiles, accuracy).alias("estimates"),
        )
        .withColumns(
            {f"p{p:02d}": F.get("estimates", i) for i, p in enumerate(percentiles)}
        )
        .drop("estimates")
    )


def build_network_sketches(observations: DataFrame) -> DataFrame:
    """Compute each year's reading count and HyperLogLog sketches of stations and station-days."""
    # Hash the ids first: sketches ignore the empty string, which is a valid station id.
    station_day = F.when(
        F.col("obs_date").isNotNull(), F.xxhash64("station_id", "obs_date")
    )
    return (
        by_file_year(temperatures(observations))
        .groupBy("year")
        .agg(
            F.count("*").alias("n_readings"),
            F.hll_sketch_agg(F.xxhash64("station_id"), LOG2_REGISTERS).alias(
                "stations"
            ),
            F.hll_sketch_agg(station_day, LOG2_REGISTERS).alias("station_days"),
        )
    )


def estimate_network_size(sketches: DataFrame) -> DataFrame:
    """Merge yearly sketches into estimates per year, per decade and over all years."""
    return (
        sketches.withColumn("period", F.explode(period_labels(F.col("year"))))
        .groupBy("period")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"),
            F.hll_sketch_estimate(F.hll_union_agg("station_days")).alias(
                "approx_station_days"
            ),
        )
    )
