"""Approximate and robust statistics of the typed observation table."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import clipping, sampling, sketches
from isotherm.plans import sql
from isotherm.sources.scratch import create_scratch_folder
from isotherm.sources.tables import load_table, store_table


def approx_temperature_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate yearly temperature percentiles across all stations."""
    return sketches.compute_yearly_percentiles(
        load_table(spark, tables, "observations")
    )


def approx_active_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of active stations per period from stored yearly sketches."""
    yearly_sketches = sketches.build_network_sketches(
        load_table(spark, tables, "observations")
    )
    stored_sketches = store_table(
        yearly_sketches, f"{create_scratch_folder(spark, 'network')}/sketches"
    )
    return sketches.estimate_network_size(stored_sketches)


def sampled_station_means(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate station means from a stored sample of 200 readings per station and element."""
    sample = sampling.sample_readings(load_table(spark, tables, "observations"))
    return sampling.compute_sample_means(
        store_table(sample, f"{create_scratch_folder(spark, 'sample')}/readings")
    )


def clipped_station_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute station means after removing outliers with iterative three-sigma clipping."""
    return clipping.compute_sigma_clipped_means(
        load_table(spark, tables, "observations")
    )


CLIPPED_STATION_MEANS_SQL = f"""
WITH RECURSIVE {sql.READINGS},
passes AS (
    SELECT station_id, element, count(*) AS n, list(value) AS kept, 0 AS n_rounds
    FROM readings GROUP BY station_id, element
    UNION ALL
    SELECT station_id, element, n, [v FOR v IN kept IF abs(v - mean) <= reach] AS survivors,
           n_rounds + 1
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_pop(kept) + 1e-6 AS reach FROM passes)
    WHERE len(survivors) < len(kept)
)
SELECT station_id, element, len(kept) AS n_kept, n - len(kept) AS n_dropped, n_rounds,
       list_avg(kept) AS clipped_mean
FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY station_id, element)"""
