"""Fixed-size random sampling of each station's readings, for quick exploration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.daily import SERIES_KEY
from isotherm.operators.records import screen_readings

_READING_COLUMNS = (*SERIES_KEY, "obs_date", "value")


def sample_readings(
    observations: DataFrame, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` screened readings per station and element, without replacement.

    Each reading gets an exponentially distributed sort key, and the smallest keys are kept. Keys
    come from content hashes, so the sample does not depend on row order, partitioning or task
    retries. Duplicate rows are counted first and generate only their ``size`` smallest keys. Each
    sampled row includes ``n_values``, the population size of its series.
    """
    readings = screen_readings(observations)
    sample_window = Window.partitionBy(*SERIES_KEY).orderBy("wait", "obs_date", "value")
    sample = (
        readings.groupBy(*_READING_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .withColumn("lot", F.xxhash64(F.lit(seed), *_READING_COLUMNS))
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(size))))
        )
        .select(*_READING_COLUMNS, _exponential_draw(size).alias("wait"))
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= size)
        .select(*_READING_COLUMNS)
    )
    population_sizes = readings.groupBy(*SERIES_KEY).agg(F.count("*").alias("n_values"))
    return sample.join(population_sizes, list(SERIES_KEY))


def compute_sample_means(sample: DataFrame) -> DataFrame:
    """Compute the sample size and sample mean of each series."""
    return sample.groupBy(*SERIES_KEY, "n_values").agg(
        F.count("*").alias("n_sampled"), F.avg("value").alias("sample_mean")
    )


def _exponential_draw(size: int) -> Column:
    """Return an exponentially distributed sort key for each ``copy`` of a row.

    With more than ``size`` copies, only the smallest order statistics are needed. The gap between
    consecutive ones is itself exponential, divided by the number of remaining copies.
    """

    def draw(copy_index: Column) -> Column:
        return -F.ln(
            (F.shiftrightunsigned(F.xxhash64("lot", copy_index), 11) + 1) / 2.0**53
        )

    def next_order_statistic(acc: Column, copy_index: Column) -> Column:
        return acc + draw(copy_index) / (F.col("copies") - copy_index + 1)

    order_statistic = F.aggregate(
        F.sequence(F.lit(1), "copy"), F.lit(0.0), next_order_statistic
    )
    return F.when(F.col("copies") <= size, draw(F.col("copy"))).otherwise(
        order_statistic
    )
