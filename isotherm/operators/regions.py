"""Aggregate station data by country and by latitude-longitude grid cell."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.climatology import monthly_anomalies
from isotherm.operators.daily import SERIES_KEY, filter_tmax
from isotherm.operators.proximity import located
from isotherm.operators.records import by_file_year, temperatures

UNKNOWN_COUNTRY = "unknown"


def compute_country_means(observations: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute two yearly means per country: weighted equally by reading and equally by station.

    Stations are pre-aggregated by id prefix to keep the join small.
    """
    by_prefix = (
        by_file_year(temperatures(observations))
        .groupBy(*SERIES_KEY, "year")
        .agg(
            F.sum("value").cast("double").alias("total"),
            F.count("*").alias("n_readings"),
        )
        .groupBy(F.substring("station_id", 1, 2).alias("prefix"), "year", "element")
        .agg(
            F.count("*").alias("n_stations"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("total").alias("total"),
            F.sum(F.col("total") / F.col("n_readings")).alias("total_of_means"),
        )
    )
    return (
        by_prefix.join(countries, F.col("prefix") == F.col("country_code"), "left")
        .fillna(UNKNOWN_COUNTRY, "country_code")
        .groupBy("country_code", "country_name", "year", "element")
        .agg(
            F.sum("n_stations").alias("n_stations"),
            F.sum("n_readings").alias("n_readings"),
            (F.sum("total") / F.sum("n_readings")).alias("reading_mean"),
            (F.sum("total_of_means") / F.sum("n_stations")).alias("station_mean"),
        )
    )


def compute_gridded_anomalies(
    observations: DataFrame, stations: DataFrame, cell_degrees: int = 5
) -> DataFrame:
    """Compute yearly TMAX anomalies per grid cell and their area-weighted global mean."""

    def floor_to_grid(degrees: Column) -> Column:
        return (F.floor(degrees / cell_degrees) * cell_degrees).cast("int")

    longitude = F.when(F.col("longitude") == 180, -180).otherwise(F.col("longitude"))
    station_cells = located(stations).select(
        "station_id",
        floor_to_grid(F.least("latitude", F.lit(89))).alias("cell_lat"),
        floor_to_grid(longitude).alias("cell_lon"),
    )
    year_window = Window.partitionBy("year")
    area = F.cos(F.radians(F.col("cell_lat") + cell_degrees / 2))
    global_anomaly = F.sum(F.col("cell_anomaly") * area).over(year_window) / F.sum(
        area
    ).over(year_window)
    return (
        monthly_anomalies(filter_tmax(observations))
        .groupBy("station_id", "year")
        .agg(
            (F.sum(F.col("anomaly") * F.col("n_days")) / F.sum("n_days")).alias(
                "anomaly"
            )
        )
        .join(station_cells, "station_id")
        .groupBy("year", "cell_lat", "cell_lon")
        .agg(F.count("*").alias("n_stations"), F.avg("anomaly").alias("cell_anomaly"))
        .withColumn("global_anomaly", global_anomaly)
    )
