"""Geospatial queries over stations: countries, grid cells, neighbours and sites."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import cross_check, neighbours, regions
from isotherm.plans import sql
from isotherm.sources.sizing import get_session_for_table
from isotherm.sources.tables import load_tables


def country_yearly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute reading-weighted and station-weighted yearly means per country."""
    return regions.compute_country_means(
        *load_tables(spark, tables, "observations", "countries")
    )


COUNTRY_YEARLY_MEANS_SQL = f"""
WITH {sql.READINGS}
SELECT coalesce(country_code, 'unknown') AS country_code, country_name, year, element,
       count(*) AS n_stations, sum(n)::BIGINT AS n_readings, sum(total) / sum(n) AS reading_mean,
       avg(total / n) AS station_mean
FROM (SELECT station_id, year, element, count(*) AS n, sum(value) AS total
      FROM readings GROUP BY ALL)
LEFT JOIN countries ON country_code = left(station_id, 2) GROUP BY ALL"""


def gridded_anomaly_series(spark: SparkSession, tables: str) -> DataFrame:
    """Compute yearly anomalies per five-degree grid cell and their area-weighted global mean."""
    return regions.compute_gridded_anomalies(
        *load_tables(spark, tables, "observations", "stations")
    )


GRIDDED_ANOMALY_SERIES_SQL = f"""
WITH {sql.DAILY_MAXIMA}, {sql.LOCATED},
cells AS (
    SELECT year, least(floor(latitude / 5) * 5, 85)::INT AS cell_lat,
           if(longitude = 180, -180, floor(longitude / 5) * 5)::INT AS cell_lon,
           count(*) AS n_stations, avg(anomaly) AS cell_anomaly
    FROM (SELECT station_id, year(obs_date)::INT AS year, avg(anomaly) AS anomaly
          FROM maxima GROUP BY ALL)
    JOIN located USING (station_id) GROUP BY ALL
)
SELECT *, sum(cell_anomaly * cos(radians(cell_lat + 2.5))) OVER (PARTITION BY year)
          / sum(cos(radians(cell_lat + 2.5))) OVER (PARTITION BY year) AS global_anomaly
FROM cells"""


def nearest_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Find each listed station's five nearest neighbours with temperature data within 100 km."""
    observations, stations = load_tables(spark, tables, "observations", "stations")
    return neighbours.find_nearest_reporting_stations(observations, stations)


NEAREST_STATIONS_SQL = f"""
WITH {sql.SCREENED}, {sql.DISTANCES}
SELECT station_id, (row_number() OVER (
           PARTITION BY station_id ORDER BY round(distance_km * 1000), neighbour_id))::INT AS place,
       neighbour_id, distance_km
FROM distances WHERE distance_km <= 100 AND neighbour_id IN (SELECT station_id FROM screened)
QUALIFY place <= 5"""


def neighbour_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find daily maxima more than ten degrees from the median of neighbours within 50 km."""
    spark = get_session_for_table(spark, tables, "observations")
    return cross_check.find_spatial_outliers(
        *load_tables(spark, tables, "observations", "stations")
    )


NEIGHBOUR_CHECK_SQL = f"""
WITH {sql.DAILY_MAXIMA}, {sql.DISTANCES},
near AS MATERIALIZED (FROM distances WHERE distance_km <= 50)
SELECT own.station_id, own.obs_date, own.tmax, count(*)::INT AS n_neighbours,
       median(other.tmax) AS neighbour_median
FROM maxima own JOIN near USING (station_id)
JOIN maxima other ON other.station_id = neighbour_id AND other.obs_date = own.obs_date
GROUP BY 1, 2, 3 HAVING n_neighbours >= 2 AND abs(own.tmax - neighbour_median) > 100"""


def neighbour_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the correlation of daily anomalies for station pairs within 50 km."""
    spark = get_session_for_table(spark, tables, "observations")
    observations, stations = load_tables(spark, tables, "observations", "stations")
    return neighbours.neighbour_correlations(observations, stations)


NEIGHBOUR_CORRELATIONS_SQL = f"""
WITH {sql.DAILY_MAXIMA}, {sql.DISTANCES},
near AS MATERIALIZED (FROM distances WHERE distance_km <= 50 AND station_id < neighbour_id)
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS n_days,
       CASE WHEN least(stddev_pop(a.anomaly), stddev_pop(b.anomaly)) > 1e-9
            THEN corr(a.anomaly, b.anomaly) END AS correlation
FROM maxima a JOIN near USING (station_id)
JOIN maxima b ON b.station_id = neighbour_id AND b.obs_date = a.obs_date
GROUP BY ALL HAVING n_days >= 100"""


def colocated_station_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group stations transitively linked within 1 km into sites and compute each site's means."""
    return neighbours.compute_site_means(
        *load_tables(spark, tables, "observations", "stations")
    )


COLOCATED_STATION_GROUPS_SQL = f"""
WITH RECURSIVE {sql.READINGS}, {sql.DISTANCES},
links AS MATERIALIZED (FROM distances WHERE distance_km <= 1),
reachable(station_id, member) AS (
    SELECT station_id, station_id FROM located
    UNION
    SELECT reachable.station_id, neighbour_id FROM reachable JOIN links ON links.station_id = member
),
sites AS (SELECT station_id, min(member) site_id, count(*) n_stations FROM reachable GROUP BY ALL)
FROM sites NATURAL LEFT JOIN (
    SELECT site_id, {sql.mean_aggs("site")} FROM readings JOIN sites USING (station_id) GROUP BY ALL)"""
