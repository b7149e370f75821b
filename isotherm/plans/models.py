"""Models fitted to the typed observation table."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from isotherm.models import (
    clusters,
    flags,
    forecast,
    homogenization,
    reconstruction,
    sites,
)
from isotherm.models.year_effects import network_series
from isotherm.sources.sizing import get_session_for_table
from isotherm.sources.tables import load_table, load_tables

# Supervised models are trained on data before this date and tested on the rest.
TEST_FROM = dt.date(1991, 1, 1)


def network_year_effects(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate a network-wide annual series, adjusted for changes in station coverage."""
    return network_series(load_table(spark, tables, "observations"))


def climate_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster stations into five climate types by their annual cycle of maximum temperature."""
    spark = get_session_for_table(spark, tables, "observations")
    return clusters.climate_clusters(load_table(spark, tables, "observations"))


def next_day_tmax_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Return next-day TMAX forecasts and observed values from 1991 onward."""
    spark = get_session_for_table(spark, tables, "observations")
    return forecast.forecast_maxima(
        load_table(spark, tables, "observations"), TEST_FROM
    )


def quality_flag_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Score temperatures from 1991 onward for quality issues, alongside the supplier's flags."""
    spark = get_session_for_table(spark, tables, "observations")
    return flags.score_readings(load_table(spark, tables, "observations"), TEST_FROM)


def site_temperature_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predict monthly mean TMAX from location and elevation for stations with coordinates."""
    spark = get_session_for_table(spark, tables, "observations")
    return sites.predict_site_temperatures(
        *load_tables(spark, tables, "observations", "stations")
    )


def homogenized_series(spark: SparkSession, tables: str) -> DataFrame:
    """Homogenize annual series by removing level shifts relative to neighbouring stations."""
    spark = get_session_for_table(spark, tables, "observations")
    return homogenization.homogenize(
        *load_tables(spark, tables, "observations", "stations")
    )


def reconstructed_monthly_series(spark: SparkSession, tables: str) -> DataFrame:
    """Fill gaps in monthly series from network anomalies, with uncertainty estimates."""
    spark = get_session_for_table(spark, tables, "observations")
    observations, stations = load_tables(spark, tables, "observations", "stations")
    return reconstruction.reconstruct_months(observations, stations)
