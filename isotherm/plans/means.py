"""Station means, summaries and series over the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs.reports import format_series_lines
from isotherm.operators import rendering, summaries
from isotherm.operators.records import by_file_year, parse_lines, temperatures
from isotherm.operators.summaries import STATION_YEAR_KEY
from isotherm.plans import sql
from isotherm.sources.reports import write_report
from isotherm.sources.scratch import materialize, create_scratch_folder
from isotherm.sources.tables import load_table, store_table


def temperature_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the TMIN and TMAX readings without their dates and flags."""
    return temperatures(_load_observations(spark, tables)).select(
        *STATION_YEAR_KEY, "element", "value"
    )


TEMPERATURE_READINGS_SQL = f"""
WITH {sql.READINGS} SELECT station_id, year, element, value FROM readings"""


def temperature_summary_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Convert each reading to the station-year summary schema."""
    return summaries.to_summary_rows(
        _load_observations(spark, tables), STATION_YEAR_KEY
    )


TEMPERATURE_SUMMARY_ROWS_SQL = f"""
WITH {sql.READINGS}
SELECT station_id, year,
       if(element = 'TMIN', value, 0) AS tmin_sum, (element = 'TMIN')::BIGINT AS tmin_count,
       if(element = 'TMAX', value, 0) AS tmax_sum, (element = 'TMAX')::BIGINT AS tmax_count
FROM readings"""


def station_year_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each element's sum and count per station and year."""
    return summaries.summarize(_load_observations(spark, tables), STATION_YEAR_KEY)


STATION_YEAR_SUMMARIES_SQL = f"""
WITH {sql.READINGS} SELECT station_id, year, {sql.SUMMARY} FROM readings GROUP BY ALL"""


def station_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's mean daily minimum and maximum temperature."""
    return summaries.station_means(_load_observations(spark, tables))


STATION_MEANS_SQL = f"""
WITH {sql.READINGS} SELECT station_id, {sql.mean_aggs()} FROM readings GROUP BY ALL"""


def merged_period_means(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up one stored summary table into yearly, decadal and all-time station means."""
    path = f"{create_scratch_folder(spark, 'periods')}/summaries"
    return summaries.compute_period_means(
        store_table(station_year_summaries(spark, tables), path)
    )


MERGED_PERIOD_MEANS_SQL = f"""
WITH {sql.READINGS}
SELECT station_id, period, {sql.SUMMARY}, {sql.mean_aggs()}
FROM readings, unnest([year::VARCHAR, (year // 10 * 10) || 's', 'all']) AS periods(period)
GROUP BY ALL"""


def yearly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute station-year means, both exact and truncated as in the series report."""
    totals = summaries.compute_yearly_totals(temperature_summary_rows(spark, tables))
    truncated_means = summaries.with_means(totals, truncate=True)
    return summaries.with_means(truncated_means, prefix="exact").drop(
        *summaries.SUMMARY_COLUMNS
    )


YEARLY_MEANS_SQL = f"""
WITH {sql.READINGS}
SELECT station_id, year, {sql.mean_aggs(truncate=True)}, {sql.mean_aggs("exact")}
FROM readings GROUP BY ALL"""


def station_series(spark: SparkSession, tables: str) -> DataFrame:
    """Collect each station's truncated annual means into an array sorted by year."""
    return summaries.station_series(
        summaries.yearly_means(_load_observations(spark, tables))
    )


STATION_SERIES_SQL = f"""
WITH {sql.READINGS}
SELECT station_id, list(struct_pack(year, mean_tmin, mean_tmax) ORDER BY year) AS series
FROM (SELECT station_id, year, {sql.mean_aggs(truncate=True)} FROM readings GROUP BY ALL)
GROUP BY ALL"""


def means_report(spark: SparkSession, tables: str) -> DataFrame:
    """Render the station means report lines from the typed table."""
    return rendering.means_report(station_means(spark, tables))


MEANS_REPORT_SQL = f"WITH {sql.READINGS} {sql.means_report_lines('readings')}"


def series_report(spark: SparkSession, tables: str) -> DataFrame:
    """Render the station series report lines from the typed table, in the established format."""
    return rendering.series_report(station_series(spark, tables))


SERIES_REPORT_SQL = f"WITH {sql.READINGS} {sql.series_report_lines('readings')}"


def exact_series_report(spark: SparkSession, tables: str) -> DataFrame:
    """Overwrite the published series report with exact means, using ``NULL`` for missing ones."""
    totals = materialize(
        summaries.compute_yearly_totals(temperature_summary_rows(spark, tables))
    )
    output_path = f"{create_scratch_folder(spark, 'exact-series')}/report"
    write_report(format_series_lines(totals), output_path)
    exact_lines = format_series_lines(totals, truncate=False, zero_fill_last=False)
    write_report(exact_lines, output_path, replace=True)
    # IDs in the table may contain commas or line breaks, so don't read the report files back.
    return exact_lines


EXACT_SERIES_REPORT_SQL = f"""
WITH {sql.READINGS} {sql.series_report_lines("readings", truncate=False, last_missing="NULL")}"""


def all_sources_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute station means and per-source counts over raw lines, the typed table and the feed."""
    feed = temperatures(load_table(spark, tables, "feed_reports"))
    return summaries.compute_pooled_means(
        {
            "archive": parse_lines(load_table(spark, tables, "archive_lines")),
            "table": _load_observations(spark, tables),
            "feed": feed.select(
                "report_id", "station_id", "element", "value"
            ).distinct(),
        }
    )


ALL_SOURCES_MEANS_SQL = f"""
WITH {sql.PARSED_LINES}, {sql.READINGS}, {sql.REPORTS}
SELECT station_id, count(*) FILTER (source = 'archive') AS n_archive,
       count(*) FILTER (source = 'table') AS n_table,
       count(*) FILTER (source = 'feed') AS n_feed, {sql.mean_aggs()}
FROM (SELECT 'archive' AS source, station_id, element, value FROM line_readings
      UNION ALL SELECT 'table', station_id, element, value FROM readings
      UNION ALL SELECT 'feed', station_id, element, value FROM feed_readings)
GROUP BY ALL"""


def _load_observations(spark: SparkSession, tables: str) -> DataFrame:
    return by_file_year(load_table(spark, tables, "observations"))
