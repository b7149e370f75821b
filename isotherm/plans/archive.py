"""Jobs over the raw archive. Those that read text files first unpack ``archive_lines``."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.parsing import percent_decode
from isotherm.jobs import incremental, reports
from isotherm.jobs.ingest import IngestedArchive
from isotherm.operators import audit
from isotherm.operators.comparison import diff_reports
from isotherm.operators.records import FILE_KEY, parse_lines, with_file_year
from isotherm.operators.summaries import (
    STATION_YEAR_KEY,
    finalize_means_with_counts,
    merge_station_years,
    merge_summaries,
    summarize,
)
from isotherm.plans import sql
from isotherm.sources.archive import list_files, read_observations
from isotherm.sources.files import literal
from isotherm.sources.reports import read_report
from isotherm.sources.scratch import create_scratch_folder
from isotherm.sources.sizing import get_session_for_table
from isotherm.sources.tables import load_table
from isotherm.sources.unpacking import unpack_archive

# Folders for original deliveries, redeliveries and ledgers, and the years the reports cover.
MAIN_FOLDER = "main"
RESENT_FOLDER = "resent"
KEYED_FOLDER = "keyed"
REPORT_YEAR = 1991
SERIES_YEARS = (1880, 1889)

_log = logging.getLogger(__name__)


def scan_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Parse each archive line into an observation with its file year and any parse error."""
    parsed = with_file_year(parse_lines(load_table(spark, tables, "archive_lines")))
    return parsed.select(
        *FILE_KEY, "line_no", "year", "station_id", "element", "value", "error"
    )


SCAN_OBSERVATIONS_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT folder, file_name, line_no, year, station_id, element, value,
       CASE WHEN n_fields < 3 THEN 'short_line' WHEN NOT is_temperature THEN NULL
            WHEN n_fields < 4 THEN 'missing_value' WHEN value IS NULL THEN 'bad_value'
            WHEN year IS NULL THEN 'bad_year' END AS error
FROM parsed"""


def archive_file_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each file's contents and report whether it passes strict validation."""
    return audit.audit_files(load_table(spark, tables, "archive_lines"))


ARCHIVE_FILE_AUDIT_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT folder, file_name, count(*) AS n_lines,
       count(value) FILTER (is_temperature) AS n_readings,
       count(*) FILTER (n_fields >= 3 AND NOT is_temperature) AS n_other,
       count(*) FILTER (n_fields < 3) AS n_short,
       count(*) FILTER (is_temperature AND n_fields = 3) AS n_missing_value,
       count(*) FILTER (is_temperature AND n_fields > 3 AND value IS NULL) AS n_bad_value,
       count(DISTINCT station_id) FILTER (is_temperature AND value IS NOT NULL) AS n_stations,
       min(line_no) FILTER (n_fields < 3 OR is_temperature AND value IS NULL) AS first_bad_line,
       first_bad_line IS NULL AS passes, count(year) > 0 AS has_year
FROM parsed GROUP BY folder, file_name"""


def resent_file_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings added, removed or changed in resent files."""
    lines = load_table(spark, tables, "archive_lines")
    return audit.diff_deliveries(lines, MAIN_FOLDER, RESENT_FOLDER)


RESENT_FILE_DIFF_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT file_name, station_id, date_text, element,
       CASE WHEN old_values = [] THEN 'added' WHEN new_values = [] THEN 'removed'
            ELSE 'changed' END AS change, old_values, new_values
FROM (SELECT file_name, station_id, date_text, element,
             coalesce(list(value ORDER BY value) FILTER (folder = 'main'), []) AS old_values,
             coalesce(list(value ORDER BY value) FILTER (folder = 'resent'), []) AS new_values
      FROM line_readings
      WHERE file_name IN (SELECT file_name FROM parsed WHERE folder = 'main'
                          INTERSECT SELECT file_name FROM parsed WHERE folder = 'resent')
      GROUP BY ALL)
WHERE old_values <> new_values"""


def station_means_job(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the station means report from all files."""
    input_path, output_path = _prepare_job_paths(spark, tables)
    reports.run_station_means(spark, input_path, output_path, on_error="drop")
    return read_report(spark, output_path)


STATION_MEANS_JOB_SQL = (
    f"WITH {sql.PARSED_LINES} {sql.means_report_lines('line_readings')}"
)


def single_year_means_job(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the station means report from the 1991 files."""
    input_path, output_path = _prepare_job_paths(spark, tables)
    reports.run_station_means(
        spark, input_path, output_path, year=REPORT_YEAR, on_error="drop"
    )
    return read_report(spark, output_path)


SINGLE_YEAR_MEANS_JOB_SQL = f"""
WITH {sql.PARSED_LINES} {sql.means_report_lines("line_readings WHERE year = 1991")}"""


def summarized_means_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute station totals and means by merging summaries stored per file and station."""
    input_path, output_path = _prepare_job_paths(spark, tables)
    return reports.run_summarized_means(spark, input_path, output_path, on_error="drop")


SUMMARIZED_MEANS_JOB_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT station_id, count(DISTINCT (folder, file_name)) AS n_files, {sql.SUMMARY}, {sql.mean_aggs()}
FROM line_readings GROUP BY ALL"""


def station_series_job(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the station series report from all files that have a year."""
    input_path, output_path = _prepare_job_paths(spark, tables)
    reports.run_station_series(spark, input_path, output_path, on_error="drop")
    return read_report(spark, output_path)


STATION_SERIES_JOB_SQL = f"""
WITH {sql.PARSED_LINES} {sql.series_report_lines("line_readings WHERE year IS NOT NULL")}"""


def decade_series_job(spark: SparkSession, tables: str) -> DataFrame:
    """Generate the station series report from the 1880-1889 files."""
    input_path, output_path = _prepare_job_paths(spark, tables)
    reports.run_station_series(
        spark, input_path, output_path, years=SERIES_YEARS, on_error="drop"
    )
    return read_report(spark, output_path)


DECADE_SERIES_JOB_SQL = f"""
WITH {sql.PARSED_LINES} {sql.series_report_lines("line_readings WHERE year BETWEEN 1880 AND 1889")}"""


def strict_yearly_reports_job(spark: SparkSession, tables: str) -> DataFrame:
    """Generate a station means report per year; log and skip years with malformed lines."""
    input_path, output_path = _prepare_job_paths(spark, tables)
    for failure in reports.run_yearly_reports(spark, input_path, output_path):
        _log.warning(failure.describe())
    return read_report(spark, output_path, by_year=True)


STRICT_YEARLY_REPORTS_JOB_SQL = f"""
WITH {sql.PARSED_LINES},
passing AS (
    SELECT year FROM parsed GROUP BY year
    HAVING NOT bool_or(n_fields < 3 OR is_temperature AND value IS NULL)
)
{sql.means_report_lines("line_readings JOIN passing USING (year)", keys="year, station_id")}"""


def union_inputs_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute station summaries over all folders, reading the resent folder twice."""
    archive_path = f"{create_scratch_folder(spark, 'job')}/archive"
    folders = unpack_archive(load_table(spark, tables, "archive_lines"), archive_path)
    input_paths = [
        folders[name] for name in (*folders, RESENT_FOLDER) if name in folders
    ] or [archive_path]
    return summarize(
        read_observations(
            spark, list(map(literal, input_paths)), temperatures_only=True
        )
    )


UNION_INPUTS_SUMMARY_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT station_id, {sql.SUMMARY}
FROM (FROM line_readings UNION ALL FROM line_readings WHERE folder = 'resent') GROUP BY ALL"""


def archive_ingest_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the full archive and return the typed observation table."""
    spark = get_session_for_table(spark, tables, "archive_lines")
    archive = IngestedArchive(spark, create_scratch_folder(spark, "ingest"))
    archive.ingest(load_table(spark, tables, "archive_lines"))
    return archive.observations()


ARCHIVE_INGEST_JOB_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT folder, file_name, line_no, year, station_id,
       CASE WHEN regexp_full_match(date_text, '[0-9]{{8}}') AND date_text >= '0001'
            THEN try_strptime(date_text, '%Y%m%d')::DATE END AS obs_date,
       nullif(element, '') AS element, value, nullif(f[5], '') AS m_flag,
       nullif(f[6], '') AS q_flag, nullif(f[7], '') AS s_flag, nullif(f[8], '') AS obs_time
FROM parsed
WHERE n_fields >= 3 AND NOT (is_temperature AND (value IS NULL OR year IS NULL))"""


def archive_quarantine_job(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the text files and return quarantined lines with their location and error."""
    spark = get_session_for_table(spark, tables, "archive_lines")
    input_path, output_path = _prepare_job_paths(spark, tables)
    archive = IngestedArchive(spark, output_path)
    archive.ingest_files(input_path)
    rejected = archive.quarantine().withColumn(
        "folder", F.substring_index("folder", "/", -1)
    )
    return rejected.withColumns({key: percent_decode(F.col(key)) for key in FILE_KEY})


ARCHIVE_QUARANTINE_JOB_SQL = f"""
SELECT folder, file_name, line_no, line, error
FROM ({SCAN_OBSERVATIONS_SQL}) JOIN archive_lines USING (folder, file_name, line_no)
WHERE error IS NOT NULL"""


def resumable_summaries_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load station-year summaries incrementally, stopping halfway and then resuming."""
    input_path, output_path = _prepare_job_paths(spark, tables)
    table = incremental.station_year_table(spark, output_path)
    batch_size = math.ceil(len(list_files(spark, input_path)) / 2) or 1
    for max_steps in (1, None):
        incremental.load_new_files(
            spark,
            input_path,
            table,
            on_error="drop",
            files_per_step=batch_size,
            max_steps=max_steps,
        )
    return table.read()


RESUMABLE_SUMMARIES_JOB_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT station_id, year, {sql.SUMMARY} FROM line_readings WHERE year IS NOT NULL GROUP BY ALL"""


def replace_resent_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Compute yearly means from stored summaries after resent files replace the originals."""
    lines = load_table(spark, tables, "archive_lines")
    is_resent = F.col("folder") == RESENT_FOLDER
    table = incremental.station_file_table(
        spark, create_scratch_folder(spark, "deliveries")
    )
    incremental.load_delivery(lines.filter(~is_resent), table, on_error="drop")
    incremental.load_delivery(
        lines.filter(is_resent), table, corrects=MAIN_FOLDER, on_error="drop"
    )
    return finalize_means_with_counts(merge_station_years(table.read()), truncate=True)


REPLACE_RESENT_FILES_JOB_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT station_id, year, {sql.COUNTS}, {sql.mean_aggs(truncate=True)}
FROM line_readings
WHERE year IS NOT NULL AND NOT (
    folder = 'main' AND file_name IN (SELECT file_name FROM parsed WHERE folder = 'resent'))
GROUP BY ALL"""


def multi_archive_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load station-year summaries per archive in two runs over folders all named ``by_year``.

    One archive is in both runs, so the second run overwrites its rows and preserves the rest.
    """
    lines = load_table(spark, tables, "archive_lines")
    folder = create_scratch_folder(spark, "archives")
    archives = unpack_archive(lines, f"{folder}/archives", subfolder="by_year")
    table = incremental.station_file_table(spark, f"{folder}/summaries")
    for excluded in (KEYED_FOLDER, MAIN_FOLDER):
        if input_paths := [
            literal(path) for name, path in archives.items() if name != excluded
        ]:
            incremental.load_archives(spark, input_paths, table, on_error="drop")
    archive_name = percent_decode(F.split_part("folder", F.lit("/"), F.lit(-2)))
    return merge_summaries(
        table.read().withColumn("archive", archive_name), ("archive", *STATION_YEAR_KEY)
    )


MULTI_ARCHIVE_LOAD_JOB_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT folder AS archive, station_id, year, {sql.SUMMARY}
FROM line_readings WHERE year IS NOT NULL GROUP BY ALL"""


def series_report_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Diff the series report before and after resent files replace the originals."""
    lines = load_table(spark, tables, "archive_lines")
    folder = create_scratch_folder(spark, "changes")
    is_resent = F.col("folder") == RESENT_FOLDER
    table = incremental.station_file_table(spark, f"{folder}/summaries")
    incremental.load_delivery(lines.filter(~is_resent), table, on_error="drop")
    reports.write_series_report(table.read(), f"{folder}/old", zero_fill_last=False)
    incremental.load_delivery(
        lines.filter(is_resent), table, corrects=MAIN_FOLDER, on_error="drop"
    )
    reports.write_series_report(table.read(), f"{folder}/new", zero_fill_last=False)
    return diff_reports(
        read_report(spark, f"{folder}/old"), read_report(spark, f"{folder}/new")
    )


SERIES_REPORT_CHANGES_SQL = f"""
WITH {sql.PARSED_LINES},
old AS (
    SELECT station_id, year, {sql.mean_aggs(truncate=True)} FROM line_readings
    WHERE year IS NOT NULL AND folder <> 'resent' GROUP BY ALL
)
SELECT station_id, year,
       CASE WHEN old.year IS NULL THEN 'added' WHEN new.year IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       old.mean_tmin AS old_tmin, new.mean_tmin AS new_tmin,
       old.mean_tmax AS old_tmax, new.mean_tmax AS new_tmax
FROM old FULL JOIN ({REPLACE_RESENT_FILES_JOB_SQL}) new USING (station_id, year)
WHERE old_tmin IS DISTINCT FROM new_tmin OR old_tmax IS DISTINCT FROM new_tmax"""


def _prepare_job_paths(spark: SparkSession, tables: str) -> tuple[str, str]:
    """Unpack the archive to a scratch folder; return the input path and an unused output path."""
    folder = create_scratch_folder(spark, "job")
    unpack_archive(load_table(spark, tables, "archive_lines"), f"{folder}/archive")
    return literal(f"{folder}/archive"), f"{folder}/output"
