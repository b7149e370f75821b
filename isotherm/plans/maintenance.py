"""Queries that apply supplier revisions to the typed observation table and export it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.jobs import exports
from isotherm.jobs.incremental import seed_station_years, station_year_table
from isotherm.jobs.revisions import RevisedObservations, revise_summaries
from isotherm.operators.records import by_file_year
from isotherm.operators.revisions import compute_validity_periods
from isotherm.plans import sql
from isotherm.sources.archive import read_lines
from isotherm.sources.files import literal
from isotherm.sources.scratch import create_scratch_folder
from isotherm.sources.sizing import get_session_for_table
from isotherm.sources.tables import load_table, store_table


def apply_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the change log into the stored observation table and return the result."""
    spark = get_session_for_table(spark, tables, "observations")
    store = RevisedObservations(spark, create_scratch_folder(spark, "revised"))
    store.seed(load_table(spark, tables, "observations"))
    store.apply(load_table(spark, tables, "obs_revisions"))
    return store.current()


APPLY_REVISIONS_SQL = """
WITH winners AS (
    SELECT * FROM obs_revisions WHERE change_kind IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_date, element
                               ORDER BY issued_at DESC, revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS revision_id
FROM observations ANTI JOIN winners USING (station_id, obs_date, element)
UNION ALL
SELECT station_id, obs_date, element, value, NULL, q_flag, NULL, NULL, year(obs_date)::INT,
       revision_id
FROM winners WHERE change_kind <> 'delete'"""


def revised_summaries(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh the station-year summaries affected by the change log and return the full table."""
    observations = load_table(spark, tables, "observations")
    table = station_year_table(spark, create_scratch_folder(spark, "summaries"))
    seed_station_years(observations, table)
    revise_summaries(observations, load_table(spark, tables, "obs_revisions"), table)
    return table.read()


REVISED_SUMMARIES_SQL = f"""
SELECT station_id, file_year AS year, {sql.SUMMARY} FROM ({APPLY_REVISIONS_SQL})
WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL GROUP BY ALL"""


def revision_history(spark: SparkSession, tables: str) -> DataFrame:
    """Store and return each revised reading's versions with their validity periods (SCD Type 2)."""
    history = compute_validity_periods(load_table(spark, tables, "obs_revisions"))
    return store_table(history, f"{create_scratch_folder(spark, 'revisions')}/history")


REVISION_HISTORY_SQL = """
SELECT revision_id, station_id, obs_date, element, change_kind,
       CASE WHEN change_kind <> 'delete' THEN value END AS value,
       (row_number() OVER versions)::INT AS version, issued_at AS valid_from,
       lead(issued_at) OVER versions AS valid_to,
       valid_to IS NULL AND change_kind <> 'delete' AS is_current
FROM (SELECT DISTINCT * FROM obs_revisions WHERE change_kind IN ('insert', 'update', 'delete'))
WINDOW versions AS (PARTITION BY station_id, obs_date, element ORDER BY issued_at, revision_id)"""


def sorted_station_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export readings sorted by station and year, and return an index of station-year locations."""
    path = f"{create_scratch_folder(spark, 'export')}/by_station"
    exports.export_by_station(
        by_file_year(load_table(spark, tables, "observations")), path
    )
    return exports.index_station_export(spark, path)


def yearly_archive_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export the typed table as yearly text files, and return their lines."""
    spark = get_session_for_table(spark, tables, "observations")
    path = f"{create_scratch_folder(spark, 'export')}/by_year"
    exports.export_yearly_files(load_table(spark, tables, "observations"), path)
    year = F.substring_index("file_name", "_", 1).cast("int")
    return read_lines(spark, literal(path)).select(year.alias("year"), "line")


YEARLY_ARCHIVE_EXPORT_SQL = r"""
SELECT file_year AS year,
       concat(station_id, ',', strftime(obs_date, '%Y%m%d'), ',', element, ',', value, ',',
              m_flag, ',', q_flag, ',', s_flag, ',', obs_time) AS line
FROM observations
WHERE element IS NOT NULL AND value IS NOT NULL
  AND NOT regexp_matches(concat(station_id, element, m_flag, q_flag, s_flag, obs_time), '[,\r\n]')
"""
