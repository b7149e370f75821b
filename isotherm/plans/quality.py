"""Coverage and data quality queries over the typed observations table."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import cleaning, daily, inventory, quality
from isotherm.plans import sql
from isotherm.sources.scratch import create_scratch_folder
from isotherm.sources.sizing import get_session_for_table
from isotherm.sources.tables import load_table, store_table


def element_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the years covered and defect counts for each station and element."""
    return inventory.element_inventory(load_table(spark, tables, "observations"))


ELEMENT_INVENTORY_SQL = """
SELECT station_id, element, min(file_year) AS first_year, max(file_year) AS last_year,
       count(DISTINCT file_year) AS n_years, count(*) AS n_rows, count(DISTINCT obs_date) AS n_days,
       count(*) FILTER (value IS NULL OR value = -9999) AS n_missing, count(q_flag) AS n_flagged,
       count(*) FILTER (obs_date IS NULL) AS n_undated,
       count(*) FILTER (year(obs_date) <> file_year) AS n_misfiled
FROM observations WHERE element IS NOT NULL GROUP BY ALL"""


def station_register_check(spark: SparkSession, tables: str) -> DataFrame:
    """Flag IDs missing from the station register and listed stations with no temperature data."""
    observations = load_table(spark, tables, "observations")
    return inventory.check_register(observations, load_table(spark, tables, "stations"))


STATION_REGISTER_CHECK_SQL = """
WITH ids AS (
    SELECT station_id, bool_or(listed) AS listed, count(*) FILTER (NOT listed) AS n_rows,
           count(value) FILTER (element IN ('TMIN', 'TMAX')) AS n_readings,
           translate(trim(station_id, ' '), 'abcdefghijklmnopqrstuvwxyz',
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS canonical
    FROM (SELECT station_id, false AS listed, element, value FROM observations
          UNION ALL SELECT station_id, true, NULL, NULL FROM stations)
    GROUP BY station_id
)
SELECT station_id,
       CASE WHEN NOT listed THEN 'unlisted' WHEN n_rows = 0 THEN 'silent'
            WHEN n_readings = 0 THEN 'no_temperature' ELSE 'ok' END AS status, n_rows, n_readings,
       (SELECT min(other.station_id) FROM ids other
        WHERE other.listed AND NOT ids.listed AND other.canonical = ids.canonical) AS likely_id
FROM ids"""


def yearly_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Compute temperature data completeness per station and year."""
    return inventory.compute_yearly_completeness(
        load_table(spark, tables, "observations")
    )


YEARLY_COMPLETENESS_SQL = f"""
WITH {sql.DAILY_PAIRS},
days AS (SELECT *, year(obs_date)::INT AS year FROM pairs),
expected AS (
    SELECT station_id, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM days GROUP BY station_id
)
SELECT station_id, year, count(tmin) AS tmin_days, count(tmax) AS tmax_days,
       count(tmin) FILTER (tmax IS NOT NULL) AS both_days,
       count(DISTINCT month(obs_date)) AS n_months,
       both_days / (make_date(year + 1, 1, 1) - make_date(year, 1, 1)) AS coverage
FROM expected LEFT JOIN days USING (station_id, year)
WHERE year IN (SELECT year FROM days) GROUP BY station_id, year"""


def reporting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find gaps of 30 days or more in each station's temperature series."""
    return inventory.reporting_gaps(load_table(spark, tables, "observations"))


REPORTING_GAPS_SQL = f"""
WITH {sql.DAILY_PAIRS}
SELECT station_id, obs_date + 1 AS gap_start,
       lead(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS gap_end,
       (gap_end - obs_date)::INT AS missing_days
FROM pairs QUALIFY missing_days >= 30"""


def deduplicate_observations(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate observations by station, day and element into a scratch table and return it."""
    spark = get_session_for_table(spark, tables, "observations")
    deduplicated = quality.deduplicate(load_table(spark, tables, "observations"))
    return store_table(
        deduplicated, f"{create_scratch_folder(spark, 'deduplicated')}/observations"
    )


DEDUPLICATE_OBSERVATIONS_SQL = """
SELECT station_id, obs_date, element, value, q_flag, s_flag, count(*) OVER reading AS n_rows,
       count(DISTINCT value) OVER reading AS n_values,
       bool_and(q_flag IS NOT NULL) OVER reading AS all_flagged
FROM (SELECT *, count(*) OVER (PARTITION BY station_id, obs_date, element, value) AS votes
      FROM observations WHERE obs_date IS NOT NULL AND element IS NOT NULL AND value <> -9999)
WINDOW reading AS (PARTITION BY station_id, obs_date, element)
QUALIFY row_number() OVER (
    reading ORDER BY q_flag IS NOT NULL, votes DESC, value, q_flag, s_flag NULLS FIRST) = 1"""


def screened_station_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute station means with and without sentinel values and flagged readings."""
    return quality.compute_screened_means(load_table(spark, tables, "observations"))


SCREENED_STATION_MEANS_SQL = f"""
WITH {sql.READINGS}
SELECT station_id, element, count(*) AS n_readings, count(*) FILTER (value = -9999) AS n_sentinel,
       count(q_flag) FILTER (value <> -9999) AS n_flagged, avg(value) AS raw_mean,
       avg(value) FILTER (value <> -9999 AND q_flag IS NULL) AS screened_mean
FROM readings GROUP BY ALL"""


def daily_min_max(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the temperature minimum, maximum, range and midpoint per station and day."""
    return daily.daily_min_max(load_table(spark, tables, "observations"))


DAILY_MIN_MAX_SQL = f"""
WITH {sql.DAILY_PAIRS}
SELECT *, tmax - tmin AS daily_range, (tmin + tmax) / 2 AS midpoint, tmin > tmax AS inverted
FROM pairs"""


def fill_short_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Return the daily series with gaps of up to three days linearly interpolated."""
    spark = get_session_for_table(spark, tables, "observations")
    return daily.fill_short_gaps(load_table(spark, tables, "observations"))


FILL_SHORT_GAPS_SQL = f"""
WITH {sql.DAILY},
steps AS (
    SELECT *, lead(obs_date) OVER series - obs_date AS distance, lead(value) OVER series AS next
    FROM daily WINDOW series AS (PARTITION BY station_id, element ORDER BY obs_date)
)
SELECT station_id, element, obs_date, value::DOUBLE AS value, false AS filled FROM daily
UNION ALL
SELECT station_id, element, obs_date + step, value + (next - value) * step / distance, true
FROM steps JOIN (VALUES (1), (2), (3)) AS fill(step) ON step < distance WHERE distance <= 4"""


def stuck_sensor_runs(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of five or more consecutive days with an identical value."""
    spark = get_session_for_table(spark, tables, "observations")
    return quality.find_stuck_runs(load_table(spark, tables, "observations"))


STUCK_SENSOR_RUNS_SQL = f"""
WITH {sql.DAILY},
runs AS (
    SELECT today.*, count(*) FILTER (yesterday.value IS DISTINCT FROM today.value) OVER (
               PARTITION BY today.station_id, today.element ORDER BY today.obs_date) AS run
    FROM daily today LEFT JOIN daily yesterday
      ON yesterday.station_id = today.station_id AND yesterday.element = today.element
     AND yesterday.obs_date = today.obs_date - 1
)
SELECT station_id, element, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(*)::INT AS n_days, value
FROM runs GROUP BY station_id, element, run, value HAVING n_days >= 5"""


def temperature_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Find one-day spikes and dips of 25 degrees or more relative to both adjacent days."""
    spark = get_session_for_table(spark, tables, "observations")
    return quality.find_spikes(load_table(spark, tables, "observations"))


TEMPERATURE_SPIKES_SQL = f"""
WITH {sql.DAILY}
SELECT *, if(value > next_value, 'spike', 'dip') AS kind
FROM daily
NATURAL JOIN (SELECT station_id, element, obs_date + 1 AS obs_date, value previous_value FROM daily)
NATURAL JOIN (SELECT station_id, element, obs_date - 1 AS obs_date, value next_value FROM daily)
WHERE value - previous_value >= 250 AND value - next_value >= 250
   OR previous_value - value >= 250 AND next_value - value >= 250"""


def climatological_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Find daily values over four standard deviations from the station's calendar-month mean."""
    spark = get_session_for_table(spark, tables, "observations")
    return quality.climatological_outliers(load_table(spark, tables, "observations"))


CLIMATOLOGICAL_OUTLIERS_SQL = f"""
WITH {sql.DAILY}
SELECT *, avg(value) OVER peers AS month_mean,
       (value - month_mean) / nullif(stddev_samp(value) OVER peers, 0) AS z_score
FROM daily WINDOW peers AS (PARTITION BY station_id, element, month(obs_date))
QUALIFY count(*) OVER peers >= 30 AND abs(z_score) > 4"""


def copied_months(spark: SparkSession, tables: str) -> DataFrame:
    """Find months whose daily maxima duplicate those of another month or station."""
    spark = get_session_for_table(spark, tables, "observations")
    return quality.find_copied_months(load_table(spark, tables, "observations"))


COPIED_MONTHS_SQL = f"""
WITH {sql.DAILY_MAXIMA},
months AS (
    SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start, count(*)::INT AS n_days,
           string_agg(day(obs_date) || ':' || tmax ORDER BY obs_date) AS pattern
    FROM maxima GROUP BY ALL HAVING n_days >= 20
)
SELECT station_id, month_start, n_days, count(*) OVER (PARTITION BY pattern) AS n_copies,
       first_value(station_id) OVER copies AS first_station_id,
       first_value(month_start) OVER copies AS first_month
FROM months WINDOW copies AS (PARTITION BY pattern ORDER BY month_start, station_id)
QUALIFY n_copies > 1"""


def cleaned_station_means(spark: SparkSession, tables: str) -> DataFrame:
    """Count the days that fail each quality check and compute station means excluding them."""
    spark = get_session_for_table(spark, tables, "observations")
    return cleaning.compute_cleaned_means(
        cleaning.flag_daily_values(load_table(spark, tables, "observations"))
    )


CLEANED_STATION_MEANS_SQL = f"""
WITH {sql.DAILY},
checked AS (
    SELECT *,
        EXISTS (FROM ({DAILY_MIN_MAX_SQL}) x
                WHERE (x.station_id, x.obs_date) = (d.station_id, d.obs_date) AND x.inverted
        ) AS inverted,
        EXISTS (FROM ({STUCK_SENSOR_RUNS_SQL}) x
                WHERE (x.station_id, x.element) = (d.station_id, d.element)
                  AND d.obs_date BETWEEN start_date AND end_date) AS stuck,
        (station_id, element, obs_date) IN (
            SELECT (station_id, element, obs_date) FROM ({TEMPERATURE_SPIKES_SQL})) AS spike,
        (station_id, element, obs_date) IN (
            SELECT (station_id, element, obs_date) FROM ({CLIMATOLOGICAL_OUTLIERS_SQL})) AS outlier,
        element = 'TMAX' AND (station_id, date_trunc('month', obs_date)::DATE) IN (
            SELECT (station_id, month_start) FROM ({COPIED_MONTHS_SQL})
            WHERE (station_id, month_start) <> (first_station_id, first_month)) AS copied
    FROM daily d
)
SELECT station_id, element, count(*) AS n_days, count(*) FILTER (inverted) AS n_inverted,
       count(*) FILTER (stuck) AS n_stuck, count(*) FILTER (spike) AS n_spike,
       count(*) FILTER (outlier) AS n_outlier, count(*) FILTER (copied) AS n_copied,
       count(*) FILTER (clean) AS n_clean, avg(value) AS daily_mean,
       avg(value) FILTER (clean) AS clean_mean
FROM (SELECT *, NOT (inverted OR stuck OR spike OR outlier OR copied) AS clean FROM checked)
GROUP BY ALL"""
