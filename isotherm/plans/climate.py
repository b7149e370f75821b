"""Climate statistics per station: normals, anomalies, trends and extremes."""

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import climatology, extremes, trends
from isotherm.plans import sql
from isotherm.sources.sizing import get_session_for_table
from isotherm.sources.tables import load_table

EARLY_YEARS = (1880, 1889)
LATE_YEARS = (1982, 1991)


def monthly_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly means and anomalies relative to the station's baseline for that month."""
    spark = get_session_for_table(spark, tables, "observations")
    return climatology.monthly_anomalies(load_table(spark, tables, "observations"))


MONTHLY_ANOMALIES_SQL = f"""
WITH {sql.DAILY}
SELECT station_id, element, year(obs_date)::INT AS year, month(obs_date)::INT AS month,
       count(*) AS n_days, avg(value) AS month_mean, baseline, avg(value) - baseline AS anomaly
FROM (SELECT *, avg(value) OVER (PARTITION BY station_id, element, month(obs_date)) AS baseline
      FROM daily)
GROUP BY station_id, element, year, month, baseline"""


def seasonal_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute station means per three-month season, assigning December to the following year."""
    return climatology.seasonal_means(load_table(spark, tables, "observations"))


SEASONAL_MEANS_SQL = f"""
WITH {sql.READINGS}
SELECT station_id, (year(obs_date) + month(obs_date) // 12)::INT AS season_year,
       ['DJF', 'MAM', 'JJA', 'SON'][month(obs_date) % 12 // 3 + 1] AS season,
       count(DISTINCT month(obs_date))::INT AS n_months, {sql.COUNTS}, {sql.mean_aggs()}
FROM readings WHERE obs_date IS NOT NULL GROUP BY ALL"""


def daily_normals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's normal for every day of the year, pooled over a 15-day window."""
    spark = get_session_for_table(spark, tables, "observations")
    return climatology.daily_normals(load_table(spark, tables, "observations"))


DAILY_NORMALS_SQL = f"""
WITH {sql.DAILY},
numbered AS (
    SELECT *, dayofyear(make_date(2001, month(obs_date), 1)) + day(obs_date) - 1 AS number
    FROM daily WHERE strftime(obs_date, '%m%d') <> '0229'
)
SELECT station_id, element, ((number + shift + 364) % 365 + 1)::INT AS day_of_year,
       count(*) AS n_values, avg(value) AS normal
FROM (SELECT *, unnest(generate_series(-7, 7)) AS shift FROM numbered)
GROUP BY ALL HAVING n_values >= 10"""


def yearly_climate_indices(spark: SparkSession, tables: str) -> DataFrame:
    """Compute frost, ice and summer days, tropical nights and degree days per station-year."""
    return climatology.compute_climate_indices(
        load_table(spark, tables, "observations")
    )


YEARLY_CLIMATE_INDICES_SQL = f"""
WITH {sql.DAILY_PAIRS}
SELECT station_id, year(obs_date)::INT AS year,
       (count(*) FILTER (tmin < 0))::INT AS frost_days,
       (count(*) FILTER (tmax < 0))::INT AS ice_days,
       (count(*) FILTER (tmax > 250))::INT AS summer_days,
       (count(*) FILTER (tmin > 200))::INT AS tropical_nights, count(degrees)::INT AS paired_days,
       coalesce(sum(18 - degrees) FILTER (degrees < 18), 0) AS heating_degree_days,
       coalesce(sum(degrees - 18) FILTER (degrees > 18), 0) AS cooling_degree_days
FROM (SELECT *, (tmin + tmax) / 20 AS degrees FROM pairs) GROUP BY ALL"""


def century_change(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each station's change from 1880-1889 to 1982-1991 over matching calendar months."""
    spark = get_session_for_table(spark, tables, "observations")
    observations = load_table(spark, tables, "observations")
    return climatology.compute_period_change(observations, EARLY_YEARS, LATE_YEARS)


CENTURY_CHANGE_SQL = f"""
WITH {sql.DAILY}
SELECT station_id, element, count(*)::INT AS n_months, avg(early) AS early_mean,
       avg(late) AS late_mean, avg(late) - avg(early) AS change
FROM (SELECT station_id, element, month(obs_date),
             avg(value) FILTER (year(obs_date) BETWEEN 1880 AND 1889) AS early,
             avg(value) FILTER (year(obs_date) BETWEEN 1982 AND 1991) AS late
      FROM daily GROUP BY ALL)
WHERE early IS NOT NULL AND late IS NOT NULL GROUP BY ALL"""


def moving_yearly_means(spark: SparkSession, tables: str) -> DataFrame:
    """Compute annual means, a trailing five-year mean and the year-over-year change."""
    return trends.compute_moving_means(load_table(spark, tables, "observations"))


MOVING_YEARLY_MEANS_SQL = f"""
WITH {sql.READINGS}
SELECT station_id, element, current.year,
       avg(value) FILTER (readings.year = current.year) AS year_mean, avg(value) AS moving_mean,
       count(DISTINCT readings.year)::INT AS window_years,
       year_mean - avg(value) FILTER (readings.year = current.year - 1) AS change
FROM (SELECT DISTINCT station_id, element, year FROM readings) AS current
JOIN readings USING (station_id, element)
WHERE current.year - readings.year BETWEEN 0 AND 4 GROUP BY station_id, element, current.year"""


def station_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate warming per decade in each annual series using least squares and Theil-Sen."""
    return trends.station_trends(load_table(spark, tables, "observations"))


STATION_TRENDS_SQL = f"""
WITH {sql.SCREENED_YEARS}
FROM (SELECT station_id, element, count(*)::INT AS n_years, min(year) AS first_year,
             max(year) AS last_year, 10 * regr_slope(mean, year) AS slope_per_decade
      FROM yearly GROUP BY ALL HAVING n_years >= 5)
NATURAL JOIN (
    SELECT station_id, element,
           10 * median((b.mean - a.mean) / (b.year - a.year)) AS robust_slope_per_decade
    FROM yearly a JOIN yearly b USING (station_id, element) WHERE a.year < b.year GROUP BY ALL)"""


def series_breakpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Find each annual series' most likely breakpoint (a possible relocation or new instrument)."""
    return trends.find_breakpoints(load_table(spark, tables, "observations"))


SERIES_BREAKPOINTS_SQL = f"""
WITH {sql.SCREENED_YEARS},
cuts AS (
    SELECT station_id, element, count(*)::INT AS n_years, cut.year AS break_year,
           count(*) FILTER (yearly.year < cut.year) AS k,
           avg(yearly.mean) FILTER (yearly.year >= cut.year)
               - avg(yearly.mean) FILTER (yearly.year < cut.year) AS shift,
           shift * shift * k * (n_years - k) / n_years AS score
    FROM yearly cut JOIN yearly USING (station_id, element)
    GROUP BY station_id, element, cut.year HAVING k >= 3 AND n_years - k >= 3
)
SELECT * EXCLUDE (k)
FROM (FROM cuts QUALIFY score >= max(score) OVER (PARTITION BY station_id, element) - 1e-6)
QUALIFY break_year = min(break_year) OVER (PARTITION BY station_id, element)"""


def station_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's all-time high and low and the dates they first occurred."""
    return extremes.station_extremes(load_table(spark, tables, "observations"))


STATION_EXTREMES_SQL = f"""
WITH {sql.DAILY_PAIRS}
SELECT station_id, max(tmax) AS highest_tmax,
       first(obs_date ORDER BY tmax DESC, obs_date) FILTER (tmax IS NOT NULL) AS highest_date,
       min(tmin) AS lowest_tmin,
       first(obs_date ORDER BY tmin, obs_date) FILTER (tmin IS NOT NULL) AS lowest_date
FROM pairs GROUP BY ALL"""


def record_breaking_days(spark: SparkSession, tables: str) -> DataFrame:
    """Find the days on which a station broke its own record for that calendar day."""
    spark = get_session_for_table(spark, tables, "observations")
    return extremes.record_breaking_days(load_table(spark, tables, "observations"))


RECORD_BREAKING_DAYS_SQL = f"""
WITH {sql.DAILY},
days AS (SELECT *, strftime(obs_date, '%m%d') AS calendar_day,
                if(element = 'TMAX', value, -value) AS severity FROM daily)
SELECT station_id, element, days.obs_date, days.value,
       arg_max(past.value, past.severity) AS old_record,
       first(past.obs_date ORDER BY past.severity DESC, past.obs_date) AS old_record_date,
       count(*)::INT AS n_earlier
FROM days JOIN days past USING (station_id, element, calendar_day)
WHERE past.obs_date < days.obs_date
GROUP BY ALL HAVING n_earlier >= 2 AND bool_and(days.severity > past.severity)"""


def warmest_coldest_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each year's five warmest and five coldest stations with at least 300 days of data."""
    spark = get_session_for_table(spark, tables, "observations")
    return extremes.rank_warmest_and_coldest(load_table(spark, tables, "observations"))


WARMEST_COLDEST_STATIONS_SQL = f"""
WITH {sql.DAILY}
SELECT year, if(element = 'TMAX', 'warmest', 'coldest') AS ranking,
       (row_number() OVER (PARTITION BY year, element ORDER BY
           if(element = 'TMAX', -mean_value, mean_value), station_id))::INT AS place,
       station_id, mean_value, n_days
FROM (SELECT station_id, element, year(obs_date)::INT AS year, avg(value) AS mean_value,
             count(*)::INT AS n_days FROM daily GROUP BY ALL HAVING n_days >= 300)
QUALIFY place <= 5"""


def heat_waves(spark: SparkSession, tables: str) -> DataFrame:
    """Find runs of three or more consecutive days above the station's 90th percentile of TMAX."""
    spark = get_session_for_table(spark, tables, "observations")
    return extremes.heat_waves(load_table(spark, tables, "observations"))


HEAT_WAVES_SQL = f"""
WITH {sql.DAILY_MAXIMA},
thresholds AS (
    SELECT station_id, list(tmax ORDER BY tmax)[(9 * count(*) + 9) // 10] AS threshold
    FROM maxima GROUP BY ALL HAVING count(*) >= 365
),
hot_days AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS run
    FROM maxima JOIN thresholds USING (station_id) WHERE tmax > threshold
)
SELECT station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS n_days,
       threshold, max(tmax) AS peak_tmax, sum(tmax - threshold)::BIGINT AS excess
FROM hot_days GROUP BY station_id, threshold, run HAVING n_days >= 3"""
