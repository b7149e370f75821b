"""Shared CTEs and SQL fragments for the DuckDB queries."""

PARSED_LINES = r"""
parsed AS (
    SELECT folder, file_name, line_no, f, len(f) AS n_fields,
           CASE WHEN regexp_matches(file_name, '^[0-9]{4}') THEN file_name[1:4]::INT END AS year,
           CASE WHEN len(f) >= 3 THEN f[1] END AS station_id, f[2] AS date_text, f[3] AS element,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+')
                THEN TRY_CAST(f[4] AS BIGINT) END AS value,
           coalesce(f[3] IN ('TMIN', 'TMAX'), false) AS is_temperature
    FROM (SELECT *, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                     FOR field IN string_split(rtrim(line, ','), ',')] AS f
          FROM archive_lines)
),
line_readings AS (SELECT * FROM parsed WHERE is_temperature AND value IS NOT NULL)"""

READINGS = """
readings AS (
    SELECT *, file_year AS year FROM observations
    WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL
)"""

SCREENED = f"""{READINGS},
screened AS (SELECT * FROM readings WHERE value <> -9999 AND q_flag IS NULL)"""

SCREENED_YEARS = f"""{SCREENED},
yearly AS (SELECT station_id, element, year, avg(value) AS mean FROM screened GROUP BY ALL)"""

DAILY = f"""{SCREENED},
daily AS (
    SELECT station_id, element, obs_date,
           CASE element WHEN 'TMAX' THEN max(value) ELSE min(value) END AS value
    FROM screened WHERE obs_date IS NOT NULL GROUP BY station_id, element, obs_date
)"""

DAILY_PAIRS = f"""{DAILY},
pairs AS (
    SELECT station_id, obs_date, min(value) FILTER (element = 'TMIN') AS tmin,
           max(value) FILTER (element = 'TMAX') AS tmax
    FROM daily GROUP BY ALL
)"""

DAILY_MAXIMA = f"""{DAILY},
maxima AS (
    SELECT station_id, obs_date, value AS tmax,
           value - avg(value) OVER (PARTITION BY station_id, month(obs_date)) AS anomaly
    FROM daily WHERE element = 'TMAX'
)"""

LOCATED = """
located AS (
    SELECT * FROM stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
)"""

DISTANCES = f"""{LOCATED},
distances AS (
    SELECT a.station_id, b.station_id AS neighbour_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(a.latitude - b.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(a.longitude - b.longitude) / 2) ^ 2))) AS distance_km
    FROM located a JOIN located b ON a.station_id <> b.station_id
)"""

REPORTS = """
reports AS (
    SELECT DISTINCT *, (make_timestamp(epoch_us(received_at))::DATE - obs_date)::INT AS delay_days
    FROM feed_reports
),
feed_readings AS (SELECT * FROM reports WHERE element IN ('TMIN', 'TMAX') AND value IS NOT NULL)"""

COUNTS = """
    count(*) FILTER (element = 'TMIN') AS tmin_count,
    count(*) FILTER (element = 'TMAX') AS tmax_count"""

SUMMARY = """
    coalesce(sum(value) FILTER (element = 'TMIN'), 0)::BIGINT AS tmin_sum,
    count(*) FILTER (element = 'TMIN') AS tmin_count,
    coalesce(sum(value) FILTER (element = 'TMAX'), 0)::BIGINT AS tmax_sum,
    count(*) FILTER (element = 'TMAX') AS tmax_count"""


def mean_aggs(prefix: str = "mean", truncate: bool = False) -> str:
    """Build the SQL aggregates for the mean readings ``PREFIX_tmin`` and ``PREFIX_tmax``."""
    template = (
        "({} // nullif({}, 0))::DOUBLE"
        if truncate
        else "{}::BIGINT::DOUBLE / nullif({}, 0)"
    )
    return ", ".join(
        template.format(
            f"(sum(value) FILTER (element = '{element}'))",
            f"count(*) FILTER (element = '{element}')",
        )
        + f" AS {prefix}_{element.lower()}"
        for element in ("TMIN", "TMAX")
    )


def format_double(expr: str) -> str:
    """Build a SQL expression that formats a double for reports, preserving nulls."""
    digits = f"trim(replace(split_part(abs({expr})::VARCHAR, 'e', 1), '.', ''), '0')"
    return f"""
    CASE WHEN {expr} = 0 OR abs({expr}) >= 1e-3 AND abs({expr}) < 1e7 THEN {expr}::VARCHAR
         ELSE if({expr} < 0, '-', '') || {digits}[1] || '.'
              || coalesce(nullif({digits}[2:], ''), '0')
              || 'E' || split_part(printf('%.16e', {expr}), 'e', 2)::INT END"""


def means_report_lines(readings: str, keys: str = "station_id") -> str:
    """Build the query for the station means report from the ``readings`` relation."""
    return f"""
SELECT {keys}, station_id || ',' || coalesce({format_double("mean_tmin")}, 'NaN')
                          || ',' || coalesce({format_double("mean_tmax")}, 'NaN') AS line
FROM (SELECT {keys}, {mean_aggs()} FROM {readings} GROUP BY {keys})"""


def series_report_lines(
    readings: str, truncate: bool = True, last_missing: str = "0.0"
) -> str:
    """Build the query for the station series report from the ``readings`` relation."""
    return f"""
SELECT station_id, station_id || ',[' || string_agg(
           '(' || year || ',' || coalesce({format_double("mean_tmin")}, missing)
                       || ',' || coalesce({format_double("mean_tmax")}, missing) || ')',
           ',' ORDER BY year) || ']' AS line
FROM (SELECT station_id, year, {mean_aggs(truncate=truncate)},
             if(year = max(year) OVER (PARTITION BY station_id),
                '{last_missing}', 'NULL') AS missing
      FROM {readings} GROUP BY station_id, year)
GROUP BY station_id"""
