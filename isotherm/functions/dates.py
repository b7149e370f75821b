"""Date and time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = range(1, 13)
SEASONS = ("DJF", "MAM", "JJA", "SON")
DAYS_IN_COMMON_YEAR = 365
MICROS_PER_HOUR = 3_600_000_000


def days_in_year(year: Column) -> Column:
    """Return the number of days in the year: 365, or 366 in a leap year."""
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))


def is_leap_day(date: Column) -> Column:
    """Return whether the date is 29 February."""
    return (F.month(date) == 2) & (F.dayofmonth(date) == 29)


def day_of_common_year(date: Column) -> Column:
    """Return the day of the year from 1 to 365, as if the year had no leap day."""
    leap_days = days_in_year(F.year(date)) - DAYS_IN_COMMON_YEAR
    return F.dayofyear(date) - F.when(F.month(date) > 2, leap_days).otherwise(0)


def season(date: Column) -> Column:
    """Return the date's meteorological season: DJF, MAM, JJA or SON."""
    return F.element_at(F.lit(list(SEASONS)), F.quarter(F.add_months(date, 1)))


def season_year(date: Column) -> Column:
    """Return the year in which the date's season ends, so December counts toward the next year."""
    return F.year(F.add_months(date, 1))


def period_labels(year: Column) -> Column:
    """Return the year, decade and all-time labels, such as ``1883``, ``1880s``, ``all``."""
    decade = year - F.pmod(year, F.lit(10))
    return F.array(
        year.cast("string"), F.concat(decade.cast("string"), F.lit("s")), F.lit("all")
    )


def week_number(date: Column) -> Column:
    """Return the index of the date's seven-day bucket, counted from the Unix epoch."""
    return F.floor(F.unix_date(date) / 7)


def time_slot(timestamp: Column, hours: int) -> Column:
    """Return the index of the timestamp's ``hours``-wide bucket, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(hours * MICROS_PER_HOUR)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: Column) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(time_slot(timestamp, 24).cast("int"))
