"""Temperature predicates and aggregates over the columns ``element``, ``value`` and ``q_flag``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The archive's codes for daily minimum and maximum temperature, and its missing-value marker.
TMIN = "TMIN"
TMAX = "TMAX"
MISSING_MARKER = -9999


def is_temperature() -> Column:
    """Return whether the element is exactly TMIN or TMAX; other spellings do not match."""
    return F.col("element").isin(TMIN, TMAX)


def is_reading() -> Column:
    """Return whether the row is a non-null temperature, even if flagged or marked as missing."""
    return is_temperature() & F.col("value").isNotNull()


def is_measured() -> Column:
    """Return whether the value is neither null nor the missing-value marker."""
    return F.col("value").isNotNull() & (F.col("value") != MISSING_MARKER)


def is_valid_temperature() -> Column:
    """Return whether the row is a measured temperature that failed no supplier quality check."""
    return is_temperature() & is_measured() & F.col("q_flag").isNull()


def when_element(element: str, column: Column | str = "value") -> Column:
    """Return ``column`` for rows matching ``element``, and null otherwise."""
    return F.when(
        F.col("element") == element,
        F.col(column) if isinstance(column, str) else column,
    )


def severity() -> Column:
    """Return a sort key that increases with a higher TMAX or a lower TMIN.

    For TMIN it is the value's bitwise complement, which reverses the order and cannot overflow.
    """
    return when_element(TMAX).otherwise(F.bitwise_not("value"))


def most_extreme() -> Column:
    """Aggregate a single-element group to its highest TMAX or lowest TMIN."""
    return F.when(F.col("element") == TMAX, F.max("value")).otherwise(F.min("value"))


def breaks_record(record_value: Column) -> Column:
    """Return whether the value is strictly above a TMAX record or strictly below a TMIN record."""
    value = F.col("value")
    return F.when(F.col("element") == TMAX, value > record_value).otherwise(
        value < record_value
    )


def exact_mean(total: Column, count: Column) -> Column:
    """Return ``total / count``, or null if the count is zero."""
    return F.try_divide(total.cast("double"), count)


def truncated_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` truncated toward zero, or null if the count is zero.

    Integer division keeps large totals exact and avoids negative zero.
    """
    return F.call_function("div", total, F.nullif(count, F.lit(0))).cast("double")
