"""Number formatting for text reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_double(number: Column) -> Column:
    """Format a double as its shortest round-trip string: ``-12.5``, ``5.0E-4``, ``1.25E7``.

    This matches a string cast, except that JVMs before version 19 print extra digits beyond
    2^53. A mean of 64-bit values can be that large, and reports should not depend on the JVM.
    """
    is_large = F.abs(number).between(2.0**53, 2.0**63)
    return F.when(is_large, _format_large(number)).otherwise(number.cast("string"))


def _format_large(number: Column) -> Column:
    """Format a double of magnitude 2^53 to 2^63: an even integer with at most four extra digits."""
    exact = (number / 2).try_cast("bigint").cast("decimal(19)") * 2
    candidates = (F.bround(exact, -digits) for digits in (4, 3, 2, 1))
    shortest = F.coalesce(
        *(F.when(x.cast("double") == number, x) for x in candidates), exact
    )
    mantissa = F.regexp_replace(shortest.cast("string"), r"^(-?\d)(\d+?)0*$", "$1.$2")
    return F.concat_ws("E", mantissa, F.length(F.abs(shortest).cast("string")) - 1)
