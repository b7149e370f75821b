"""Expressions that parse archive lines into typed fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from fields: U+0000 to U+0020, the ASCII control characters and the space.
PADDING = "".join(map(chr, range(0x21)))


def split_fields(line: Column, n_fields: int) -> Column:
    """Split on commas into ``n_fields`` fields plus the remainder. Quoting is not supported."""
    return F.split(line, ",", n_fields + 1)


def count_fields(line: Column) -> Column:
    """Count the fields in a line, excluding trailing empty fields."""
    return F.size(F.split(F.rtrim(line, F.lit(",")), ","))


def trim_padding(field: Column) -> Column:
    """Trim leading and trailing padding from a field."""
    # Padding is rare, and checking the first and last characters takes half the time of trimming.
    is_unpadded = (field >= "!") & (field.substr(-1, 1) >= "!")
    return F.when(is_unpadded | (field == ""), field).otherwise(
        F.btrim(field, F.lit(PADDING))
    )


def to_int64(field: Column) -> Column:
    """Parse a 64-bit integer (ASCII digits, optional sign and padding), or return null."""
    is_integer = field.rlike(r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z")
    return F.when(is_integer, field.try_cast("bigint"))


def parse_date(field: Column) -> Column:
    """Parse a ``yyyyMMdd`` field as a date, or return null if it is invalid."""
    iso_date = F.concat_ws(
        "-", field.substr(1, 4), field.substr(5, 2), field.substr(7, 2)
    )
    return F.when(field.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def percent_decode(encoded: Column) -> Column:
    """Decode a percent-encoded URI component."""
    decoded = F.try_url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), F.coalesce(decoded, F.lit(""))).otherwise(
        encoded
    )


def parse_file_year(file_name: Column) -> Column:
    """Parse the year from a file name that starts with four ASCII digits, or return null."""
    return F.when(
        file_name.rlike(r"\A[0-9]{4}"), file_name.substr(1, 4).try_cast("int")
    )
