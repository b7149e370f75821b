"""Format typed rows as text. Missing means are null in tables; only reports use placeholders."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.formatting import format_double
from isotherm.operators.records import FLAG_FIELDS


def means_report(means: DataFrame) -> DataFrame:
    """Return ``station_id, line`` with lines ``ID,meanTMIN,meanTMAX``, using ``NaN`` for nulls."""
    formatted = (
        _format_mean(F.col(name), F.lit("NaN")) for name in ("mean_tmin", "mean_tmax")
    )
    line = F.concat_ws(",", "station_id", *formatted)
    return means.withColumn("line", line).drop("mean_tmin", "mean_tmax")


def series_report(series: DataFrame, zero_fill_last: bool = True) -> DataFrame:
    """Return ``station_id, line`` with lines ``ID,[(year,meanTMIN,meanTMAX),...]``.

    Missing means are written as ``NULL``, except in a station's last entry, where the established
    format uses ``0.0``. Set ``zero_fill_last=False`` to write ``NULL`` there too.
    """
    last_index = F.size("series") - 1

    def format_entry(entry: Column, index: Column) -> Column:
        null_text = F.when(
            F.lit(zero_fill_last) & (index == last_index), "0.0"
        ).otherwise("NULL")
        formatted = (
            _format_mean(entry[name], null_text) for name in ("mean_tmin", "mean_tmax")
        )
        return F.concat(
            F.lit("("), F.concat_ws(",", entry["year"], *formatted), F.lit(")")
        )

    entries = F.array_join(F.transform("series", format_entry), ",")
    line = F.concat("station_id", F.lit(",["), entries, F.lit("]"))
    return series.select("station_id", line.alias("line"))


def format_archive_line() -> Column:
    """Serialize a typed observation in the archive's eight-field format.

    Returns null if the row has no element or value, or if a field contains a comma or line break,
    which the unquoted format cannot represent.
    """
    date_text = F.replace(F.col("obs_date").cast("string"), F.lit("-"), F.lit(""))
    fields = (
        "station_id",
        date_text,
        "element",
        F.col("value").cast("string"),
        *FLAG_FIELDS,
    )
    text = F.concat_ws("", "station_id", "element", *FLAG_FIELDS)
    has_delimiter = reduce(or_, (text.contains(delimiter) for delimiter in ",\r\n"))
    is_valid = (
        F.col("element").isNotNull() & F.col("value").isNotNull() & ~has_delimiter
    )
    return F.when(
        is_valid, F.concat_ws(",", *(F.coalesce(field, F.lit("")) for field in fields))
    )


def _format_mean(mean: Column, null_text: Column) -> Column:
    return F.coalesce(format_double(mean), null_text)
