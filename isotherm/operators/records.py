"""Parse raw archive lines into validated temperature readings."""

from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.parsing import (
    count_fields,
    split_fields,
    parse_date,
    to_int64,
    trim_padding,
    parse_file_year,
)
from isotherm.functions.readings import (
    TMAX,
    TMIN,
    is_reading,
    is_valid_temperature,
    is_temperature,
)

OnError = Literal["fail", "drop"]

FILE_KEY = ["folder", "file_name"]

SHORT_LINE = "short_line"
MISSING_VALUE = "missing_value"
BAD_VALUE = "bad_value"
BAD_YEAR = "bad_year"

# The fields that follow the value on a line, in order.
FLAG_FIELDS = ("m_flag", "q_flag", "s_flag", "obs_time")


def parse_lines(lines: DataFrame, temperatures_only: bool = False) -> DataFrame:
    """Parse ``line``, adding ``station_id, date_text, element, value, flag_text, error``.

    ``error`` is ``short_line`` for fewer than three fields. On a temperature line it is
    ``missing_value`` if the fourth field is absent and ``bad_value`` if it is not an integer.
    Dates, flags and the values of other elements never make a line malformed.

    ``temperatures_only`` allows well-formed lines of other elements to be skipped before parsing.
    """
    line, n_fields = F.col("line"), F.col("n_fields")
    if temperatures_only:
        first_three_fields = F.substring_index(line, ",", 3)
        may_be_short = first_three_fields.endswith(",") | (first_three_fields == line)
        lines = lines.filter(line.contains("TM") | may_be_short)
    station_id, date, element, value, flags = (
        F.get("fields", index) for index in range(5)
    )
    parsed = _evaluate_once(
        _evaluate_once(lines, fields=split_fields(line, 4)),
        n_fields=F.when(value != "", 4).otherwise(count_fields(line)),
        station_id=trim_padding(station_id),
        element=F.when(element.isin(TMIN, TMAX), element).otherwise(
            trim_padding(element)
        ),
        value=to_int64(value),
    )
    value_error = F.when(n_fields < 4, MISSING_VALUE).otherwise(BAD_VALUE)
    error = F.when(n_fields < 3, SHORT_LINE).when(
        F.isnull("value") & is_temperature(), value_error
    )
    return parsed.withColumns(
        {
            "station_id": F.when(n_fields >= 3, F.col("station_id")),
            "element": F.when(n_fields >= 3, F.col("element")),
            "date_text": trim_padding(date),
            "flag_text": flags,
            "error": error,
        }
    ).drop("fields", "n_fields")


def with_file_year(parsed: DataFrame) -> DataFrame:
    """Add ``year`` from the ``file_name`` prefix; mark temperatures without one as ``bad_year``."""
    error = F.coalesce("error", F.when(F.isnull("year") & is_temperature(), BAD_YEAR))
    return _evaluate_once(parsed, year=parse_file_year(F.col("file_name"))).withColumn(
        "error", error
    )


def get_delivered_files(df: DataFrame) -> DataFrame:
    """Return the distinct ``folder, file_name, year`` of archive lines or a file listing."""
    return (
        df.select(FILE_KEY)
        .distinct()
        .withColumn("year", parse_file_year(F.col("file_name")))
    )


def with_date_and_flags(parsed: DataFrame) -> DataFrame:
    """Parse the date and flags, which reports don't use. Empty fields except the id become null."""
    flags = split_fields(F.col("flag_text"), len(FLAG_FIELDS))
    fields = {
        name: trim_padding(F.get(flags, index))
        for index, name in enumerate(FLAG_FIELDS)
    }
    fields["element"] = F.col("element")
    return parsed.withColumn("obs_date", parse_date(F.col("date_text"))).withColumns(
        {name: F.nullif(field, F.lit("")) for name, field in fields.items()}
    )


def validate(parsed: DataFrame, on_error: OnError = "fail") -> DataFrame:
    """Keep well-formed lines. Malformed lines fail the job or are dropped, per ``on_error``."""
    well_formed = F.col("error").isNull()
    if on_error == "drop":
        return parsed.filter(well_formed)
    if on_error != "fail":
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    file_col = next(
        (name for name in ("source_file", "file_name") if name in parsed.columns), None
    )
    # Including the partition id makes the check nondeterministic, so the optimizer cannot push
    # a later filter below it and silently discard the malformed line.
    message = F.format_string(
        "Malformed line (%s) in %s, partition %d: %s",
        "error",
        file_col or F.lit("the input"),
        F.spark_partition_id(),
        "line",
    )
    return parsed.filter(well_formed | F.raise_error(message).cast("boolean"))


def temperatures(observations: DataFrame) -> DataFrame:
    """Return the TMIN and TMAX rows that have a value, including flagged and sentinel values."""
    return observations.filter(is_reading())


def screen_readings(observations: DataFrame) -> DataFrame:
    """Return readings that are neither the missing-value sentinel nor flagged by the supplier."""
    return observations.filter(is_valid_temperature())


def by_file_year(observations: DataFrame) -> DataFrame:
    """Rename a typed table's ``file_year`` to ``year`` to match archive scans."""
    return observations.withColumnRenamed("file_year", "year")


def union_inputs(*inputs: DataFrame) -> DataFrame:
    """Union all inputs by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, inputs)


def _evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator so that each is evaluated only once.

    The optimizer inlines a projected expression into every filter that uses it, which would split
    each line a dozen times. The generator acts as an optimization barrier.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(record)))
