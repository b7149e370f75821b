"""Audit raw archive files before any downstream processing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.parsing import parse_file_year
from isotherm.functions.readings import is_reading, is_temperature
from isotherm.operators.records import (
    BAD_VALUE,
    MISSING_VALUE,
    SHORT_LINE,
    parse_lines,
    temperatures,
)
from isotherm.sources.scratch import broadcast_if_small


def audit_files(lines: DataFrame) -> DataFrame:
    """Summarize numbered lines into record counts, error counts and validation status per file."""
    error = F.col("error")
    count_conditions = {
        "n_lines": F.lit(True),
        "n_readings": is_reading(),
        "n_other": ~is_temperature(),
        "n_short": error == SHORT_LINE,
        "n_missing_value": error == MISSING_VALUE,
        "n_bad_value": error == BAD_VALUE,
    }
    return (
        parse_lines(lines)
        .groupBy("folder", "file_name")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count_distinct(F.when(is_reading(), F.col("station_id"))).alias(
                "n_stations"
            ),
            F.min(F.when(error.isNotNull(), F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("passes", F.col("first_bad_line").isNull())
        .withColumn("has_year", parse_file_year(F.col("file_name")).isNotNull())
    )


def diff_deliveries(lines: DataFrame, old_folder: str, new_folder: str) -> DataFrame:
    """Return the added, removed and changed readings for files present in both folders.

    Values are compared as multisets per station, date and element. They are shuffled as counts and
    expanded into ``old_values`` and ``new_values`` only where the counts differ.
    """
    key = ("file_name", "station_id", "date_text", "element")
    is_old = F.col("folder") == old_folder
    is_new = F.col("folder") == new_folder
    delivery_lines = lines.filter(is_old | is_new)
    common_files = (
        delivery_lines.groupBy("file_name")
        .agg((F.bool_or(is_old) & F.bool_or(is_new)).alias("in_both"))
        .filter("in_both")
    )
    lines_to_compare = delivery_lines.join(
        broadcast_if_small(common_files), "file_name", "left_semi"
    )
    value_counts = (
        temperatures(parse_lines(lines_to_compare, temperatures_only=True))
        .groupBy(*key, "value")
        .agg(F.count_if(is_old).alias("n_old"), F.count_if(is_new).alias("n_new"))
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_list(F.struct("value", "n_old", "n_new"))).alias(
                "tallies"
            ),
            F.bool_or(F.col("n_old") != F.col("n_new")).alias("differs"),
        )
        .filter("differs")
    )
    change_type = (
        F.when(F.size("old_values") == 0, "added")
        .when(F.size("new_values") == 0, "removed")
        .otherwise("changed")
    )
    return value_counts.withColumns(
        {
            "old_values": _expand_value_counts("n_old"),
            "new_values": _expand_value_counts("n_new"),
        }
    ).select(*key, change_type.alias("change"), "old_values", "new_values")


def _expand_value_counts(count_field: str) -> Column:
    def repeat_value(entry: Column) -> Column:
        return F.array_repeat(entry["value"], entry[count_field].cast("int"))

    return F.flatten(F.transform("tallies", repeat_value))
