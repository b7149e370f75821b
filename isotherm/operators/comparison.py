"""Parse and compare published reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches everything after the station ID, trying the series format before the means format.
_REPORT_VALUES_PATTERN = r",(?:\[\(([^\[]*)\)\]|[^,]*,[^,]*)\z"


def parse_report(report: DataFrame) -> DataFrame:
    """Parse a means or series report into ``station_id, year, mean_tmin, mean_tmax``.

    ``year`` is null for a means report. A ``0.0`` placeholder for a missing mean is
    indistinguishable from a real zero and is parsed as 0.0.
    """

    def parse_mean(index: int) -> Column:
        return F.nanvl(F.get("fields", index).try_cast("double"), F.lit(None))

    line = F.col("line")
    series_entries = F.split(
        F.regexp_extract(line, _REPORT_VALUES_PATTERN, 1), r"\),\("
    )
    means_entries = F.array(F.concat(F.lit(","), F.substring_index(line, ",", -2)))
    return (
        report.withColumn(
            "station_id", F.regexp_replace(line, _REPORT_VALUES_PATTERN, "")
        )
        .withColumn(
            "entry",
            F.explode(
                F.when(line.endswith("]"), series_entries).otherwise(means_entries)
            ),
        )
        .withColumn("fields", F.split("entry", ","))
        .select(
            "station_id",
            F.nullif(F.get("fields", 0), F.lit("")).cast("int").alias("year"),
            parse_mean(1).alias("mean_tmin"),
            parse_mean(2).alias("mean_tmax"),
        )
    )


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries that were ``added``, ``removed`` or ``changed`` between two reports."""
    means = F.struct("mean_tmin", "mean_tmax")
    old_entries = parse_report(old).select("station_id", "year", means.alias("old"))
    new_entries = parse_report(new).select("station_id", "year", means.alias("new"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        old_entries.unionByName(new_entries, allowMissingColumns=True)
        .groupBy("station_id", "year")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "station_id",
            "year",
            change_type.alias("change"),
            F.col("old.mean_tmin").alias("old_tmin"),
            F.col("new.mean_tmin").alias("new_tmin"),
            F.col("old.mean_tmax").alias("old_tmax"),
            F.col("new.mean_tmax").alias("new_tmax"),
        )
    )
