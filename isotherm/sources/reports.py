"""Read and write text reports: folders of headerless files with one line per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.layout import cluster_sorted
from isotherm.sources.files import Files, literal


def write_report(report: DataFrame, path: str, replace: bool = False) -> None:
    """Publish ``station_id, line`` rows as text files that are each sorted by station.

    The output folder becomes visible only once the report is complete. It must not already exist
    unless ``replace`` is set, in which case the entire folder is replaced.
    """
    with Files(report.sparkSession).publishing(path, replace) as staging_path:
        add_report_files(report, staging_path)


def add_report_files(
    report: DataFrame, folder: str, split_by: tuple[str, ...] = ()
) -> None:
    """Append sorted report files to a folder, optionally partitioned by ``split_by`` columns."""
    (
        cluster_sorted(report, by=(*split_by, "station_id"), order=())
        .select(*split_by, "line")
        .write.mode("append")
        .partitionBy(*split_by)
        .text(folder)
    )


def read_report(spark: SparkSession, path: str, by_year: bool = False) -> DataFrame:
    """Read a report as ``station_id, line``; ``by_year`` adds the ``year`` partition column."""
    lines = spark.read.schema("line string").text(
        literal(path), recursiveFileLookup=True
    )
    columns = [F.substring_index("line", ",", 1).alias("station_id"), "line"]
    if by_year:
        year = F.substring_index(
            F.substring_index("_metadata.file_path", "/year=", -1), "/", 1
        )
        columns.insert(0, year.cast("int").alias("year"))
    return lines.select(columns)
