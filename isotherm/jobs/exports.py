"""Export typed observations for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.operators.layout import (
    cluster_sorted,
    rebalance_if_small_files,
    repeat_rows,
)
from isotherm.operators.records import temperatures
from isotherm.operators.rendering import format_archive_line
from isotherm.sources.files import Files, literal
from isotherm.sources.tables import read_table

QUARANTINE_FOLDER = "_set_aside"

_SORTED_SCHEMA = "station_id string, year int, element string, value bigint"


def export_by_station(
    observations: DataFrame, path: str, num_files: int | None = None
) -> None:
    """Write all readings to Parquet sorted by station and year, with each station in one file.

    A single task must write each station, however large. To limit the cost of skew, identical
    readings are pre-aggregated into one row with a count for the shuffle and sort, then expanded
    just before the write. ``num_files`` defaults to the session's shuffle partition count.
    """
    spark = observations.sparkSession
    num_files = num_files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        temperatures(observations)
        .groupBy("station_id", "year", "element", "value")
        .count()
    )
    clustered = cluster_sorted(counts, "station_id", ("year",), num_files)
    repeat_rows(clustered, "count").write.mode("errorifexists").parquet(path)


def index_station_export(spark: SparkSession, path: str) -> DataFrame:
    """Return each station-year's export file and row offsets relative to the station's first row.

    Offsets come from the Parquet row index metadata, so the readings are not sorted again.
    """
    station_start = F.min("first_row").over(
        Window.partitionBy("export_file", "station_id")
    )
    return (
        read_table(spark, path, _SORTED_SCHEMA)
        .groupBy(
            F.col("_metadata.file_name").alias("export_file"), "station_id", "year"
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.sum("value").alias("value_sum"),
            F.min("_metadata.row_index").alias("first_row"),
            F.max("_metadata.row_index").alias("last_row"),
        )
        .select(
            "station_id",
            "year",
            "n_readings",
            "value_sum",
            (F.col("first_row") - station_start).alias("first_offset"),
            (F.col("last_row") - station_start).alias("last_offset"),
            "export_file",
        )
    )


def export_yearly_files(observations: DataFrame, path: str) -> None:
    """Write a typed table as text files named ``YYYY_N.csv`` that the report jobs can read.

    Rows the format cannot represent are quarantined in ``_set_aside`` as JSON lines in the same
    pass. Text is written unchanged, so a padded id or element is trimmed when a job reads it.
    """
    fs = Files(observations.sparkSession)
    lines = rebalance_if_small_files(observations, "file_year").withColumn(
        "line", format_archive_line()
    )
    output_rows = lines.select(
        F.when(F.col("line").isNotNull(), F.col("file_year")).alias("year"),
        F.coalesce("line", F.to_json(F.struct(*observations.columns))).alias("line"),
    )
    with fs.publishing(path) as staging_dir:
        output_rows.write.partitionBy("year").text(f"{staging_dir}/_parts")
        fs.make_folder(f"{staging_dir}/{QUARANTINE_FOLDER}")
        part_files = enumerate(fs.glob(f"{literal(staging_dir)}/_parts/year=*/part-*"))
        fs.rename_all(
            {
                part_path: f"{staging_dir}/{_export_file_name(part_path, i)}"
                for i, part_path in part_files
            }
        )


def _export_file_name(part_path: str, file_index: int) -> str:
    year = part_path.split("/")[-2].removeprefix("year=")
    if not year.lstrip("-").isdigit():
        return f"{QUARANTINE_FOLDER}/{file_index:05d}.jsonl"
    return f"{int(year):04d}_{file_index:05d}.csv"
