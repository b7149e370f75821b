"""Load raw archive lines into a typed table partitioned by year, quarantining malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.records import (
    FILE_KEY,
    get_delivered_files,
    parse_lines,
    with_date_and_flags,
    with_file_year,
)
from isotherm.sources.archive import Paths, read_numbered_lines, list_complete_files
from isotherm.sources.snapshots import SnapshotTable
from isotherm.sources.tables import RECORD_SCHEMA

_SCHEMA = (
    f"folder string, file_name string, line_no bigint, year int, {RECORD_SCHEMA}, "
    "rejected boolean, line string, error string"
)


class IngestedArchive:
    """A table that stores each ingested line as a typed observation or a quarantined record.

    Both are partitions of the same table, so they are written in one pass and updated atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.table = SnapshotTable(
            spark, path, _SCHEMA, partition_by=["rejected", "year"]
        )

    def ingest_files(self, inputs: Paths) -> None:
        """Load text files, keyed by full path. The inputs must include every part of each file."""
        listing = list_complete_files(self._spark, inputs)
        self.ingest(read_numbered_lines(self._spark, inputs), listing)

    def ingest(self, lines: DataFrame, listing: DataFrame | None = None) -> None:
        """Load numbered lines. Reloading a file replaces its rows instead of duplicating them.

        Files come from ``listing``, which may include empty files, or otherwise from ``lines``.
        """
        is_rejected = F.col("error").isNotNull()
        records = with_date_and_flags(with_file_year(parse_lines(lines))).withColumns(
            {"rejected": is_rejected, "line": F.when(is_rejected, F.col("line"))}
        )
        files = get_delivered_files(lines if listing is None else listing)
        keys_to_replace = files.withColumn("rejected", F.explode(F.lit([False, True])))
        self.table.replace(keys_to_replace, FILE_KEY, records)

    def observations(self) -> DataFrame:
        """Return accepted lines for all elements as typed rows, with their file and line number."""
        return (
            self.table.read()
            .filter(~F.col("rejected"))
            .drop("rejected", "line", "error")
        )

    def quarantine(self) -> DataFrame:
        """Return rejected lines with their file, line number, raw text and rejection reason."""
        return (
            self.table.read()
            .filter("rejected")
            .select(*FILE_KEY, "line_no", "line", "error")
        )
