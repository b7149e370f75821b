"""Ingest the live feed into a table, handling duplicate and late-arriving reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.dates import utc_date
from isotherm.sources.files import Files
from isotherm.sources.tables import SCHEMAS, empty_table, read_table
from isotherm.streaming.base import StreamJob

MAX_DELAY_DAYS = 3


def deduplicate_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Emit each message's ``report_id`` and ``columns`` once, in the batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a message to one task, whereas an aggregation
    combines them before the shuffle. A message is new if it has only one batch timestamp.
    Duplicates can be arbitrarily late, so state is never evicted. Requires ``update`` output mode.
    """
    return (
        reports.withColumn("batch_time", F.current_timestamp())
        .groupBy("report_id", *columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def delay_days() -> Column:
    """Return the days from observation date to UTC receipt date; negative if future-dated."""
    return F.datediff(utc_date(F.col("received_at")), "obs_date")


class FeedLanding(StreamJob):
    """Append each feed report exactly once, as either accepted or quarantined.

    Both outputs are partitions of one plain Parquet table with a directory per batch, so a batch
    is committed to both atomically.
    """

    schema = (
        f"{SCHEMAS['feed_reports']}, delay_days int, status string, quarantined boolean"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._files = Files(spark)
        self._path = f"{folder}/table"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_incomplete = F.isnull("obs_date") | F.isnull("element") | F.isnull("value")
        status = (
            F.when(is_incomplete, "incomplete")
            .when(F.col("delay_days") < 0, "future")
            .when(F.col("delay_days") > MAX_DELAY_DAYS, "late")
            .otherwise("on_time")
        )
        return (
            deduplicate_reports(stream_df, *stream_df.drop("report_id").columns)
            .withColumn("delay_days", delay_days())
            .withColumn("status", status)
            .withColumn("quarantined", F.col("status").isin("incomplete", "future"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with self._files.publishing(f"{self._path}/batch={batch_id}") as staging_dir:
            batch.write.mode("append").partitionBy("quarantined").parquet(staging_dir)

    def is_stored(self, batch_id: int) -> bool:
        return self._files.exists(f"{self._path}/batch={batch_id}")

    def result(self) -> DataFrame:
        if not self.is_stored(0):
            return empty_table(self.spark, self.schema)
        return read_table(self.spark, self._path, self.schema).drop("batch")

    def accepted(self) -> DataFrame:
        """Return valid reports, whose ``status`` is ``on_time`` or ``late``."""
        return self.result().filter(~F.col("quarantined")).drop("quarantined")

    def quarantine(self) -> DataFrame:
        """Return invalid reports, with the reason in ``status``: ``incomplete`` or ``future``."""
        return self.result().filter("quarantined").drop("quarantined")
