"""Station monitors for the live feed: daily min/max pairs, contact sessions and record alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.dates import MICROS_PER_HOUR, time_slot, utc_date, week_number
from isotherm.functions.readings import (
    TMAX,
    TMIN,
    breaks_record,
    is_measured,
    is_temperature,
    when_element,
)
from isotherm.operators.daily import SERIES_KEY, filter_dated
from isotherm.operators.extremes import compute_monthly_records
from isotherm.operators.records import screen_readings
from isotherm.sources.snapshots import Note, SnapshotTable
from isotherm.streaming.base import UpsertStreamJob
from isotherm.streaming.feed import deduplicate_reports

_REPORT_SCHEMA = "struct<received_at: timestamp, report_id: bigint, value: bigint>"


class MinMaxPairs(UpsertStreamJob):
    """Track the latest TMIN and TMAX per station-day, and when both first became available.

    Min and max aggregations are unaffected by duplicates, so this job needs no state beyond its
    output table.
    """

    schema = (
        f"station_id string, obs_date date, week bigint, last_tmin {_REPORT_SCHEMA}, last_tmax {_REPORT_SCHEMA}, "
        "tmin_since timestamp, tmax_since timestamp"
    )
    partition_by = ("week",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        report = F.struct("received_at", "report_id", "value")
        return filter_dated(stream_df.filter(is_temperature() & is_measured())).select(
            "station_id",
            "obs_date",
            week_number(F.col("obs_date")).alias("week"),
            when_element(TMIN, report).alias("last_tmin"),
            when_element(TMAX, report).alias("last_tmax"),
            when_element(TMIN, "received_at").alias("tmin_since"),
            when_element(TMAX, "received_at").alias("tmax_since"),
        )

    def apply(self, batch: DataFrame, metadata: Note) -> None:
        def aggregate_station_days(df: DataFrame) -> DataFrame:
            return df.groupBy("station_id", "obs_date", "week").agg(
                *(F.max(name).alias(name) for name in ("last_tmin", "last_tmax")),
                *(F.min(name).alias(name) for name in ("tmin_since", "tmax_since")),
            )

        self.table.merge(batch, aggregate_station_days, metadata)

    def result(self) -> DataFrame:
        tmin = F.col("last_tmin.value")
        tmax = F.col("last_tmax.value")
        is_complete = tmin.isNotNull() & tmax.isNotNull()
        return self.table.read().select(
            "station_id",
            "obs_date",
            tmin.alias("tmin"),
            tmax.alias("tmax"),
            (tmax - tmin).alias("daily_range"),
            F.when(is_complete, F.greatest("tmin_since", "tmax_since")).alias(
                "complete_at"
            ),
        )


class ContactSessions(UpsertStreamJob):
    """Sessionize each station's reports, ending a session after more than 48 hours of inactivity.

    Sessions are stored per week, so a batch rewrites only the affected partitions rather than a
    station's full history. Sessions that span multiple weeks are merged on read.
    """

    SILENCE_HOURS = 48

    schema = "station_id string, week bigint, first_at timestamp, last_at timestamp, n_reports bigint"
    partition_by = ("week",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_reports(stream_df, "station_id", "received_at")

    def apply(self, batch: DataFrame, metadata: Note) -> None:
        # Reports in the same time slot share a session, so pre-aggregate by slot to reduce skew.
        received_at = F.col("received_at")
        slot = time_slot(received_at, self.SILENCE_HOURS)
        week = week_number(utc_date(received_at))
        intervals = batch.groupBy("station_id", week.alias("week"), slot).agg(
            F.min(received_at).alias("first_at"),
            F.max(received_at).alias("last_at"),
            F.count("*").alias("n_reports"),
        )
        self.table.merge(
            intervals, lambda df: self._joined_up(df, "station_id", "week"), metadata
        )

    def result(self) -> DataFrame:
        return self._joined_up(self.table.read(), "station_id")

    def _joined_up(self, intervals: DataFrame, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("first_at") - F.unix_micros(previous_end)
        return (
            intervals.withColumn(
                "is_new", gap_micros > self.SILENCE_HOURS * MICROS_PER_HOUR
            )
            .withColumn("session", F.count_if("is_new").over(window))
            .groupBy(*keys, "session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.sum("n_reports").alias("n_reports"),
            )
            .drop("session")
        )


class RecordAlerts(UpsertStreamJob):
    """Emit an alert for each report that breaks its station's archived record for the month.

    A redelivered report produces an identical alert, which is deduplicated on merge. The stream
    is stateless, so the join with the records can split a skewed station's reports across tasks.
    """

    schema = (
        "report_id bigint, station_id string, station_name string, obs_date date, element string, "
        "value bigint, old_record bigint, week bigint"
    )
    partition_by = ("week",)
    seed_tables = ("observations", "stations")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        columns = "station_id string, station_name string, element string, month int"
        self.records = SnapshotTable(
            spark, f"{folder}/records", f"{columns}, old_record bigint"
        )

    def seed(self, observations: DataFrame, stations: DataFrame) -> None:
        """Precompute and store monthly records so that batches do not have to scan the archive."""
        self.records.seed(
            compute_monthly_records(observations).join(stations, "station_id", "left")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        obs_date = F.col("obs_date")
        reports = filter_dated(screen_readings(stream_df))
        return reports.withColumns(
            {"month": F.month(obs_date), "week": week_number(obs_date)}
        )

    def apply(self, batch: DataFrame, metadata: Note) -> None:
        joined_df = self.records.read().join(batch, [*SERIES_KEY, "month"])
        self.table.merge(
            joined_df.filter(breaks_record(F.col("old_record"))),
            DataFrame.distinct,
            metadata,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("week")
