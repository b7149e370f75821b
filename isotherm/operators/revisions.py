"""Process the supplier's change log: resolve the latest revisions, apply them and track history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.membership import KeyBloomFilter, with_key_match_flag
from isotherm.operators.records import by_file_year
from isotherm.operators.summaries import (
    STATION_YEAR_KEY,
    row_summary_columns,
    summary_aggs,
)
from isotherm.sources.scratch import materialize

READING_KEY = ["station_id", "obs_date", "element"]
CHANGE_KINDS = ("insert", "update", "delete")

_PRECEDENCE = ("issued_at", "revision_id")


def filter_valid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions whose ``change_kind`` is insert, update or delete."""
    return revisions.filter(F.col("change_kind").isin(*CHANGE_KINDS))


def filter_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions with an unsupported ``change_kind``, which cannot be applied."""
    return revisions.filter(~F.col("change_kind").isin(*CHANGE_KINDS))


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each reading, with ``file_year`` derived from ``obs_date``.

    Ties on ``issued_at`` are broken by the highest ``revision_id``.
    """
    revision = F.struct(*_PRECEDENCE, "change_kind", "value", "q_flag")
    return (
        filter_valid_revisions(revisions)
        .groupBy(READING_KEY)
        .agg(F.max(revision).alias("latest"))
        .select(*READING_KEY, "latest.*", F.year("obs_date").alias("file_year"))
    )


def drop_deleted(revised: DataFrame) -> DataFrame:
    """Drop deleted observations. The remaining rows keep their source ``revision_id``, if any."""
    is_deleted = F.col("change_kind").eqNullSafe("delete")
    return revised.filter(~is_deleted).drop("change_kind", "issued_at")


def recompute_affected_summaries(
    readings: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    """Recompute the summary of each station-year where the latest revisions add or remove a row.

    Late-arriving readings are stored under a later year than their date, so the change log alone
    cannot identify the affected station-years. They are found by flagging the revised readings of
    the log's stations, whose unchanged readings contribute to the new sums. A station-year left
    without readings has zero counts.
    """
    stations = materialize(latest_revisions.select("station_id").distinct())
    candidate_readings = KeyBloomFilter(stations, ["station_id"]).passing(readings)
    existing = with_key_match_flag(
        candidate_readings, latest_revisions, READING_KEY, "touched"
    )

    def to_summary_input(df: DataFrame, is_included: Column) -> DataFrame:
        element = F.when(is_included & F.isnotnull("value"), F.col("element")).alias(
            "element"
        )
        return by_file_year(df).select(*STATION_YEAR_KEY, "touched", element, "value")

    is_upsert = F.col("change_kind") != "delete"
    changes = to_summary_input(
        latest_revisions.withColumn("touched", F.lit(True)), is_upsert
    )
    return (
        to_summary_input(existing, F.isnull("touched"))
        .union(changes)
        .select(*STATION_YEAR_KEY, "touched", *row_summary_columns())
        .groupBy(*STATION_YEAR_KEY)
        .agg(F.bool_or("touched").alias("touched"), *summary_aggs())
        .filter("touched")
        .drop("touched")
    )


def compute_validity_periods(revisions: DataFrame) -> DataFrame:
    """Assign each reading's revisions a version number and a validity period (SCD Type 2).

    The log is range-partitioned evenly, so a reading with many revisions is spread across tasks.
    Only readings that span a partition boundary need data from another partition.
    """
    is_delete = F.col("change_kind") == "delete"
    partitioned = materialize(
        filter_valid_revisions(revisions)
        .drop("q_flag")
        .distinct()
        .repartitionByRange(*READING_KEY, *_PRECEDENCE)
        .withColumn("slice", F.spark_partition_id())
    )
    reading_window = Window.partitionBy(READING_KEY).orderBy("slice")
    boundary_offsets = (
        partitioned.groupBy(*READING_KEY, "slice")
        .agg(F.count("*").alias("n_versions"), F.min("issued_at").alias("starts_at"))
        .select(
            *READING_KEY,
            "slice",
            (F.sum("n_versions").over(reading_window) - F.col("n_versions")).alias(
                "n_earlier"
            ),
            F.lead("starts_at").over(reading_window).alias("next_starts_at"),
        )
        .filter((F.col("n_earlier") > 0) | F.col("next_starts_at").isNotNull())
    )
    local_window = Window.partitionBy(*READING_KEY, "slice").orderBy(*_PRECEDENCE)
    version = F.row_number().over(local_window) + F.coalesce("n_earlier", F.lit(0))
    # Safe to broadcast: there are at most two rows per shuffle partition, one for each boundary.
    return (
        partitioned.join(F.broadcast(boundary_offsets), [*READING_KEY, "slice"], "left")
        .select(
            "revision_id",
            *READING_KEY,
            "change_kind",
            F.when(~is_delete, F.col("value")).alias("value"),
            version.cast("int").alias("version"),
            F.col("issued_at").alias("valid_from"),
            F.coalesce(F.lead("issued_at").over(local_window), "next_starts_at").alias(
                "valid_to"
            ),
        )
        .withColumn("is_current", F.col("valid_to").isNull() & ~is_delete)
    )
