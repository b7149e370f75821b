"""Apply the supplier's change log to the observation and summary tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.readings import is_temperature
from isotherm.operators.layout import rebalance_if_small_files, rebalance
from isotherm.operators.membership import anti_join_keys
from isotherm.operators.records import temperatures
from isotherm.operators.revisions import (
    READING_KEY,
    get_latest_revisions,
    recompute_affected_summaries,
    filter_invalid_revisions,
    drop_deleted,
)
from isotherm.operators.summaries import STATION_YEAR_KEY
from isotherm.sources.scratch import materialize
from isotherm.sources.snapshots import SnapshotTable
from isotherm.sources.tables import SCHEMAS, empty_table

_SCHEMA = (
    f"{SCHEMAS['observations']}, "
    "revision_id bigint, issued_at timestamp, change_kind string, origin int"
)
# Values of `origin`: file_year matches obs_date, does not match it, or the row is a revision.
_ON_TIME, _MISFILED, _REVISED = range(3)


class RevisedObservations:
    """An observation table, partitioned by year, into which revisions are upserted.

    Revised rows store their revision's issue time and deleted rows remain as tombstones, so
    applying change log batches is idempotent and order-independent. Each year is subpartitioned
    by ``origin`` so that a batch can identify the partitions that contain its readings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(
            spark, f"{path}/observations", _SCHEMA, ["file_year", "origin"]
        )
        self._set_aside = SnapshotTable(
            spark, f"{path}/set_aside", SCHEMAS["obs_revisions"]
        )

    def seed(self, observations: DataFrame) -> None:
        """Initialize the table from unrevised observations if it does not exist yet."""
        if not self.table.exists():
            self.table.seed(
                _align_to_table_schema(
                    rebalance_if_small_files(observations, "file_year")
                )
            )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert a batch of revisions. From other years, only misfiled rows' dates are read."""
        self._set_aside.merge(filter_invalid_revisions(revisions), DataFrame.distinct)
        incoming = materialize(get_latest_revisions(revisions))
        years = incoming.select("file_year").distinct()
        origin = F.col("origin")
        in_batch_years = F.year("obs_date").isin([year for (year,) in years.collect()])
        misfiled = self.table.read().filter((origin == _MISFILED) & in_batch_years)
        partitions = years.withColumn("origin", F.explode(F.lit([_ON_TIME, _REVISED])))

        def upsert(existing: DataFrame) -> DataFrame:
            # A revision always supersedes an unrevised row, so only revisions need to be ranked.
            previous = existing.filter(origin == _REVISED).select(incoming.columns)
            latest = _align_to_table_schema(
                get_latest_revisions(previous.union(incoming))
            )
            unrevised = anti_join_keys(
                existing.filter(origin != _REVISED), incoming, READING_KEY
            )
            return unrevised.unionByName(rebalance(latest, "file_year"))

        self.table.update(partitions.union(misfiled.select(partitions.columns)), upsert)

    def current(self) -> DataFrame:
        """Return the current observations, each with its revision id if it was revised."""
        return drop_deleted(self.table.read()).drop("origin")

    def set_aside(self) -> DataFrame:
        """Return the revisions that were quarantined because their change kind is unknown."""
        return self._set_aside.read()


def revise_summaries(
    observations: DataFrame, revisions: DataFrame, table: SnapshotTable
) -> None:
    """Update the station-year table from unrevised observations and the full change log to date.

    Affected summaries are recomputed rather than adjusted by a delta, so the update is
    idempotent. Summaries with no remaining readings are deleted.
    """
    latest = materialize(get_latest_revisions(revisions.filter(is_temperature())))
    affected = materialize(
        recompute_affected_summaries(temperatures(observations), latest)
    )
    updates = affected.filter(F.col("tmin_count") + F.col("tmax_count") > 0)
    table.replace(
        affected.select(*STATION_YEAR_KEY), STATION_YEAR_KEY, rebalance(updates, "year")
    )


def _align_to_table_schema(df: DataFrame) -> DataFrame:
    """Add missing table columns as nulls to observations or revisions, and derive ``origin``."""
    aligned = df.unionByName(
        empty_table(df.sparkSession, _SCHEMA), allowMissingColumns=True
    )
    origin = (
        F.when(F.isnotnull("revision_id"), _REVISED)
        .when(~F.year("obs_date").eqNullSafe(F.col("file_year")), _MISFILED)
        .otherwise(_ON_TIME)
    )
    return aligned.withColumn("origin", origin)
