"""Base classes for streaming jobs, providing checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from isotherm.sources.snapshots import Note, SnapshotTable

# These jobs accept arbitrarily late data, so state is unbounded and is kept on disk in RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint in the same folder.

    Restarting with the same folder resumes from the checkpoint. Jobs that bootstrap from the
    archive list in ``seed_tables`` the tables to pass to ``seed`` before the first run.
    """

    seed_tables: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a micro-batch every ``interval``; if unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._store_once)
        )
        with _session_defaults(self.spark, STATE_DEFAULTS):
            return writer.start()

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Atomically commit one micro-batch of the transformed stream to the output."""

    @abstractmethod
    def is_stored(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, e.g. when replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def _store_once(self, batch: DataFrame, batch_id: int) -> None:
        if not self.is_stored(batch_id):
            self.store(batch, batch_id)
        elif self.is_stored(batch_id + 1):
            raise RuntimeError(
                f"The results in {self.folder} are ahead of the saved progress"
            )
        else:
            # The state store only commits if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()


class UpsertStreamJob(StreamJob):
    """A streaming job that upserts into a table, committing the batch ID along with the data."""

    schema: str
    partition_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = SnapshotTable(
            spark, f"{folder}/table", self.schema, self.partition_by
        )

    @abstractmethod
    def apply(self, batch: DataFrame, metadata: Note) -> None:
        """Apply a transformed micro-batch to the table in one commit that includes ``metadata``."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, {"batch_id": batch_id})

    def is_stored(self, batch_id: int) -> bool:
        return batch_id <= self.table.last_note().get("batch_id", -1)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset options; a streaming query copies its config at start."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
