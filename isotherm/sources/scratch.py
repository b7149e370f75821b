"""Keep intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from isotherm.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be accessible to all executors.

    If none is configured, fall back to a temporary folder in local mode and raise otherwise.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = f"file:{Path(tempfile.gettempdir(), f'isotherm-{uuid.uuid4().hex}')}"
        Files(spark).make_folder(folder, temporary=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    Files(spark).make_folder(folder, temporary=True)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame is within the broadcast row limit."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, such as join keys, for joins with a much larger table.

    Hint a broadcast join if the row count is within the limit. Otherwise hint a sort-merge join:
    both sides are then plain shuffles, so adaptive query execution can split skewed partitions.
    """
    materialized = materialize(rows)
    return materialized.hint("broadcast" if fits_broadcast(materialized) else "merge")
