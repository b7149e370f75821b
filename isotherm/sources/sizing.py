"""Partition sizing that keeps the data volume per task constant as a table grows.

Spark sizes tasks by compressed bytes. A reading takes under 4 bytes on disk but about 80 in a
sort, and a packed monthly row of 50 shuffle bytes explodes into up to 31 such rows. With default
settings, a task therefore gets tens of millions of rows and spills when sorting or aggregating.
"""

import re

from pyspark.sql import SparkSession

from isotherm.sources.files import Files

SCAN_BYTES = 8 << 20
SHUFFLE_BYTES = 8 << 20
STORED_BYTES_PER_PARTITION = 4 << 20

_FILES_PER_TASK = 32
_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_session_for_table(spark: SparkSession, tables: str, name: str) -> SparkSession:
    """Return a session tuned for a job that sorts or groups most of a table's rows.

    If the table exceeds ``SCAN_BYTES``, create a session in the same application with the caller's
    configuration, adjusted for smaller partitions where needed. The caller's session is not
    modified. DataFrames from both sessions can be combined, but temporary views are not shared.
    """
    fs = Files(spark)
    path = f"{tables}/{name}.parquet"
    if not fs.exists(path) or (n_bytes := fs.size(path)) <= SCAN_BYTES:
        return spark
    tuned_session = spark.newSession()
    inherited_conf = tuned_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            tuned_session.conf.set(key, value)
    limits = {
        "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
        "spark.sql.files.openCostInBytes": SCAN_BYTES // _FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
    }
    for key, limit in limits.items():
        tuned_session.conf.set(key, min(_parse_byte_size(spark.conf.get(key)), limit))
    min_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or spark.conf.get(_PARTITIONS)
    )
    for key in (_PARTITIONS, _INITIAL_PARTITIONS):
        tuned_session.conf.set(
            key, max(min_partitions, n_bytes // STORED_BYTES_PER_PARTITION + 1)
        )
    return tuned_session


def _parse_byte_size(setting: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
