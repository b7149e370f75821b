"""Test mutable tables and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from isotherm.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_shared_folder,
)

SCHEMA = "year int, n bigint"
FIRST_ROWS = [(None, 1), (1880, 2), (1881, 3)]


def sum_by_year(df):
    return df.groupBy("year").agg(F.sum("n").alias("n"))


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    assert Path(create_scratch_folder(spark, "test")).parent == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "k8s://host", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
