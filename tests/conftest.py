import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from isotherm.sources.files import Files
from tests import awkward
from tests.support import GOLDEN_ARCHIVE, write_files, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("isotherm-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset to expose code that depends on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "4g")
        # Enlarge the code caches, since thousands of small jobs share much of their generated code.
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session options for one test and restore them afterwards."""
    original_conf = {}

    def set_option(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def sample_tables(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_tables():
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def golden_archive(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("golden"), GOLDEN_ARCHIVE)


@pytest.fixture
def crash(monkeypatch):
    """Return a context manager that simulates a crash just before or after a table commit."""

    @contextmanager
    def crash_at_commit(number=1, after=False):
        original_write_text = Files.write_text
        commit_counter = count(1)

        def failing_write_text(fs, path, text):
            should_fail = next(commit_counter) == number
            if after or not should_fail:
                original_write_text(fs, path, text)
            if should_fail:
                raise OSError("crash made up for the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="crash made up"
        ):
            patch.setattr(Files, "write_text", failing_write_text)
            yield

    return crash_at_commit
