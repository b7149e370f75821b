"""Test that task size stays bounded as tables grow and large jobs avoid unnecessary shuffles."""

import uuid
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq
import pytest

from isotherm.operators import layout, quality
from isotherm.plans.catalog import all_queries
from isotherm.sources import scratch, sizing
from tests import support
from tests.support import assert_matches_sql, parse_date, make_observation, write_tables

QUERIES = all_queries()
N_STATIONS = 40
N_READINGS = N_STATIONS * 3 * 40 * 2
SCALING_QUERIES = [
    "next_day_tmax_forecast",
    "climatological_outliers",
    "daily_normals",
    "cleaned_station_means",
    "quality_flag_classifier",
    "record_breaking_days",
    "fill_short_gaps",
    "temperature_spikes",
    "archive_ingest_job",
    "stuck_sensor_runs",
]


class StageMetrics(NamedTuple):
    n_tasks: int
    rows_read: int
    rows_shuffled: int


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Write tables for nearby synthetic stations, with 40 days around each of three year ends."""
    rng = np.random.default_rng(0)
    folder = tmp_path_factory.mktemp("network")
    station_ids = [f"S{n}" for n in range(N_STATIONS)]
    dates = [
        parse_date(f"{year}-12-10", n) for year in (1988, 1989, 1990) for n in range(40)
    ]
    rows = [
        make_observation(station_id, date, element, int(rng.normal(100, 80)))
        for date, station_id, element in product(dates, station_ids, ("TMIN", "TMAX"))
    ]
    lines = [
        (
            "main",
            f"{date.year}.csv",
            n,
            f"{station_id},{date:%Y%m%d},{element},{value},,,E,",
        )
        for n, (station_id, date, element, value, *_) in enumerate(rows, 1)
    ]
    issued_at = support.parse_timestamp("1992-01-06")
    change_log = [
        (n, "update", *rows[2 * n][:3], 7, None, issued_at) for n in range(N_STATIONS)
    ]
    stations = [
        support.make_station(station_id, 50 + n / 100, 8.0)
        for n, station_id in enumerate(station_ids)
    ]
    tables = write_tables(folder, stations=stations, obs_revisions=change_log)
    for table_name, table_rows in {
        "observations": rows,
        "archive_lines": lines,
    }.items():
        table = support.make_arrow_table(table_name, table_rows)
        pq.write_table(table, folder / f"{table_name}.parquet", row_group_size=400)
    return tables


@pytest.fixture
def stages_of(spark):
    """Return a function that runs an action and collects metrics for each of its stages."""
    sc = spark.sparkContext

    def collect_stage_metrics(action):
        job_group = uuid.uuid4().hex
        tracker = sc.statusTracker()
        sc.setJobGroup(job_group, "measured")
        action()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return [
            StageMetrics(
                stage.numTasks(),
                stage.inputRecords() + stage.shuffleReadRecords(),
                stage.shuffleWriteRecords(),
            )
            for stage in map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)
        ]

    return collect_stage_metrics


@pytest.fixture
def small_shares(configure, monkeypatch):
    """Default the session to one partition and lower the target partition sizes for tiny tables."""
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.files.minPartitionNum", "1")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(sizing, "SCAN_BYTES", 16_000)
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES", 500)
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_PARTITION", 16_000)


def run_and_verify_query(spark, name, tables):
    result = QUERIES[name].run(spark, tables)
    if QUERIES[name].sql:
        assert_matches_sql(result, QUERIES[name].sql, tables)
    else:
        assert result.collect()


def rows_shuffled(stages):
    return sum(stage.rows_shuffled for stage in stages)


@pytest.mark.parametrize("name", SCALING_QUERIES)
def test_large_stages_run_multiple_tasks(spark, network, small_shares, stages_of, name):
    stages = stages_of(lambda: run_and_verify_query(spark, name, network))
    assert min(stage.n_tasks for stage in stages if stage.rows_read >= 200) >= 3


def test_sizing_inherits_caller_config_without_mutating_it(
    spark, network, small_shares, configure
):
    configure("spark.sql.files.maxPartitionBytes", "2KB")
    configure("spark.sql.ansi.enabled", "false")
    original_conf = spark.conf.getAll
    sized_session = sizing.get_session_for_table(spark, network, "observations")
    assert sized_session.conf.get("spark.sql.files.maxPartitionBytes") == "2048"
    assert sized_session.conf.get("spark.sql.ansi.enabled") == "false"
    assert sized_session.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert int(sized_session.conf.get("spark.sql.shuffle.partitions")) > 1
    assert spark.conf.getAll == original_conf


def test_classifier_shuffles_examples_in_monthly_batches(spark, network, stages_of):
    stages = stages_of(
        lambda: run_and_verify_query(spark, "quality_flag_classifier", network)
    )
    assert rows_shuffled(stages) < N_READINGS / 2


def test_differences_between_neighbours_are_not_shuffled(spark, network, stages_of):
    stages = stages_of(
        lambda: run_and_verify_query(spark, "homogenized_series", network)
    )
    n_series_pairs = 2 * N_STATIONS * (N_STATIONS - 1)
    assert rows_shuffled(stages) < n_series_pairs


def test_missing_months_are_not_shuffled(spark, tmp_path, stages_of):
    dates = [
        parse_date(f"{year}-{month:02d}-01")
        for year in range(1900, 1990)
        for month in range(1, 13)
    ]
    station_ids = [f"S{n}" for n in range(N_STATIONS)]
    rows = [
        make_observation("unlisted", date, "TMAX", n % 37)
        for n, date in enumerate(dates)
    ]
    rows += [
        make_observation(station_id, dates[i], "TMAX", 20)
        for station_id in station_ids
        for i in (0, -1)
    ]
    stations = [
        support.make_station(station_id, 50 + n / 100, 8.0)
        for n, station_id in enumerate(station_ids)
    ]
    tables = write_tables(tmp_path, observations=rows, stations=stations)
    months = []
    reconstruct = QUERIES["reconstructed_monthly_series"].run
    stages = stages_of(lambda: months.extend(reconstruct(spark, tables).collect()))
    n_filled = sum(month.filled and month.uncertainty > 0 for month in months)
    assert n_filled == len(months) - len(rows) == N_STATIONS * (len(dates) - 2)
    assert rows_shuffled(stages) < n_filled / 2


def test_seeding_and_applying_revisions_avoid_full_shuffle(
    spark, network, stages_of, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_FILE", 1000)
    stages = stages_of(lambda: run_and_verify_query(spark, "apply_revisions", network))
    assert rows_shuffled(stages) < N_READINGS / 10


def test_rebalance_avoids_small_files_when_years_span_partitions(spark, tmp_path):
    df = spark.range(0, 800, numPartitions=8).selectExpr("id", "id % 5 AS year")
    layout.rebalance_if_small_files(df, "year").write.partitionBy("year").parquet(
        f"{tmp_path}/out"
    )
    assert len(list(tmp_path.glob("out/year=*/part-*"))) == 5


def test_large_log_for_all_stations_avoids_full_shuffle(
    spark, network, stages_of, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    stages = stages_of(
        lambda: run_and_verify_query(spark, "revised_summaries", network)
    )
    assert rows_shuffled(stages) < N_READINGS / 5


def test_deduplication_shuffles_each_row_once(spark, network, stages_of):
    stages = stages_of(
        lambda: run_and_verify_query(spark, "deduplicate_observations", network)
    )
    assert rows_shuffled(stages) < 1.1 * N_READINGS


def test_deduplication_preaggregates_skewed_stations(
    spark, tmp_path, stages_of, monkeypatch
):
    monkeypatch.setattr(quality, "BUSY_STATION_ROWS", 100)
    rows = [
        make_observation(
            station_id,
            parse_date("1880-01-01", n % 2),
            "TMAX",
            n % 3,
            "X" if n % 5 else None,
        )
        for station_id, n_rows in {"busy": 5000, "calm": 20}.items()
        for n in range(n_rows)
    ]
    tables = write_tables(tmp_path, observations=rows)
    stages = stages_of(
        lambda: run_and_verify_query(spark, "deduplicate_observations", tables)
    )
    assert rows_shuffled(stages) < 100


def test_quarantine_matches_sql_with_small_partitions(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(sizing, "SCAN_BYTES", 1000)
    assert (
        sizing.get_session_for_table(spark, awkward_tables, "archive_lines")
        is not spark
    )
    run_and_verify_query(spark, "archive_quarantine_job", awkward_tables)


def test_export_avoids_full_shuffle(
    spark, network, small_shares, stages_of, monkeypatch
):
    monkeypatch.setattr(layout, "MIN_ROWS_PER_FILE", 100)
    stages = stages_of(
        lambda: run_and_verify_query(spark, "yearly_archive_export", network)
    )
    assert rows_shuffled(stages) < N_READINGS / 10
