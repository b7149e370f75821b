"""Test that change log results are unaffected by batching, ordering, replays or crashes."""

import uuid

import pytest
from pyspark.sql import functions as F

from isotherm.jobs.incremental import seed_station_years, station_year_table
from isotherm.jobs.revisions import RevisedObservations, revise_summaries
from isotherm.operators.revisions import compute_validity_periods
from isotherm.plans.maintenance import APPLY_REVISIONS_SQL, REVISED_SUMMARIES_SQL
from isotherm.sources import scratch
from isotherm.sources.tables import load_tables, store_table
from tests.support import (
    assert_matches_sql,
    parse_date,
    make_df,
    parse_timestamp,
    make_observation,
    collect_rows,
)

MONDAY = parse_timestamp("1992-01-06")


@pytest.fixture
def observations_and_log(spark, awkward_tables):
    return load_tables(spark, awkward_tables, "observations", "obs_revisions")


def test_applies_out_of_order_batches(
    spark, awkward_tables, observations_and_log, tmp_path, crash
):
    observations, change_log = observations_and_log
    store = RevisedObservations(spark, str(tmp_path))
    store.seed(observations)
    is_first_week = F.col("issued_at") == MONDAY
    store.apply(change_log.filter(~is_first_week))
    with crash(2):
        store.apply(change_log.filter(is_first_week))
    for _ in range(2):
        store.apply(change_log.filter(is_first_week))
        assert_matches_sql(store.current(), APPLY_REVISIONS_SQL, awkward_tables)
    unknown_kinds_sql = (
        "SELECT DISTINCT * FROM obs_revisions WHERE change_kind IN ('UPDATE', 'review')"
    )
    assert_matches_sql(store.set_aside(), unknown_kinds_sql, awkward_tables)


def test_summaries_update_as_log_grows(
    spark, awkward_tables, observations_and_log, tmp_path
):
    observations, change_log = observations_and_log
    table = station_year_table(spark, str(tmp_path))
    seed_station_years(observations, table)
    for log_snapshot in (
        change_log.filter(F.col("issued_at") == MONDAY),
        change_log,
        change_log,
    ):
        revise_summaries(observations, log_snapshot, table)
    assert_matches_sql(table.read(), REVISED_SUMMARIES_SQL, awkward_tables)


def test_only_affected_summaries_are_recomputed(spark, tmp_path):
    late_row = make_observation("A", parse_date("1880-12-31"), "TMAX", 1, year=1881)
    other_rows = [
        make_observation("B", parse_date(f"{year}-01-01"), "TMAX", 1)
        for year in (1881, 1882)
    ]
    table = station_year_table(spark, str(tmp_path))
    seed_station_years(make_df(spark, "observations", [late_row, *other_rows]), table)
    unaffected_files = {
        path for path in table.read().inputFiles() if "year=1882" in path
    }
    change_log = make_df(
        spark, "obs_revisions", [(1, "update", *late_row[:3], 7, None, MONDAY)]
    )
    # Duplicate B's readings so that recomputing its summaries would double-count them.
    revise_summaries(
        make_df(spark, "observations", [late_row, *other_rows, *other_rows]),
        change_log,
        table,
    )
    sums = collect_rows(table.read(), "station_id", "year", "tmax_sum")
    assert sums == [("A", 1880, 7), ("B", 1881, 1), ("B", 1882, 1)]
    assert unaffected_files and unaffected_files <= set(table.read().inputFiles())


@pytest.fixture
def shuffled_rows(spark, configure, monkeypatch):
    """Disable key broadcasts and return a function that counts the rows an action shuffles."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    sc = spark.sparkContext

    def count_shuffled_rows(action):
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
        status_store = sc._jsc.sc().statusStore()
        return sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        )

    return count_shuffled_rows


def test_small_change_log_avoids_full_table_shuffle(spark, tmp_path, shuffled_rows):
    rows = [
        make_observation(f"S{n % 50}", parse_date("1880-01-01", n // 50), "TMAX", n)
        for n in range(50_000)
    ]
    observations = store_table(
        make_df(spark, "observations", rows), f"{tmp_path}/observations"
    )
    changes = [(n, "update", *rows[n][:3], 7, None, MONDAY) for n in range(0, 5000, 50)]
    change_log = make_df(spark, "obs_revisions", changes)
    store = RevisedObservations(spark, f"{tmp_path}/store")
    summaries = station_year_table(spark, f"{tmp_path}/summaries")
    store.seed(observations)
    seed_station_years(observations, summaries)
    unaffected_files = {
        path for path in store.table.read().inputFiles() if "=1880" not in path
    }
    assert 0 < shuffled_rows(lambda: store.apply(change_log)) < len(rows) / 50
    summary_shuffle_rows = shuffled_rows(
        lambda: revise_summaries(observations, change_log, summaries)
    )
    assert 0 < summary_shuffle_rows < len(rows) / 20
    assert unaffected_files and unaffected_files <= set(store.table.read().inputFiles())
    assert store.current().count() == len(rows)


def test_validity_periods_with_a_skewed_key(spark):
    def make_revision(revision_id, station_id):
        issued_at = parse_timestamp("1992-01-06", days=revision_id // 150)
        return (
            revision_id,
            "update",
            station_id,
            parse_date("1880-01-01"),
            "TMAX",
            revision_id,
            None,
            issued_at,
        )

    rows = [make_revision(revision_id, "busy") for revision_id in range(1000)]
    rows += [make_revision(1000, "a"), make_revision(1001, "z")]
    history = compute_validity_periods(
        make_df(spark, "obs_revisions", rows[::-1] + rows[:50])
    )
    hot_key_rows = (
        history.filter(F.col("station_id") == "busy").orderBy("revision_id").collect()
    )
    assert [row.version for row in hot_key_rows] == list(range(1, 1001))
    assert [row.valid_to for row in hot_key_rows] == [
        row.valid_from for row in hot_key_rows[1:]
    ] + [None]
    assert collect_rows(history.filter("is_current"), "revision_id") == [
        (999,),
        (1000,),
        (1001,),
    ]
