"""Tests that loads are resumable and idempotent. Malformed lines are synthetic test data."""

import pytest

from isotherm import merge_summaries
from isotherm.jobs import incremental
from isotherm.jobs.ingest import IngestedArchive
from tests.support import (
    GOLDEN_SUMMARIES,
    parse_date,
    make_df,
    collect_rows,
    write_files,
)


def make_delivery_df(spark, folder, files):
    rows = [
        (folder, name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]
    return make_df(spark, "archive_lines", rows)


@pytest.mark.parametrize("step, after", [(1, False), (2, False), (2, True), (3, True)])
def test_load_resumes_after_crash(spark, golden_archive, tmp_path, crash, step, after):
    table = incremental.station_year_table(spark, str(tmp_path))
    with crash(step, after):
        incremental.load_new_files(spark, golden_archive, table, files_per_step=1)
    committed_years = [1880, 1881, 1883][: step - 1 + after]
    assert (
        sorted({year for (year,) in collect_rows(table.read(), "year")})
        == committed_years
    )
    for _ in range(2):
        assert incremental.load_new_files(spark, golden_archive, table) == 0
        assert collect_rows(merge_summaries(table.read())) == GOLDEN_SUMMARIES


def test_load_reads_only_new_files(spark, tmp_path):
    table = incremental.station_year_table(spark, f"{tmp_path}/table")
    archive = write_files(tmp_path / "in", {"a/1880.csv": ["A,x,TMAX,1"]})
    incremental.load_new_files(spark, archive, table)
    write_files(
        tmp_path / "in", {"a/1880.csv": ["would fail"], "b/1880.csv": ["A,x,TMAX,2"]}
    )
    incremental.load_new_files(spark, [archive, f"{archive}/b"], table)
    assert collect_rows(table.read()) == [("A", 1880, 0, 0, 3, 2)]


def test_correction_replaces_only_rows_from_matching_source_file(spark, tmp_path):
    table = incremental.station_file_table(spark, str(tmp_path))
    initial_files = {
        "1880.csv": ["A,x,TMAX,1"],
        "1881.csv": ["A,x,TMAX,2"],
        "1882.csv": ["A,x,TMAX,4"],
    }
    incremental.load_delivery(make_delivery_df(spark, "main", initial_files), table)
    incremental.load_delivery(
        make_delivery_df(spark, "keyed", {"1880.csv": ["A,x,TMAX,8"]}), table
    )
    unaffected_files = [
        path for path in table.read().inputFiles() if "year=1882" in path
    ]
    corrected_df = make_delivery_df(
        spark, "resent", {"1880.csv": ["A,x,TMAX,16"], "1881.csv": ["A,x,SNOW,1"]}
    )
    for _ in range(2):
        incremental.load_delivery(corrected_df, table, corrects="main")
        assert collect_rows(table.read(), "year", "tmax_sum") == [
            (1880, 8),
            (1880, 16),
            (1882, 4),
        ]
    assert unaffected_files and set(unaffected_files) <= set(table.read().inputFiles())


def test_ingest_splits_lines_between_table_and_quarantine(spark, tmp_path, crash):
    archive = IngestedArchive(spark, str(tmp_path))
    files = {
        "1880.csv": ["A,18800229,TMAX,5,,X, E ,0700,more", "A,x"],
        "notes": [",x,PRCP,trace"],
    }
    with crash():
        archive.ingest(make_delivery_df(spark, "main", files))
    for _ in range(2):
        archive.ingest(make_delivery_df(spark, "main", files))
        assert [row[1:] for row in collect_rows(archive.observations())] == [
            (
                "1880.csv",
                1,
                1880,
                "A",
                parse_date("1880-02-29"),
                "TMAX",
                5,
                None,
                "X",
                "E",
                "0700",
            ),
            ("notes", 1, None, "", None, "PRCP", None, None, None, None, None),
        ]
        assert collect_rows(archive.quarantine()) == [
            ("main", "1880.csv", 2, "A,x", "short_line")
        ]


def test_ingesting_corrected_file_clears_its_quarantined_lines(spark, tmp_path):
    archive = IngestedArchive(spark, str(tmp_path))
    archive.ingest(
        make_delivery_df(
            spark, "main", {"1880.csv": ["A,x,TMAX,?"], "1880b": ["B,x,TMAX,2"]}
        )
    )
    archive.ingest(make_delivery_df(spark, "main", {"1880.csv": ["A,x,TMAX,1"]}))
    assert collect_rows(archive.observations(), "station_id", "value") == [
        ("A", 1),
        ("B", 2),
    ]
    assert collect_rows(archive.quarantine()) == []
