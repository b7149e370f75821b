"""Tests for the command-line interface. Malformed lines are synthetic test data."""

import subprocess
import sys
from pathlib import Path

import pytest

import isotherm
from isotherm.cli import main
from isotherm.jobs.incremental import station_file_table, station_year_table
from isotherm.jobs.ingest import IngestedArchive
from isotherm.jobs.revisions import RevisedObservations
from isotherm.plans import maintenance, means
from tests.support import (
    GOLDEN_MEANS,
    GOLDEN_SERIES,
    GOLDEN_SUMMARIES,
    assert_matches_sql,
    read_report_lines,
    collect_rows,
    run_sql,
    write_files,
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_cli_runs_as_subprocess(golden_archive, out):
    command = [sys.executable, "-m", "isotherm", "station-series", golden_archive]
    options = {
        "cwd": Path(isotherm.__file__).parents[1],
        "capture_output": True,
        "timeout": 300,
    }
    assert subprocess.run(command, **options).returncode == 2
    assert subprocess.run([*command, out], **options).returncode == 0
    assert read_report_lines(out) == GOLDEN_SERIES


@pytest.mark.parametrize(
    "command", ["station-means", "summarized-means", "station-series"]
)
def test_exit_codes(run, golden_archive, tmp_path, out, capsys, command):
    malformed_archive = write_files(
        tmp_path / "broken", {"1885.csv": ["STA00000001,x,TMAX,1.5"]}
    )
    assert run(command) == run(command, golden_archive) == 2
    assert run(command, tmp_path / "nothing", out) == 1
    assert run(command, golden_archive, malformed_archive, out) == 1
    assert "STA00000001,x,TMAX,1.5" in capsys.readouterr().err
    assert run(command, "--skip-malformed", golden_archive, malformed_archive, out) == 0
    assert run(command, golden_archive, out) == 1
    assert run(command, golden_archive, golden_archive, out, "--replace") == 0
    assert read_report_lines(out) == (
        GOLDEN_SERIES if command == "station-series" else GOLDEN_MEANS
    )


def test_year_means_reports_single_year(run, golden_archive, out):
    assert run("year-means", golden_archive, 1881, out) == 0
    assert read_report_lines(out) == ["STA00000001,NaN,200.0", "STA00000002,20.0,70.0"]


def test_span_series_reports_year_range(run, golden_archive, out):
    assert (
        run("span-series", golden_archive, 1882, 1889, out, "--exact", "--no-zero-fill")
        == 0
    )
    assert read_report_lines(out) == [
        "STA00000001,[(1883,40.0,NULL)]",
        "STA00000005,[(1883,NULL,11.333333333333334)]",
    ]


def test_table_series_replace_overwrites_existing_report(run, small_tables, out):
    command = ["table-series", f"{small_tables}/observations.parquet", out]
    assert run(*command) == 0
    previous_files = set(out.glob("part-*"))
    assert run(*command, "--exact", "--no-zero-fill", "--replace") == 0
    assert previous_files.isdisjoint(out.iterdir())
    expected = run_sql(means.EXACT_SERIES_REPORT_SQL, small_tables)["line"].to_pylist()
    assert read_report_lines(out) == sorted(expected)


def test_yearly_reports_prints_failed_year_and_exits_nonzero(
    run, golden_archive, tmp_path, out, capsys
):
    malformed_archive = write_files(tmp_path / "broken", {"1881.txt": ["cut off"]})
    assert run("yearly-reports", golden_archive, malformed_archive, out) == 1
    assert (
        f"1881: short_line in file:{malformed_archive}/1881.txt: 'cut off'"
        in capsys.readouterr().err
    )
    assert sorted(path.name for path in out.glob("year=*")) == [
        "year=1880",
        "year=1883",
    ]


def test_compare_reports_lists_changed_removed_and_added_stations(
    spark, run, golden_archive, tmp_path, out
):
    assert run("year-means", golden_archive, 1881, tmp_path / "old") == 0
    assert run("year-means", golden_archive, 1883, tmp_path / "new") == 0
    assert run("compare-reports", tmp_path / "old", tmp_path / "new", out) == 0
    assert collect_rows(spark.read.parquet(str(out))) == [
        ("STA00000001", None, "changed", None, 40.0, 200.0, None),
        ("STA00000002", None, "removed", 20.0, None, 70.0, None),
        ("STA00000005", None, "added", None, None, None, 34 / 3),
    ]


@pytest.mark.parametrize("load", ["load-summaries", "load-delivery"])
def test_stored_series_builds_report_from_loaded_summaries(
    run, golden_archive, tmp_path, out, load
):
    assert run("stored-series", tmp_path / "store", out) == 1
    assert run(load, golden_archive, tmp_path / "store") == 0
    assert run("stored-series", tmp_path / "store", out) == 0
    assert read_report_lines(out) == GOLDEN_SERIES


def test_audit_and_ingest(spark, run, golden_archive, tmp_path, out):
    assert (
        run("audit", golden_archive, out)
        == run("ingest", golden_archive, tmp_path / "t")
        == 0
    )
    audit = collect_rows(spark.read.parquet(str(out)), "n_lines", "passes")
    assert audit == [(3, True), (4, True), (9, True)]
    assert IngestedArchive(spark, f"{tmp_path}/t").observations().count() == 16


def test_load_summaries_in_batches(spark, run, golden_archive, out, capsys):
    assert (
        run(
            "load-summaries", golden_archive, out, "--files-per-step=1", "--max-steps=1"
        )
        == 0
    )
    assert run("load-summaries", golden_archive, out) == 0
    assert [line[0] for line in capsys.readouterr().out.splitlines()] == ["2", "0"]
    stored_df = station_year_table(spark, str(out)).read()
    assert collect_rows(isotherm.merge_summaries(stored_df)) == GOLDEN_SUMMARIES


def test_load_delivery_applies_correction(spark, run, tmp_path, out):
    write_files(
        tmp_path, {"main/1880.csv": ["A,x,TMAX,1"], "resent/1880.csv": ["B,x,TMAX,2"]}
    )
    assert run("load-delivery", tmp_path / "main", out) == 0
    assert run("load-delivery", tmp_path / "resent", out, "--corrects", "main") == 0
    assert collect_rows(station_file_table(spark, str(out)).read(), "station_id") == [
        ("B",)
    ]


def read_stored_sums(spark, command, store_path):
    if command == "ingest":
        return collect_rows(
            IngestedArchive(spark, str(store_path)).observations(), "value"
        )
    return collect_rows(station_year_table(spark, str(store_path)).read(), "tmax_sum")


def test_late_arriving_piece_is_loaded_once(spark, run, tmp_path, out):
    for name, value in (
        ("1880.csv", 1),
        ("1880.csv~piece1", 2),
        ("1880.csv~piece1", 2),
    ):
        archive = write_files(tmp_path / "in", {name: [f"A,x,TMAX,{value}"]})
        assert run("load-summaries", archive, out) == 0
    assert read_stored_sums(spark, "load-summaries", out) == [(3,)]


def test_incomplete_file_is_deferred_until_expected_pieces_arrive(
    spark, run, tmp_path, out, capsys
):
    early_files = {
        "1880.csv~piece1of2": ["A,x,TMAX,1"],
        "1881.csv~piece1": ["A,x,TMAX,4"],
    }
    late_files = {"1880.csv~piece2of2": ["A,x,TMAX,2"], "1881.csv": ["A,x,TMAX,8"]}
    assert run("load-summaries", write_files(tmp_path / "in", early_files), out) == 0
    assert read_stored_sums(spark, "load-summaries", out) == []
    assert run("load-summaries", write_files(tmp_path / "in", late_files), out) == 0
    assert read_stored_sums(spark, "load-summaries", out) == [(3,), (12,)]
    assert [line[0] for line in capsys.readouterr().out.splitlines()] == ["2", "0"]


@pytest.mark.parametrize("command", ["ingest", "load-delivery"])
def test_rejects_partial_set_of_file_pieces(spark, run, tmp_path, out, command):
    files = {"1880.csv": ["A,x,TMAX,1"], "1880.csv~piece1": ["B,x,TMAX,2"]}
    archive = write_files(tmp_path / "a~piece1 [é]", files).replace("[", "\\[")
    assert run(command, archive, out) == 0
    assert [run(command, f"{archive}/{name}", out) for name in files] == [1, 1]
    assert run(command, f"{archive}/1880*", out) == 0
    assert read_stored_sums(spark, command, out) == [(1,), (2,)]


@pytest.mark.parametrize("command", ["ingest", "load-delivery"])
@pytest.mark.parametrize("runs", [[["us", "de"], ["de"]], [["us"], ["de", "de"]]])
def test_folders_with_same_name_do_not_collide(
    spark, run, tmp_path, out, command, runs
):
    files = {
        "us/by_year/1880.csv": ["A,x,TMAX,1"],
        "de/by_year/1880.csv": ["A,x,TMAX,2"],
    }
    write_files(tmp_path, files)
    for archives in runs:
        assert (
            run(command, *(tmp_path / name / "by_year" for name in archives), out) == 0
        )
    assert run(command, tmp_path / "fr/by_year", out) == 1
    assert read_stored_sums(spark, command, out) == [(1,), (2,)]


@pytest.mark.parametrize("command", ["ingest", "load-delivery"])
def test_reloading_emptied_file_deletes_its_rows(spark, run, tmp_path, out, command):
    for lines in (["A,x,TMAX,1"], []):
        archive = write_files(
            tmp_path / "in", {"1880.csv": lines, "1880b": ["A,x,TMAX,2"]}
        )
        assert run(command, archive, out) == 0
    assert read_stored_sums(spark, command, out) == [(2,)]


def test_empty_correction_replaces_file_only_in_unambiguous_target_folder(
    spark, run, tmp_path, out
):
    files = {"us/main/1880.csv": ["A,x,TMAX,1"], "de/main/1880.csv": ["A,x,TMAX,2"]}
    write_files(tmp_path, files | {"resent/1880.csv": []})
    assert run("load-delivery", tmp_path / "*/main", out) == 0
    assert run("load-delivery", tmp_path / "resent", out, "--corrects", "main") == 1
    assert (
        run(
            "load-delivery",
            tmp_path / "resent",
            out,
            "--corrects",
            tmp_path / "us/main",
        )
        == 0
    )
    assert read_stored_sums(spark, "load-delivery", out) == [(2,)]


@pytest.mark.parametrize(
    "command",
    [
        "station-means",
        "summarized-means",
        "station-series",
        "yearly-reports",
        "table-series",
    ],
)
def test_rejects_output_path_overlapping_input(run, tmp_path, capsys, command):
    archive = write_files(tmp_path / "data/in", {"1880.csv": ["A,x,TMAX,1"]})
    for output in (
        archive,
        f"file://{archive}/",
        f"{archive}/..",
        f"{archive}/1880.csv",
    ):
        assert run(command, archive, output, "--replace") == 1
        assert "overlaps the input" in capsys.readouterr().err
    assert Path(archive, "1880.csv").read_text() == "A,x,TMAX,1\n"


def test_station_series_handles_sums_exceeding_int64(run, tmp_path, out):
    lines = [f"A,x,TMAX,{9 * 10**18}", f"A,x,TMIN,{-9 * 10**18}"] * 2
    assert (
        run("station-series", write_files(tmp_path / "in", {"1880.csv": lines}), out)
        == 0
    )
    assert read_report_lines(out) == ["A,[(1880,-9.0E18,9.0E18)]"]


def test_revise_commands_match_reference_sql(spark, run, awkward_tables, tmp_path, out):
    inputs = [
        f"{awkward_tables}/{name}.parquet" for name in ("observations", "obs_revisions")
    ]
    assert (
        run("revise", *inputs, out)
        == run("revise-summaries", *inputs, tmp_path / "sums")
        == 0
    )
    revised_df = RevisedObservations(spark, str(out)).current()
    summaries_df = station_year_table(spark, f"{tmp_path}/sums").read()
    assert_matches_sql(revised_df, maintenance.APPLY_REVISIONS_SQL, awkward_tables)
    assert_matches_sql(summaries_df, maintenance.REVISED_SUMMARIES_SQL, awkward_tables)


@pytest.mark.parametrize("command", ["export-stations", "export-years"])
def test_export_fails_if_output_exists(run, awkward_tables, out, command):
    assert [
        run(command, f"{awkward_tables}/observations.parquet", out) for _ in "12"
    ] == [0, 1]


def test_supports_non_default_file_system(
    spark, run, configure, golden_archive, tmp_path
):
    configure("fs.viewfs.mounttable.cluster.link./archive", f"file:{golden_archive}")
    configure("fs.viewfs.mounttable.cluster.link./results", f"file:{tmp_path}")
    archive_uri = "viewfs://cluster/archive"
    results_uri = "viewfs://cluster/results"
    assert run("summarized-means", archive_uri, f"{results_uri}/report") == 0
    assert run("load-summaries", f"{archive_uri}/188*", f"{results_uri}/table") == 0
    assert read_report_lines(tmp_path / "report") == GOLDEN_MEANS
    stored_df = station_year_table(spark, f"{results_uri}/table").read()
    assert collect_rows(isotherm.merge_summaries(stored_df)) == GOLDEN_SUMMARIES


def test_runs_query_by_name(spark, run, awkward_tables, out):
    assert run("query", "no_such_query", awkward_tables, out) == 2
    assert run("query", "station_means", awkward_tables, out) == 0
    assert_matches_sql(
        spark.read.parquet(str(out)), means.STATION_MEANS_SQL, awkward_tables
    )


def test_load_rejects_mismatched_store_type(spark, run, golden_archive, out):
    assert run("load-delivery", golden_archive, out) == 0
    rows_before = collect_rows(station_file_table(spark, str(out)).read())
    assert run("load-summaries", golden_archive, out) == 1
    assert collect_rows(station_file_table(spark, str(out)).read()) == rows_before


def test_superseded_lists_only_unreferenced_partitions(
    spark, run, tmp_path, out, capsys
):
    archive = write_files(
        tmp_path / "in", {"1880.csv": ["A,x,TMAX,1"], "1881.csv": ["A,x,TMAX,2"]}
    )
    assert run("load-delivery", archive, out) == run("superseded", out) == 0
    assert capsys.readouterr().out == ""
    assert (
        run("load-delivery", f"{archive}/1880.csv", out) == run("superseded", out) == 0
    )
    (superseded_path,) = out.glob("data/commit=v1-*/year=1880")
    assert capsys.readouterr().out == f"{superseded_path}\n"
    assert run("superseded", archive) == 1
