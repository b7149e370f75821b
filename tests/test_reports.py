"""Test the report jobs end to end on text files. Malformed lines are synthetic."""

import random
import re
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isotherm import (
    cluster_sorted,
    means_report,
    read_report,
    series_report,
    station_series,
    write_report,
)
from isotherm.functions.formatting import format_double
from isotherm.jobs import reports
from isotherm.operators.comparison import parse_report
from tests.support import (
    GOLDEN_ARCHIVE,
    GOLDEN_MEANS,
    GOLDEN_SERIES,
    make_df,
    read_report_files,
    read_report_lines,
    collect_rows,
    write_files,
)

JOBS = [
    reports.run_station_means,
    reports.run_summarized_means,
    reports.run_station_series,
]


def make_report_df(spark, station_ids):
    return make_df(
        spark,
        "station_id string, line string",
        [(station_id, f"{station_id},1") for station_id in station_ids],
    )


def format_numbers(spark, numbers):
    formatted = make_df(spark, "x double", [(x,) for x in numbers]).select(
        "x", format_double(F.col("x"))
    )
    return dict(collect_rows(formatted))


@pytest.mark.parametrize(
    "job, lines", list(zip(JOBS, [GOLDEN_MEANS, GOLDEN_MEANS, GOLDEN_SERIES]))
)
def test_golden_reports(spark, golden_archive, tmp_path, job, lines):
    job(spark, golden_archive, f"{tmp_path}/out")
    assert read_report_lines(tmp_path / "out") == lines
    assert collect_rows(read_report(spark, f"{tmp_path}/out")) == [
        (line[:11], line) for line in lines
    ]


def test_series_options(spark, golden_archive, tmp_path):
    options = {"years": (1880, 1881), "truncate": False, "zero_fill_last": False}
    reports.run_station_series(spark, golden_archive, f"{tmp_path}/out", **options)
    assert read_report_lines(tmp_path / "out") == [
        "STA00000001,[(1880,-12.5,102.5),(1881,NULL,200.0)]",
        "STA00000002,[(1880,NULL,50.0),(1881,20.0,70.0)]",
        "STA00000003,[(1880,-0.5,NULL)]",
    ]


def test_summaries_are_stored_per_file_and_station(spark, golden_archive, tmp_path):
    means = reports.run_summarized_means(spark, [golden_archive] * 2, f"{tmp_path}/out")
    summaries = spark.read.parquet(f"{tmp_path}/out/{reports.SUMMARIES_FOLDER}")
    assert (
        summaries.count()
        == summaries.select("source_file", "station_id").distinct().count()
        == 7
    )
    assert collect_rows(means)[0] == ("STA00000001", 3, 30, 6, 810, 6, 5.0, 135.0)
    assert read_report_lines(tmp_path / "out") == GOLDEN_MEANS


def test_only_series_report_requires_year_in_file_name(spark, tmp_path):
    archive = write_files(tmp_path / "in", {"data.csv": ["A,18800101,TMAX,5"]})
    reports.run_station_means(spark, archive, f"{tmp_path}/means")
    assert read_report_lines(tmp_path / "means") == ["A,NaN,5.0"]
    with pytest.raises(PySparkException, match="bad_year"):
        reports.run_station_series(spark, archive, f"{tmp_path}/series")


@pytest.mark.parametrize("job", JOBS)
def test_failed_job_leaves_no_output_and_can_be_rerun(spark, tmp_path, job):
    archive = write_files(tmp_path / "in", {"1880.csv": ["A,x,PRCP,5", "A,x"]})
    with pytest.raises(PySparkException, match="short_line"):
        job(spark, archive, f"{tmp_path}/out")
    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    job(spark, archive, f"{tmp_path}/out", on_error="drop")
    assert (tmp_path / "out/_SUCCESS").exists() and read_report_lines(
        tmp_path / "out"
    ) == []


@pytest.mark.parametrize("job", [*JOBS, reports.run_yearly_reports])
def test_existing_output_folder_raises_even_if_empty(
    spark, golden_archive, tmp_path, job
):
    with pytest.raises(FileExistsError):
        job(spark, golden_archive, str(tmp_path))


def test_malformed_line_fails_only_its_own_year(spark, tmp_path):
    extra_files = {"1881-late.csv": ["A,x"], "1884.csv": ["A,x,PRCP,1"], "notes": [""]}
    archive = write_files(tmp_path / "in", GOLDEN_ARCHIVE | extra_files)
    (failure,) = reports.run_yearly_reports(spark, archive, f"{tmp_path}/out")
    assert failure == (1881, f"file:{archive}/1881-late.csv", "short_line", "A,x")
    reports_by_year = {
        path.name: read_report_lines(path) for path in (tmp_path / "out").glob("year=*")
    }
    assert reports_by_year == {
        "year=1880": [
            "STA00000001,-12.5,102.5",
            "STA00000002,NaN,50.0",
            "STA00000003,-0.5,NaN",
        ],
        "year=1883": ["STA00000001,40.0,NaN", "STA00000005,NaN,11.333333333333334"],
        "year=1884": [],
    }


def test_fully_malformed_year_materializes_one_row(spark, tmp_path, monkeypatch):
    original_materialize = reports.materialize
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(reports, "materialize", spy_materialize)
    archive = write_files(
        tmp_path / "in", {"1880.csv": (f"A;x;TMAX;{n}" for n in range(5000))}
    )
    (failure,) = reports.run_yearly_reports(spark, archive, f"{tmp_path}/out")
    assert failure.line == "A;x;TMAX;0" and [df.count() for df in materialized_dfs] == [
        1
    ]


@pytest.mark.parametrize("job", [*JOBS, reports.run_yearly_reports])
def test_each_file_is_sorted_by_station_id_in_byte_order(
    spark, configure, tmp_path, job
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    station_ids = [
        f"{n}{suffix}" for n in range(60) for suffix in ("", "!", "a", "Z", "￮", "😀")
    ]
    random.Random(0).shuffle(station_ids)
    lines = [f"{station_id},x,TMAX,1" for station_id in station_ids]
    archive = write_files(tmp_path / "in", {"1880.csv": lines, "1881.csv": lines})
    job(spark, archive, f"{tmp_path}/out")
    files = read_report_files(tmp_path / "out") or read_report_files(
        tmp_path / "out/year=1881"
    )
    keys_by_file = [[line.split(",")[0].encode() for line in lines] for lines in files]
    assert len(keys_by_file) > 1 and sum(map(len, keys_by_file)) == len(station_ids)
    assert all(keys == sorted(keys) for keys in keys_by_file)


def test_replace_backs_up_previous_report(spark, tmp_path):
    write_report(make_report_df(spark, "AB"), f"{tmp_path}/out")
    write_report(make_report_df(spark, "C"), f"{tmp_path}/out", replace=True)
    assert read_report_lines(tmp_path / "out") == ["C,1"]
    assert [read_report_lines(path) for path in tmp_path.glob(".out.replaced-*")] == [
        ["A,1", "B,1"]
    ]


def test_failed_replace_preserves_previous_report(spark, tmp_path):
    write_report(make_report_df(spark, "AB"), f"{tmp_path}/out")
    archive = write_files(tmp_path / "in", {"1880.csv": [""]})
    with pytest.raises(PySparkException):
        reports.run_station_means(spark, archive, f"{tmp_path}/out", replace=True)
    assert read_report_lines(tmp_path / "out") == ["A,1", "B,1"]


def test_cluster_sorted_partitions_by_station_and_sorts_by_year(spark):
    rng = random.Random(0)
    rows = [(rng.choice("ABCDEFGH"), rng.randint(1880, 1889)) for _ in range(300)]
    clustered = cluster_sorted(
        make_df(spark, "station_id string, year int", rows), num_partitions=3
    )
    partitioned_rows = [
        tuple(row) for row in clustered.select(F.spark_partition_id(), "*").collect()
    ]
    assert partitioned_rows == sorted(partitioned_rows) and len(
        partitioned_rows
    ) == len(rows)
    assert len({row[:2] for row in partitioned_rows}) == 8


def test_report_formatting_and_parsing_round_trip(spark):
    schema = "station_id string, year int, mean_tmin double, mean_tmax double"
    station_ids = ["", "A", "A,1.0,2.0", "B,[(1,2.0,3.0)]"]
    rows = [
        (station_id, *entry)
        for station_id in station_ids
        for entry in ((0, None, -5e-4), (1881, 1.25e7, None))
    ]
    yearly = make_df(spark, schema, rows)
    series = series_report(station_series(yearly), zero_fill_last=False)
    assert collect_rows(parse_report(series)) == rows
    means = means_report(yearly.filter("year = 0").drop("year"))
    assert collect_rows(parse_report(means)) == [
        (station_id, None, None, -5e-4) for station_id in station_ids
    ]


def test_number_format(spark):
    expected = {
        0.0: "0.0",
        -12.5: "-12.5",
        0.001: "0.001",
        0.0005: "5.0E-4",
        9999999.0: "9999999.0",
        1e7: "1.0E7",
        -1.25e7: "-1.25E7",
        2e17: "2.0E17",
        -1.802090300270429e16: "-1.802090300270429E16",
        2.0**63: "9.223372036854776E18",
    }
    assert format_numbers(spark, expected) == expected


def test_means_use_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    means = [
        (rng.getrandbits(rng.randint(1, 63)) + 1)
        / (rng.getrandbits(rng.randint(1, 20)) + 1)
        for _ in range(5000)
    ]
    for mean, text in format_numbers(spark, means).items():
        assert re.fullmatch(r"\d+\.\d+|[1-9]\.\d+E-?[1-9]\d*", text)
        assert Decimal(text) == Decimal(repr(mean))
