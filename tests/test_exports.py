"""Tests for exports, verified by reading the output files without Spark."""

import json
import re
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from isotherm import by_file_year, read_archive, summarize, temperatures, validate
from isotherm.jobs import exports
from isotherm.operators.layout import repeat_rows
from isotherm.plans.maintenance import sorted_station_export
from isotherm.sources.tables import load_table
from tests.support import parse_date, make_df, make_observation, collect_rows


def load_readings(spark, tables):
    observations_df = by_file_year(load_table(spark, tables, "observations"))
    return temperatures(observations_df).select(
        "station_id", "year", "element", "value"
    )


def test_each_station_is_exported_to_one_sorted_file(spark, awkward_tables, tmp_path):
    readings_df = load_readings(spark, awkward_tables)
    exports.export_by_station(readings_df, f"{tmp_path}/out", num_files=3)
    rows_by_file = [
        [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
        for path in (tmp_path / "out").glob("part-*")
    ]
    assert len(rows_by_file) == 3
    assert Counter(row for rows in rows_by_file for row in rows) == Counter(
        collect_rows(readings_df)
    )
    for rows in rows_by_file:
        sort_keys = [(station_id.encode(), year) for station_id, year, *_ in rows]
        assert sort_keys == sorted(sort_keys)
    files_per_station = Counter(
        station_id for rows in rows_by_file for station_id in {row[0] for row in rows}
    )
    assert set(files_per_station.values()) == {1}


def test_index_records_row_offsets_per_station_year(spark, awkward_tables):
    expected = []
    for station_id, station_rows in groupby(
        collect_rows(load_readings(spark, awkward_tables)), lambda row: row[0]
    ):
        offset = 0
        for year, year_rows in groupby(station_rows, lambda row: row[1]):
            values = [row[3] for row in year_rows]
            last_offset = offset + len(values) - 1
            expected.append(
                (station_id, year, len(values), sum(values), offset, last_offset)
            )
            offset = last_offset + 1
    index = collect_rows(sorted_station_export(spark, awkward_tables))
    assert [row[:-1] for row in index] == expected
    assert len({(row[0], row[-1]) for row in index}) == len({row[0] for row in index})


def test_repeat_rows_gives_exact_counts_across_chunk_boundaries(spark):
    counts = [(count, count) for count in (1, 4095, 4096, 4097, 20_000)]
    repeated_df = repeat_rows(make_df(spark, "id bigint, n bigint", counts), "n")
    assert collect_rows(repeated_df.groupBy("id").count()) == counts


def test_rows_invalid_for_export_format_are_quarantined(spark, tmp_path):
    valid_rows = [
        make_observation(" A", parse_date("1880-02-03"), "TMAX", -5, "X"),
        make_observation("", None, "PRCP", 0, s_flag=None, year=999),
    ]
    invalid_rows = [
        make_observation("B,C", parse_date("1880-01-01"), "TMAX", 1),
        make_observation("D", parse_date("1880-01-01"), "TMAX", None),
        make_observation("E", parse_date("1880-01-01"), "TMAX", 1, "\n"),
    ]
    out = tmp_path / "out"
    exports.export_yearly_files(
        make_df(spark, "observations", valid_rows + invalid_rows), str(out)
    )
    written = {
        re.sub(r"_\d+", "", path.name): path.read_text() for path in out.glob("*.csv")
    }
    assert written == {
        "1880.csv": " A,18800203,TMAX,-5,,X,E,\n",
        "0999.csv": ",,PRCP,0,,,,\n",
    }
    quarantined_lines = "".join(
        path.read_text() for path in out.glob("_set_aside/*.jsonl")
    ).splitlines()
    assert sorted(json.loads(line)["station_id"] for line in quarantined_lines) == [
        "B,C",
        "D",
        "E",
    ]


def test_yearly_export_passes_strict_validation_and_preserves_totals(
    spark, small_tables, tmp_path
):
    observations_df = load_table(spark, small_tables, "observations")
    observations_df = observations_df.filter(~observations_df.station_id.contains(","))
    exports.export_yearly_files(observations_df, f"{tmp_path}/out")
    round_trip_df = summarize(
        validate(read_archive(spark, f"{tmp_path}/out")), ["year"]
    )
    trimmed_df = by_file_year(observations_df).withColumn("element", F.trim("element"))
    assert collect_rows(round_trip_df) == collect_rows(summarize(trimmed_df, ["year"]))
