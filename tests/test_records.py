"""Test archive line parsing and validation. All lines, including corrupt ones, are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from isotherm import (
    read_archive,
    read_observations,
    station_means,
    temperatures,
    validate,
)
from isotherm.operators.records import parse_lines, union_inputs, with_file_year
from tests.awkward import EDGE_CASE_LINES
from tests.support import make_df, collect_rows, write_files

PARSE_CASES = {
    "A ,x, TMAX , 5": ("A", "TMAX", 5, None),
    "\tA,x,TMAX\t,\t5": ("A", "TMAX", 5, None),
    "A,x,TMAX,+007": ("A", "TMAX", 7, None),
    "A,x,TMAX,-9999,,X,E,": ("A", "TMAX", -9999, None),
    ",x,TMAX,5": ("", "TMAX", 5, None),
    "A,x,TMAX,5,,,E,,p,q": ("A", "TMAX", 5, None),
    "A,x,TMAX,3000000000": ("A", "TMAX", 3_000_000_000, None),
    "A\xa0,x,TMIN,5": ("A\xa0", "TMIN", 5, None),
    "ID,DATE,ELEMENT,VALUE": ("ID", "ELEMENT", None, None),
    "A,x,tmax,5": ("A", "tmax", 5, None),
    'A,x,"TMAX",5': ("A", '"TMAX"', 5, None),
    "A,x,PRCP,oops": ("A", "PRCP", None, None),
    "A,x,PRCP": ("A", "PRCP", None, None),
    "A,x,,5": ("A", "", 5, None),
    "": (None, None, None, "short_line"),
    "A,x": (None, None, None, "short_line"),
    "A,x,,,,": (None, None, None, "short_line"),
    "A,x,TMAX,,,,": ("A", "TMAX", None, "missing_value"),
    "A,x,TMAX,,,,E,": ("A", "TMAX", None, "bad_value"),
    "A,x,TMAX,1.5": ("A", "TMAX", None, "bad_value"),
    "A,x,TMAX,9223372036854775808": ("A", "TMAX", None, "bad_value"),
}
MALFORMED = {line: parsed[-1] for line, parsed in PARSE_CASES.items() if parsed[-1]}


def parse(spark, lines, **options):
    parsed = parse_lines(
        make_df(spark, "line string", [(line,) for line in lines]), **options
    )
    columns = ("line", "station_id", "element", "value", "error")
    return {line: tuple(fields) for line, *fields in collect_rows(parsed, *columns)}


def reference_parse(line):
    fields = [
        field.strip("".join(map(chr, range(33))))
        for field in line.rstrip(",").split(",")
    ]
    if len(fields) < 3:
        return None, None, None, "short_line"
    is_integer = len(fields) > 3 and re.fullmatch("[+-]?[0-9]+", fields[3])
    value = (
        int(fields[3]) if is_integer and -(2**63) <= int(fields[3]) < 2**63 else None
    )
    if value is None and fields[2] in ("TMIN", "TMAX"):
        return (
            fields[0],
            fields[2],
            None,
            "bad_value" if len(fields) > 3 else "missing_value",
        )
    return fields[0], fields[2], value, None


def test_parses_known_lines(spark):
    assert parse(spark, PARSE_CASES) == PARSE_CASES


NOISE_FRAGMENTS = st.lists(
    st.sampled_from([*' \t\x00\x1f\x7f\x85\xa0+-.,"eLD5٥', "0" * 19, "9" * 18])
)
NOISE = NOISE_FRAGMENTS.map("".join)
ELEMENTS = st.sampled_from(["TMIN", " TMAX\t", "PRCP", ""])


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(NOISE, NOISE, ELEMENTS, NOISE).map(",".join) | NOISE, min_size=25
    )
)
def test_parser_matches_reference_implementation(spark, lines):
    expected = {line: reference_parse(line) for line in [*lines, *EDGE_CASE_LINES]}
    assert parse(spark, expected) == expected
    required = {
        line for line, row in expected.items() if row[1] in ("TMIN", "TMAX") or row[3]
    }
    assert (
        required
        <= parse(spark, expected, temperatures_only=True).keys()
        < expected.keys()
    )


def test_year_is_parsed_from_four_digit_file_name_prefix(spark):
    years = {"1880.csv.gz": 1880, "1880-part0.csv": 1880, "0000": 0, "18801": 1880}
    years |= dict.fromkeys(["700", "data.csv", "+188.csv", " 188.csv", "١٨٨٠.csv"])
    lines = make_df(
        spark, "file_name string, line string", [(name, "A,x,TMAX,1") for name in years]
    )
    parsed = collect_rows(
        with_file_year(parse_lines(lines)), "file_name", "year", "error"
    )
    assert {name: year for name, year, _ in parsed} == years
    assert all((error == "bad_year") == (year is None) for _, year, error in parsed)


@pytest.mark.parametrize("line", MALFORMED)
@pytest.mark.parametrize("codegen", ["true", "false"])
def test_downstream_filter_does_not_bypass_validation(
    spark, configure, tmp_path, line, codegen
):
    configure("spark.sql.codegen.wholeStage", codegen)
    archive = write_files(tmp_path, {"1880.csv": ["B,x,TMAX,1", line]})
    readings = temperatures(validate(read_archive(spark, archive)))
    with pytest.raises(
        PySparkException, match=rf"\({MALFORMED[line]}\) in .*1880\.csv"
    ):
        station_means(readings.filter(F.col("station_id") == "B")).count()


def test_drop_policy_removes_malformed_lines(spark, tmp_path):
    archive = write_files(tmp_path, {"1880.csv": PARSE_CASES})
    valid_rows = validate(read_observations(spark, archive), "drop")
    assert {
        line for (line,) in collect_rows(valid_rows, "line")
    } == PARSE_CASES.keys() - MALFORMED.keys()


def test_unknown_error_policy_raises(spark):
    with pytest.raises(ValueError, match="on_error"):
        validate(parse_lines(make_df(spark, "line string", [])), "ignore")


def test_union_keeps_duplicates_and_matches_columns_by_name(spark):
    first = make_df(spark, "a int, b int", [(1, 2)])
    second = make_df(spark, "b int, a int", [(2, 1)])
    assert collect_rows(union_inputs(first, second, first)) == [(1, 2)] * 3
