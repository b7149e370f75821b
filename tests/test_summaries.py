"""Test that merged summaries give the same means regardless of input order or batching."""

import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException

from isotherm import (
    finalize_means,
    merge_summaries,
    station_means,
    station_series,
    summarize,
    to_summary_rows,
    union_inputs,
    yearly_means,
)
from tests.support import make_df, collect_rows

SCHEMA = "station_id string, year int, element string, value bigint"
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["A", "a", ""]),
        st.integers(1880, 1883),
        st.sampled_from(["TMIN", "TMAX", "TMIN", "TMAX", "tmin", None]),
        st.integers(-30, 30) | st.none(),
    ),
    min_size=8,
)
few_examples = settings(max_examples=8, deadline=None, database=None)


def reference_means(rows, n_keys, convert):
    readings = [
        row for row in rows if row[2] in ("TMIN", "TMAX") and row[3] is not None
    ]

    def compute_mean(key, element):
        values = [
            row[3] for row in readings if row[:n_keys] == key and row[2] == element
        ]
        return float(convert(Fraction(sum(values), len(values)))) if values else None

    keys = sorted({row[:n_keys] for row in readings})
    return [
        (*key, compute_mean(key, "TMIN"), compute_mean(key, "TMAX")) for key in keys
    ]


@few_examples
@given(ROWS, ROWS)
def test_incremental_and_batch_station_means_match(spark, existing_rows, new_rows):
    expected = reference_means(existing_rows + new_rows, 1, float)
    yearly = summarize(
        make_df(spark, SCHEMA, existing_rows), ("station_id", "year")
    ).drop("year")
    merged = merge_summaries(
        union_inputs(to_summary_rows(make_df(spark, SCHEMA, new_rows)), yearly)
    )
    assert collect_rows(finalize_means(merged)) == expected
    assert (
        collect_rows(
            station_means(make_df(spark, SCHEMA, 2 * (new_rows + existing_rows)))
        )
        == expected
    )


@few_examples
@given(ROWS)
def test_series_lists_truncated_means_in_year_order(spark, rows):
    series = collect_rows(station_series(yearly_means(make_df(spark, SCHEMA, rows))))
    entries = [(station_id, *entry) for station_id, years in series for entry in years]
    assert entries == reference_means(rows, 2, math.trunc)


def test_truncates_toward_zero_without_negative_zero(spark):
    values = {1880: (-10, -15), 1881: (-1, 0), 1882: (10, 15)}
    rows = [
        ("A", year, "TMIN", value) for year, pair in values.items() for value in pair
    ]
    truncated = collect_rows(
        yearly_means(make_df(spark, SCHEMA, rows)), "year", "mean_tmin"
    )
    exact = collect_rows(
        yearly_means(make_df(spark, SCHEMA, rows), truncate=False), "year", "mean_tmin"
    )
    assert [repr(mean) for _, mean in truncated] == ["-12.0", "0.0", "12.0"]
    assert [mean for _, mean in exact] == [-12.5, -0.5, 12.5]


def test_sum_exceeding_64_bits_does_not_silently_overflow(spark):
    readings = make_df(spark, SCHEMA, [("A", 1880, "TMAX", 2**62)] * 20)
    assert collect_rows(station_means(readings)) == [("A", None, 2.0**62)]
    with pytest.raises(ArithmeticException):
        summarize(readings).collect()
