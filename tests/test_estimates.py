"""Tests comparing sketches, sampling and sigma clipping with exact computations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.operators.clipping import compute_sigma_clipped_means
from isotherm.operators.layout import with_group_totals
from isotherm.operators.sampling import sample_readings
from isotherm.plans import estimates, sql
from isotherm.sources.tables import load_table
from tests.support import (
    assert_same_rows,
    parse_date,
    make_df,
    make_observation,
    collect_rows,
    run_sql,
)


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def screened_values(tables, group_keys):
    query = f"WITH {sql.SCREENED} SELECT {group_keys}, list(value) FROM screened GROUP BY ALL"
    groups = (tuple(row.values()) for row in run_sql(query, tables).to_pylist())
    return {group[:-1]: np.array(group[-1]) for group in groups}


def test_approx_percentiles_are_within_rank_tolerance(spark, tables):
    groups = screened_values(tables, "year, element")
    rows = collect_rows(estimates.approx_temperature_percentiles(spark, tables))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        values = groups[row[:2]]
        for quantile, estimate in zip(
            (0.01, 0.1, 0.5, 0.9, 0.99), row[3:], strict=True
        ):
            assert estimate in values
            assert np.mean(values < estimate) <= quantile + 0.002
            assert np.mean(values <= estimate) >= quantile - 0.002


def test_approx_active_stations_is_within_five_percent(spark, tables):
    query = f"""
        WITH {sql.READINGS}
        SELECT period, count(*), count(DISTINCT station_id),
               count(DISTINCT (station_id, obs_date)) FILTER (obs_date IS NOT NULL)
        FROM readings, unnest([year::VARCHAR, (year // 10 * 10) || 's', 'all']) AS periods(period)
        GROUP BY ALL ORDER BY period"""
    exact_rows = [tuple(row.values()) for row in run_sql(query, tables).to_pylist()]
    estimated_rows = collect_rows(estimates.approx_active_stations(spark, tables))
    for estimate, exact in zip(estimated_rows, exact_rows, strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_sample_means_are_exact_for_small_series_and_close_for_large_ones(
    spark, tables
):
    groups = screened_values(tables, "station_id, element")
    rows = collect_rows(estimates.sampled_station_means(spark, tables))
    assert [row[:2] for row in rows] == sorted(groups)
    for *key, n_values, n_sampled, mean in rows:
        values = groups[tuple(key)]
        assert (n_values, n_sampled) == (len(values), min(len(values), 200))
        assert mean == pytest.approx(
            values.mean(), abs=1e-6 + (n_values > 200) * values.std() / 2
        )


def test_sample_depends_on_seed_not_row_order(spark, awkward_tables):
    observations_df = load_table(spark, awkward_tables, "observations")
    sample = collect_rows(sample_readings(observations_df, 20))
    assert (
        collect_rows(
            sample_readings(observations_df.orderBy(F.rand(1)).repartition(5), 20)
        )
        == sample
    )
    assert collect_rows(sample_readings(observations_df, 20, seed=1)) != sample
    population = Counter(
        collect_rows(observations_df, "station_id", "element", "obs_date", "value")
    )
    assert Counter(row[:4] for row in sample) <= population


def test_sampling_is_uniform_with_duplicate_rows(spark):
    values = [0] * 60 + [1] * 10 + list(range(2, 32))
    rows = [
        make_observation(str(n), parse_date("1880-01-01"), "TMAX", v)
        for n in range(500)
        for v in values
    ]
    sample_df = sample_readings(make_df(spark, "observations", rows), size=20)
    bucket_counts = Counter(
        min(value, 2) for (value,) in collect_rows(sample_df, "value")
    )
    assert [bucket_counts[bucket] / 10_000 for bucket in range(3)] == pytest.approx(
        [0.6, 0.1, 0.3], abs=0.015
    )


@pytest.mark.parametrize("max_values_in_row", [0, 10, 1000])
def test_in_row_and_distributed_sigma_clipping_match_numpy(spark, max_values_in_row):
    series = {
        "equal": [7] * 5,
        "single": [-9999],
        "on the limit": [0] * 9 + [10],
        "past the limit": [0] * 10 + [10],
        "layered": [*range(40), *range(20), 90, 400, 2000, -9999],
    }
    expected = []
    for name, values in series.items():
        inliers, n_rounds = np.array(values), 0
        while (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~is_outlier]
            n_rounds = n_rounds + 1
        expected.append(
            (
                name,
                "TMIN",
                len(inliers),
                len(values) - len(inliers),
                n_rounds,
                inliers.mean(),
            )
        )
    rows = [
        make_observation(name, None, "TMIN", v, year=1880)
        for name in series
        for v in series[name]
    ]
    clipped_df = compute_sigma_clipped_means(
        make_df(spark, "observations", rows), max_values_in_row=max_values_in_row
    )
    assert_same_rows(collect_rows(clipped_df), expected)


def test_group_totals_are_added_to_every_row_of_large_group(spark):
    df = spark.range(5000).withColumn("key", F.least("id", F.lit(2)))
    totals_df = with_group_totals(
        df, ["key"], "id", n=(F.sum, F.lit(1)), top=(F.max, F.col("id"))
    )
    assert collect_rows(totals_df.groupBy("key", "n", "top").count()) == [
        (0, 1, 0, 1),
        (1, 1, 1, 1),
        (2, 4998, 4999, 4998),
    ]
