"""Tests for the physical plan properties that determine job cost on a large cluster."""

import re

import pytest

from isotherm import read_archive, validate, yearly_means
from isotherm.plans.catalog import all_queries
from isotherm.sources import scratch

QUERIES = all_queries()
SHUFFLE_COUNTS = {
    "scan_observations": 0,
    "temperature_summary_rows": 0,
    "station_means": 1,
    "yearly_means": 1,
    "seasonal_means": 1,
    "screened_station_means": 1,
    "station_extremes": 1,
    "daily_min_max": 1,
    "station_series": 2,
    "archive_file_audit": 2,
    "element_inventory": 2,
    "reporting_gaps": 2,
    "stuck_sensor_runs": 2,
    "temperature_spikes": 2,
    "climatological_outliers": 2,
    "fill_short_gaps": 2,
    "monthly_anomalies": 2,
    "daily_normals": 2,
    "yearly_climate_indices": 2,
    "moving_yearly_means": 2,
    "station_trends": 2,
    "series_breakpoints": 2,
    "record_breaking_days": 2,
    "heat_waves": 2,
}
# The JVM interprets methods above this size instead of JIT-compiling them, which is 10x slower.
MAX_COMPILED_BYTES = 8000


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.maxMetadataStringLength", "1000")

    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_has_single_scan_expected_shuffles_and_jit_compilable_code(
    spark, small_tables, explain, name
):
    result_df = QUERIES[name].run(spark, small_tables)
    plan = explain(result_df)
    assert (
        plan.count("FileScan") == 1 and plan.count("Exchange") == SHUFFLE_COUNTS[name]
    )
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition|Cartesian|NestedLoop", plan
    )
    if SHUFFLE_COUNTS[name]:
        assert (
            "partial_" in plan.rpartition("Exchange")[2]
        ), "raw rows must not be shuffled"
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_BYTES


def test_station_means_prunes_columns_and_pushes_down_filters(
    spark, small_tables, explain
):
    plan = explain(QUERIES["station_means"].run(spark, small_tables))
    assert "ReadSchema: struct<station_id:string,element:string,value:bigint>" in plan
    assert "PushedFilters: [In(element, [TMAX,TMIN]), IsNotNull(value)]" in plan


@pytest.mark.parametrize("on_error", ["fail", "drop"])
def test_each_line_is_split_only_once(spark, golden_archive, explain, on_error):
    plan = explain(
        yearly_means(validate(read_archive(spark, golden_archive), on_error))
    )
    assert plan.count("split(line") == 1


def test_station_quality_checks_share_one_shuffle(
    spark, small_tables, explain, monkeypatch
):
    assert (
        explain(QUERIES["cleaned_station_means"].run(spark, small_tables)).count(
            "Exchange"
        )
        == 2
    )
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    assert (
        explain(QUERIES["cleaned_station_means"].run(spark, small_tables)).count(
            "Exchange"
        )
        <= 3
    )


def test_ranking_applies_window_group_limit_before_shuffle(
    spark, small_tables, explain
):
    plan = explain(QUERIES["warmest_coldest_stations"].run(spark, small_tables))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_period_comparison_pushes_down_date_filters(spark, small_tables, explain):
    plan = explain(QUERIES["century_change"].run(spark, small_tables))
    assert "GreaterThanOrEqual(obs_date,1982-01-01)" in plan
