"""Test every named query against its reference SQL."""

import pytest

from isotherm.plans.catalog import all_queries
from isotherm.sources import scratch
from tests.support import assert_matches_sql, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]
QUERIES_WITH_LOOKUPS = [
    "apply_revisions",
    "archive_quarantine_job",
    "neighbour_check",
    "neighbour_correlations",
    "replace_resent_files_job",
    "resent_file_diff",
    "revised_summaries",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("dataset", ["awkward_tables", "small_tables"])
def test_query_matches_sql(spark, request, dataset, name):
    tables = request.getfixturevalue(dataset)
    assert_matches_sql(QUERIES[name].run(spark, tables), QUERIES[name].sql, tables)


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_sql_above_broadcast_limit(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    assert_matches_sql(
        QUERIES[name].run(spark, awkward_tables), QUERIES[name].sql, awkward_tables
    )


@pytest.mark.parametrize("name", ["colocated_station_groups", "revision_history"])
def test_result_survives_loss_of_shuffle_and_cached_data(spark, awkward_tables, name):
    result = QUERIES[name].run(spark, awkward_tables)
    expected = set(result.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert set(result.collect()) == expected


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_on_edge_case_tables(awkward_tables, name):
    assert run_sql(QUERIES[name].sql, awkward_tables).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_over_empty_tables_is_empty(spark, empty_tables, name):
    assert QUERIES[name].run(spark, empty_tables).collect() == []
