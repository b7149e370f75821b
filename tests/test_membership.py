"""Tests that key filtering is exact regardless of the Bloom prefilter's false positive rate."""

import pytest
from pyspark.sql import functions as F

from isotherm.operators import membership
from isotherm.sources import scratch
from tests.support import collect_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000)
    candidate_rows = collect_rows(
        membership.KeyBloomFilter(spark.range(1000), ["id"]).passing(df)
    )
    assert (
        candidate_rows[:1000] == [(n,) for n in range(1000)]
        and len(candidate_rows) < 1500
    )


@pytest.mark.parametrize("words", [1, 1 << 22])
def test_anti_join_with_bloom_filter_is_exact(spark, monkeypatch, words):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", words)
    df = spark.range(3000).select(F.nullif(F.col("id") % 1500, F.lit(7)).alias("id"))
    unmatched_rows = collect_rows(
        membership.anti_join_keys(df, spark.range(0, 1500, 2), ["id"])
    )
    assert unmatched_rows == [(None,)] * 2 + [
        (n,) for n in range(1, 1500, 2) if n != 7 for _ in "12"
    ]
