"""Test exact deduplication against the brute-force reference implementation."""

from collections import Counter

import pytest

from isotherm.llm.exact import drop_exact_duplicates, find_exact_duplicates
from isotherm.sources import scratch
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, sort_rows, make_documents_df
from tests.support import make_df


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_keeps_one_row_per_duplicate_group_on_edge_cases(spark, keep, best):
    rows = make_edge_case_rows()
    result = find_exact_duplicates(make_documents_df(spark, rows), keep).collect()
    assert sort_rows(row[:3] for row in result) == sort_rows(
        brute_force.find_duplicate_groups(rows, best)
    )
    digests = {brute_force.sha256(brute_force.ascii_lower(text)) for _, text in rows}
    assert Counter(row.sha256.hex() for row in result if row.kept) == Counter(digests)
    assert all(row.doc_id == row.keep_id for row in result if row.kept)


def test_hash_collisions_do_not_merge_groups_across_levels(spark):
    rows = [(n, "hot" if n % 3 else f"text {n % 200}") for n in range(1500)]
    docs = make_documents_df(spark, rows).repartition(11)
    result = find_exact_duplicates(
        docs, "largest", fan_in=2, digest=lambda text: text[-1] % 16 << 60
    )
    assert sort_rows(row[:3] for row in result.collect()) == sort_rows(
        brute_force.find_duplicate_groups(rows)
    )


def test_breaks_ties_deterministically_for_same_id_and_text(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    rows = [(1, "same", "b"), (1, "same", "a"), (2, "SAME", "c"), (None, "alone", None)]
    docs = make_df(spark, "doc_id bigint, text string, row string", rows)
    assert sort_rows(drop_exact_duplicates(docs).collect()) == sort_rows(
        [rows[1], rows[3]]
    )
