"""Test line deduplication against hand-computed results and a brute-force reference."""

from isotherm.llm.lines import drop_common_lines
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, sort_rows, make_documents_df


def test_thresholds_count_code_points_and_distinct_documents(spark):
    rows = [
        (1, "Menü\nend\ntwice\ntwice\nÄrger"),
        (2, " MENü\r\nend\ntwice\närger"),
        (3, "menü\nend\nmenü\nÄrger"),
        (0, "menü"),
    ]
    assert sort_rows(
        drop_common_lines(make_documents_df(spark, rows), 4, 3).collect()
    ) == [
        (0, "", 1, 1),
        (1, "end\ntwice\ntwice\nÄrger", 5, 1),
        (2, "end\ntwice\närger", 4, 1),
        (3, "menü\nend\nmenü\nÄrger", 4, 0),
    ]


def test_matches_brute_force_on_edge_cases_and_skewed_lines(spark):
    rows = make_edge_case_rows() + [
        (n, f"{'=' * 40}\nline {n}\n{'=' * 40}") for n in range(100, 600)
    ]
    result = drop_common_lines(make_documents_df(spark, rows))
    assert sort_rows(result.collect()) == sort_rows(
        brute_force.remove_common_lines(rows)
    )
