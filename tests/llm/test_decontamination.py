"""Test benchmark overlap against hand-computed and brute-force results, using synthetic items."""

import random

import pytest

from isotherm.llm.decontamination import benchmark_overlap
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
)
from tests.support import make_df


def overlap(spark, rows, items, **options):
    benchmark = make_df(spark, "item_id bigint, text string", items)
    result = benchmark_overlap(make_documents_df(spark, rows), benchmark, **options)
    return sort_rows(result.drop("row_key").collect())


def test_flags_contamination_at_five_percent_word_overlap(spark):
    question = "What is the sum of seven and five, if both are whole numbers?"
    rows = [
        (1, question.upper().replace(" ", "_") + " filler" * 247),
        (2, question + " filler" * 248),
        (3, question.replace("five", "six")),
    ]
    assert overlap(spark, rows, [(10, question), (9, f"Answer this: {question}")]) == [
        (1, 260, 13, ["10", "9"], True),
        (2, 261, 13, ["10", "9"], False),
        (3, 13, 0, [], False),
    ]


@pytest.mark.parametrize("block_bytes", [3000, 1 << 20])
def test_matches_brute_force_on_edge_cases(spark, block_bytes):
    items = [
        (1, generate_text(1, 300)[200:500]),
        (1, generate_text(3, 60)[:150]),
        *[(2, generate_text(6, 900))] * 2,
        (None, generate_text(5, 30)),
        (3, "ONE"),
        (4, "one, two"),
        (5, "count as a line"),
        (6, None),
        (7, "?!"),
    ]
    rows = make_edge_case_rows()
    expected = sort_rows(brute_force.overlap(rows, items))
    assert overlap(spark, rows, items, block_bytes=block_bytes) == expected


@pytest.mark.parametrize("window", [2, 9])
def test_matches_brute_force_with_high_frequency_shingles(spark, window):
    rng = random.Random(window)
    rows, items = (
        [
            (n, " ".join(rng.choices("ab", k=rng.randint(min_words, 25))))
            for n in range(count)
        ]
        for min_words, count in ((0, 200), (6, 12))
    )
    expected = sort_rows(brute_force.overlap(rows, items, window))
    assert overlap(spark, rows, items, window=window) == expected


def test_empty_benchmark_has_no_matches(spark):
    assert overlap(spark, [(1, "two words")], []) == [(1, 2, 0, [], False)]
