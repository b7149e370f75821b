"""Test repeated span removal and its suffix ordering against a brute-force reference."""

import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from isotherm.llm import substrings
from isotherm.llm.phrases import Occurrences, PhraseParser, rolling_hash
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
)


def assert_matches_brute_force(spark, rows, length=50, **options):
    result = substrings.remove_repeated_spans(
        make_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force.remove_repeated_substrings(rows, length)
    )


def test_rolling_hash_depends_only_on_window_bytes():
    data = np.frombuffer(generate_text(0, 50).encode(), np.uint8)
    for width in (1, 2, 7, 10, 50):
        expected = [
            rolling_hash(window, width)[0]
            for window in sliding_window_view(data, width)
        ]
        assert rolling_hash(data, width).tolist() == expected


def test_combined_suffix_arrays_match_corpus_suffix_order():
    text = (
        generate_text(0, 300) + generate_text(1, 100) + generate_text(0, 200)
    ).encode()
    # Triggers are frequent enough that every window has one, so the whole parse is prefix-free.
    parser = PhraseParser(length=50, trigger=4, modulus=3)
    zeros = np.zeros(1, np.int64)
    occurrences = Occurrences.joined(
        list(parser.parse(text, np.array([0, len(text)]), zeros, zeros))
    )
    indices, offsets, differs_from_prev = parser.suffix_order(occurrences)
    windows = [
        text[pos : pos + 50] for pos in occurrences.places["origin"][indices] + offsets
    ]
    assert windows == sorted(text[pos : pos + 50] for pos in range(len(text) - 49))
    assert differs_from_prev.tolist() == [
        prev != curr for prev, curr in zip([None, *windows], windows)
    ]


@pytest.mark.parametrize("modulus", [1, 3, 48])
def test_parse_encodes_text_as_order_preserving_dictionary_ranks(modulus, monkeypatch):
    text = (
        generate_text(0, 200)
        + "\0" * 70
        + generate_text(1, 50)
        + "ab\0" * 40
        + generate_text(0, 100)
    ).encode()
    parser = PhraseParser(length=50, trigger=4, modulus=modulus)
    zeros = np.zeros(1, np.int64)
    occurrences = Occurrences.joined(
        list(parser.parse(text, np.array([0, len(text)]), zeros, zeros))
    )
    dictionary, parse = parser.following_phrases(occurrences)
    assert (
        dictionary.tolist() == sorted(set(dictionary.tolist())) and parse.shape[1] > 1
    )
    continuations = [
        text[pos + 46 : pos + last + 50]
        for pos, last in occurrences.places[["origin", "last"]]
    ]
    for ranks, expected in zip(parse, continuations):
        if b"\0" not in expected:
            first, *rest = dictionary[ranks[ranks >= 0]].tolist()
            assert first + b"".join(phrase[4:] for phrase in rest) == expected
    sorted_by_rank = [
        part.ljust(50, b"\0") for _, part in sorted(zip(parse.tolist(), continuations))
    ]
    assert sorted_by_rank == sorted(sorted_by_rank)
    # The window order is derived from these ranks, so reversing them must change it.
    original_order = parser.suffix_order(occurrences)[0].tolist()
    monkeypatch.setattr(parser, "following_phrases", lambda _: (dictionary, -parse))
    assert parser.suffix_order(occurrences)[0].tolist() != original_order


def test_matches_use_original_text_and_respect_document_boundaries(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "xabcde"),
        (4, "bcdefg abc"),
        (5, "mnop mnop"),
    ]
    result = substrings.remove_repeated_spans(make_documents_df(spark, rows), length=4)
    expected = [b"abcd", b"efgh", b"xe", b"fg abc", b"mnop mnop"]
    assert [row.kept for row in sorted(result.collect())] == expected


@pytest.mark.parametrize("fan_out", [2, 512])
def test_edge_cases_with_single_and_multi_stage_shuffles(spark, fan_out):
    assert_matches_brute_force(
        spark, make_edge_case_rows(), shard_bytes=20_000, fan_out=fan_out
    )


@pytest.mark.parametrize("length", [1, 12, 23, 50, 130])
def test_concatenated_random_substrings_with_small_alphabet(spark, length):
    rng = random.Random(length)
    source = "".join(rng.choices("\0aé", k=1500)) + "ab" * 200

    def sample_substring():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(0, 2 * length)]

    doc_ids = rng.sample(range(-100, 100), 80)
    rows = [
        (doc_id, "".join(sample_substring() for _ in range(6))) for doc_id in doc_ids
    ]
    assert_matches_brute_force(spark, rows, length, shard_bytes=999)


def test_frequent_words_and_passages_are_split_as_hot_keys(spark, monkeypatch):
    original_hot_keys = substrings._hot_keys
    bitmaps = []

    def record_hot_keys(*args):
        bitmaps.append(original_hot_keys(*args))
        return bitmaps[0]

    monkeypatch.setattr(substrings, "_hot_keys", record_hot_keys)
    rows = [
        (
            n,
            f"{generate_text(n % 900, 9)} {generate_text(1, 12)} {generate_text(n % 700, 5)} as so often is {generate_text(n, 9)}",
        )
        for n in range(2, 2000)
    ]
    assert_matches_brute_force(spark, rows, shard_bytes=5000)
    assert bitmaps[0].any()


def test_result_is_independent_of_hot_key_selection(spark, monkeypatch):
    bitmap = np.random.default_rng(0).integers(0, 2**64, 100, np.uint64)
    monkeypatch.setattr(substrings, "_hot_keys", lambda *_: bitmap)
    assert_matches_brute_force(spark, make_edge_case_rows(), shard_bytes=20_000)
