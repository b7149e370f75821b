"""Test sequence packing against a sequential best-fit decreasing reference."""

import random
from collections import Counter, defaultdict

import pytest

from isotherm.llm.packing import (
    assemble_sequences,
    best_fit_plan,
    split_into_pieces,
    pack_pieces,
)
from isotherm.llm.queries import PACKING_VOCABULARY
from isotherm.llm.tokenization import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_rows, sort_rows, make_documents_df
from tests.support import make_df

pytestmark = pytest.mark.usefixtures("vocabularies")


def get_sequence_loads(placements):
    """Return sorted sequence loads from ``(sequence_id, offset, length)``, asserting contiguity."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@pytest.mark.parametrize("capacity", [1, 2, 7, 16, 100])
def test_plan_matches_best_fit_decreasing(capacity):
    rng = random.Random(capacity)
    for _ in range(40):
        lengths = rng.choices(
            [rng.randint(1, capacity) for _ in range(9)], k=rng.randint(0, 150)
        )
        placements = [
            (
                step.first_sequence + sequence,
                step.offset + slot * step.length,
                step.length,
            )
            for step in best_fit_plan(Counter(lengths), capacity)
            for sequence, slot in (
                divmod(n, step.per_sequence) for n in range(step.pieces)
            )
        ]
        assert get_sequence_loads(placements) == brute_force.best_fit_loads(
            lengths, capacity
        )


def test_plan_stays_small_for_trillions_of_pieces():
    counts = {length: 10**12 // length for length in range(1, 2049)}
    steps = best_fit_plan(counts, 2048)
    assert (
        sum(step.pieces for step in steps) == sum(counts.values())
        and len(steps) < 20_000
    )


@pytest.mark.parametrize("length", [0, 9, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError):
        best_fit_plan({length: 1}, 8)


def test_packs_all_pieces_with_skewed_lengths_and_duplicate_rows(spark):
    lengths = [5] * 2000 + [n % 16 + 1 for n in range(500)]
    packed = pack_pieces(
        make_df(spark, "length bigint, offset int", zip(lengths, lengths)), 16
    )
    placements = packed.select("sequence_id", "offset", "length").collect()
    assert get_sequence_loads(placements) == brute_force.best_fit_loads(lengths, 16)


def test_sequences_preserve_all_tokens_on_edge_cases(spark):
    rows = make_edge_case_rows()
    vocabulary = tokenizer_file(PACKING_VOCABULARY)
    packed = pack_pieces(
        split_into_pieces(make_documents_df(spark, rows), vocabulary, 128), 128
    )
    pieces = packed.collect()
    encoded = brute_force.token_ids([text for _, text in rows], vocabulary)
    expected = [
        (doc_id, start // 128, start, len(piece), brute_force.packed(piece))
        for (doc_id, _), ids in zip(rows, encoded)
        for start in range(0, len(ids), 128)
        for piece in [ids[start : start + 128]]
    ]
    assert sort_rows(row[:5] for row in pieces) == sort_rows(expected)
    loads = get_sequence_loads(
        (row.sequence_id, row.offset, row.length) for row in pieces
    )
    assert loads == brute_force.best_fit_loads([row.length for row in pieces], 128)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert sorted(len(row.ids) // 4 for row in sequences.values()) == loads
    assert all(
        sequences[row.sequence_id].ids.startswith(row.ids, 4 * row.offset)
        for row in pieces
    )
