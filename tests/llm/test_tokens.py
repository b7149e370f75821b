"""Test tokenization against full-text encoding by ``tokenizers``, and token file round trips."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isotherm.llm import pfor, tokenization
from isotherm.llm.queries import PACKING_VOCABULARY, STREAM_VOCABULARY
from isotherm.llm.token_files import read_span, read_tokens, write_tokens
from isotherm.llm.tokenization import Encoder, tokenizer_file
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_rows,
    sort_rows,
    make_documents_df,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("vocabularies")

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000.,;:!?'’-_09aZéΣİ中\u0301\u037e\U0001f600",
    *("'s", "'ll", " the", " über", "<|endoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join),
    min_size=1,
)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 0)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module", params=[STREAM_VOCABULARY, PACKING_VOCABULARY])
def encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=400, deadline=None, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference = encoders
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert encoder.by_word and encode_texts(encoder, texts) == expected


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 60_000)
    path = tokenizer_file(STREAM_VOCABULARY)
    texts = [generate_text(n, 200) for n in range(20)]
    encoder = Encoder(Path(path).read_text("utf-8"))
    assert [
        encode_texts(encoder, [text])[0] for text in texts
    ] == brute_force.token_ids(texts, path)


def test_incompatible_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_file(STREAM_VOCABULARY)).read_text("utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    reference = Tokenizer.from_str(json.dumps(config))
    assert not encoder.by_word
    assert encode_texts(encoder, ["one, two", ""]) == [
        [*reference.encode("one, two").ids, 0],
        [0],
    ]


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 3000])
def test_frames_round_trip_at_every_bit_width(percentile, count):
    rng = np.random.default_rng(count)
    for bits in range(33):
        values = (
            rng.integers(0, 2**bits, count) >> rng.integers(0, 12, count)
        ).astype(np.uint32)
        for stream in (values, ~values):
            frame = pfor.encode(stream, percentile)
            assert np.array_equal(pfor.decode(frame), stream)
            start, stop = sorted(rng.integers(0, count + 2, 2))
            assert np.array_equal(pfor.decode(frame, start, stop), stream[start:stop])


def test_outliers_are_patched_without_increasing_block_bit_width():
    values = np.random.default_rng(0).integers(40_000, 40_016, 25_600)
    values[::50] = 2**31
    assert (
        len(pfor.encode(values))
        < 6 * len(values) / 8
        < len(pfor.encode(values, 100)) / 5
    )


def test_rejects_corrupted_frame():
    frame = pfor.encode(np.arange(1000))
    # Deliberately corrupt the frame by truncating it or overwriting its first byte.
    for corrupted in (frame[:-1], b"X" + frame[1:]):
        with pytest.raises(ValueError):
            pfor.decode(corrupted)


def test_token_files_store_edge_cases_in_doc_id_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_edge_case_rows()
    vocabulary = tokenizer_file(STREAM_VOCABULARY)
    path = f"{tmp_path}/tokens"
    write_tokens(make_documents_df(spark, rows), path, vocabulary, end_id=50256)
    actual = read_tokens(spark, path).orderBy("start").collect()
    encoded = brute_force.token_ids([text for _, text in rows], vocabulary, 50256)
    expected = [
        (doc_id, brute_force.packed(ids)) for (doc_id, _), ids in zip(rows, encoded)
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    sort_keys = [(row.doc_id is None, row.doc_id or 0) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]
    span = b"".join(
        row.ids for row in sorted(read_span(spark, path, 300, 70_000).collect())
    )
    assert span == b"".join(row.ids for row in actual)[4 * 300 : 4 * 70_000]
    with pytest.raises(FileExistsError):
        write_tokens(make_documents_df(spark, rows), path, vocabulary)


def test_read_span_prunes_files_and_pushes_down_filters(
    spark, configure, tmp_path, capsys
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(n, generate_text(n, 50)) for n in range(40)]
    path = f"{tmp_path}/the [tokens]"
    vocabulary = tokenizer_file(STREAM_VOCABULARY)
    write_tokens(make_documents_df(spark, rows), path, vocabulary)
    stream = np.concatenate(
        brute_force.token_ids([text for _, text in rows], vocabulary)
    )
    _, second_start, third_start, *_ = sorted(
        pq.read_table(f"{path}/index")["part_start"].to_pylist()
    )
    expected_file_counts = {
        (len(stream), len(stream) + 9): 0,
        (5, 5): 0,
        (0, len(stream) + 9): 8,
        (second_start - 1, third_start + 1): 3,
        (second_start, third_start): 1,
    }
    for (start, stop), expected in expected_file_counts.items():
        span = read_span(spark, path, start, stop)
        assert sum("/frames/" in name for name in span.inputFiles()) == expected
        ids = b"".join(row.ids for row in sorted(span.collect()))
        assert ids == brute_force.packed(stream[start:stop].tolist())
    span.explain("formatted")
    pushed_filters = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert any(
        "GreaterThan(end," in line and "LessThan(offset," in line
        for line in pushed_filters
    )
