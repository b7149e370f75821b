"""Detect benchmark passages in documents with a prefix-filtered set join (Xiao et al., 2008).

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document must contain the entire window, so the prefix only needs its rarest shingle. Document
shingles are joined to these prefixes map-side. Candidates must pass a length filter and a
positional filter, and are then verified against the window word by word.

The benchmark is broadcast in blocks of bounded size, so document text is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    binary_array,
    bounded_slices,
    make_byte_matcher,
    find_in_sorted,
    flatten_bytes,
    find_runs,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from isotherm.llm.rows import (
    ROW_KEY,
    drop_rows,
    materialize,
    text_or_empty,
    select_text_columns,
)
from isotherm.llm.tasks import Batches, iter_chunks, map_batches
from isotherm.operators.layout import hint_shuffle_join

SHINGLE_WORDS = 3

_PASSAGE_WINDOWS = 256
_CANDIDATES_PER_STEP = 1 << 17
_FILTER_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_is_word_byte = make_byte_matcher(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, items, contaminated, row_key`` for each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word
    is a hit if it is part of a sequence that matches ``window`` consecutive words of an item in
    ``benchmark`` (``item_id, text``), or all the words of a shorter item. ``items`` lists the
    matched item ids as sorted strings. A row is contaminated if it has hits and they make up at
    least ``min_percent`` of its words. Each benchmark block of ``block_bytes`` requires two passes
    over the documents and roughly ten times its size in task memory.

    Null or empty text has no words, in either input. Each row's result depends only on its own
    text, even if its id is null or duplicated. Item ids are deduplicated, and an item with a null
    id produces hits but is not listed.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    text_df = select_text_columns(docs).select(ROW_KEY, "text")
    passages = materialize(_split_passages(benchmark, window), "passages")
    total_bytes = passages.agg(F.sum(F.length("text"))).first()[0] or 0
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_hits = (
        _find_block_hits(text_df, passages.filter(block_id == n).toArrow(), window)
        for n in range(num_blocks)
    )
    n_hit = F.size("hits").cast("long")
    return reduce(_merge_hits, block_hits).select(
        f"{ROW_KEY}.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.sort_array(F.array_compact("items")).alias("items"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        ROW_KEY,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the rows that :func:`benchmark_overlap` flags as contaminated, keeping all columns."""
    overlap = benchmark_overlap(docs, benchmark, window, min_percent)
    return drop_rows(docs, overlap.filter("contaminated"))


class EncodedTexts(NamedTuple):
    """Texts encoded as benchmark vocabulary ids. 0 marks unknown words and the end of each text."""

    numbers: np.ndarray
    offsets: np.ndarray

    def shingles(self, size: int) -> np.ndarray:
        """Hash the shingle that starts at each word. Collisions only add candidates."""
        padded = np.append(self.numbers, np.zeros(size, np.uint32))
        hashes = np.zeros(len(self.numbers), np.uint64)
        for shift in range(size):
            hashes += padded[shift : shift + len(hashes)]
            hashes *= _MULTIPLIER
        return hashes


class PrefixIndex(NamedTuple):
    """An inverted index of windows by their rarest shingle, with its position in each window."""

    offsets: np.ndarray
    windows: np.ndarray
    positions: np.ndarray


class BenchmarkBlock:
    """The distinct windows of a block of passages, with their shingles and item ids."""

    def __init__(self, passages: pa.Table, window: int):
        text = passages["text"].combine_chunks()
        self._vocabulary = _split_words(text)[0].unique()
        self._words = self._numbered(text)
        lengths = np.diff(self._words.offsets) - 1
        counts = np.maximum(lengths - window + 1, 1)
        starts = concat_ranges(self._words.offsets[:-1], counts)
        passage_ids = parent_indices(counts)
        lengths = np.minimum(lengths, window)[passage_ids]
        window_keys = (
            _pad_windows(self._words, starts, lengths, window)
            .view(f"V{4 * window}")
            .ravel()
        )
        _, first_indices, inverse = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        self._window = window
        self._starts = starts[first_indices]
        self._lengths = lengths[first_indices]

        items = (
            passages["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        self._item_ids = items.dictionary
        self._items = items.indices.to_numpy()[passage_ids][np.argsort(inverse)]
        self._item_offsets = lengths_to_offsets(np.bincount(inverse))

        # Cap the shingle size so that it fits in the shortest window that contains it.
        sizes = np.minimum(np.diff(self._words.offsets) - 1, min(window, SHINGLE_WORDS))
        self._sizes = np.unique(sizes)
        sizes = np.repeat(sizes, np.diff(self._words.offsets))
        hashes = np.zeros(len(sizes), np.uint64)
        for size in self._sizes:
            hashes[sizes == size] = self._words.shingles(size)[sizes == size]
        self.shingles, self._shingle_at = np.unique(hashes, return_inverse=True)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self.shingles >> (64 - _FILTER_BITS)] = True

    def count_shingles(self, texts: pa.Array) -> np.ndarray:
        """Count the occurrences of each of the block's shingles in the texts."""
        return np.bincount(
            self._shared(self._numbered(texts))[1], minlength=len(self.shingles)
        )

    def prefixes(self, frequency: np.ndarray) -> PrefixIndex:
        """Index each window by its rarest shingle, breaking ties by earliest position."""
        last = np.maximum(self._lengths - SHINGLE_WORDS, 0)
        indices = self._starts[:, None] + np.minimum(
            np.arange(self._window), last[:, None]
        )
        positions = frequency[self._shingle_at][indices].argmin(axis=1)
        rarest = self._shingle_at[self._starts + positions]
        windows = np.argsort(rarest)
        offsets = lengths_to_offsets(np.bincount(rarest, minlength=len(self.shingles)))
        return PrefixIndex(offsets, windows, positions[windows])

    def match(self, texts: pa.Array, prefixes: PrefixIndex) -> dict[str, pa.Array]:
        """Return the columns ``n_words, hits, items``, where hits are matched word positions."""
        words = self._numbered(texts)
        is_hit = np.zeros(len(words.numbers), bool)
        items = defaultdict(set)
        for starts, windows in self._occurrences(words, prefixes):
            is_hit[concat_ranges(starts, self._lengths[windows])] = True
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            for text_index, window in set(zip(text_indices.tolist(), windows.tolist())):
                items[text_index].update(
                    self._items[slice(*self._item_offsets[window : window + 2])]
                )
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.offsets)
        hits -= np.repeat(words.offsets[:-1], np.diff(hit_offsets))
        item_lists = pa.array(
            [list(items.get(n, ())) for n in range(len(texts))], pa.list_(pa.int32())
        )
        return {
            "n_words": np.diff(words.offsets) - 1,
            "hits": pa.ListArray.from_arrays(hit_offsets, hits.astype(np.int32)),
            "items": pa.ListArray.from_arrays(
                item_lists.offsets, self._item_ids.take(item_lists.values)
            ),
        }

    def _occurrences(
        self, words: EncodedTexts, prefixes: PrefixIndex
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the starts and ids of matching windows, verifying candidates in bounded batches."""
        positions, shingles = self._shared(words)
        entry_starts = prefixes.offsets[shingles]
        counts = prefixes.offsets[shingles + 1] - entry_starts
        # A window cannot extend beyond the run of in-vocabulary words around its prefix.
        boundaries = np.append(-1, np.flatnonzero(words.numbers == 0))
        next_boundary = np.searchsorted(boundaries, positions)
        low = boundaries[next_boundary - 1] + 1
        high = boundaries[next_boundary]
        for batch in bounded_slices(counts, _CANDIDATES_PER_STEP):
            entry = concat_ranges(entry_starts[batch], counts[batch])
            probe = batch.start + parent_indices(counts[batch])
            windows = prefixes.windows[entry]
            starts = positions[probe] - prefixes.positions[entry]
            lengths = self._lengths[windows]
            long_enough = high[probe] - low[probe] >= lengths
            in_bounds = (starts >= low[probe]) & (starts + lengths <= high[probe])
            is_candidate = long_enough & in_bounds
            windows = windows[is_candidate]
            starts = starts[is_candidate]
            lengths = lengths[is_candidate]
            actual = _pad_windows(words, starts, lengths, self._window)
            expected = _pad_windows(
                self._words, self._starts[windows], lengths, self._window
            )
            is_match = (actual == expected).all(axis=1)
            yield starts[is_match], windows[is_match]

    def _shared(self, words: EncodedTexts) -> np.ndarray:
        """Return the positions and ids of the texts' shingles that also occur in this block."""
        matches = [np.empty((2, 0), np.int64)]
        for size in self._sizes:
            hashes = words.shingles(size)
            positions = np.flatnonzero(self._filter[hashes >> (64 - _FILTER_BITS)])
            found, shingles = find_in_sorted(self.shingles, hashes[positions])
            matches.append(np.stack([positions[found], shingles]))
        return np.concatenate(matches, axis=1)

    def _numbered(self, texts: pa.Array) -> EncodedTexts:
        words, counts = _split_words(texts)
        word_ids = (
            pc.index_in(words, value_set=self._vocabulary).fill_null(-1).to_numpy() + 1
        )
        delimited = np.insert(word_ids.view(np.uint32), np.cumsum(counts), 0)
        return EncodedTexts(delimited, lengths_to_offsets(counts + 1))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of words and the word count per text."""
    content, offsets = flatten_bytes(texts)
    content = content.lower()
    in_word = _is_word_byte(content)
    starts, ends, counts = find_runs(in_word, offsets)
    word_bytes = np.frombuffer(content, np.uint8)[in_word]
    return binary_array(word_bytes, lengths_to_offsets(ends - starts)), counts


def _pad_windows(
    words: EncodedTexts, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of word ids per window, zero-padded to ``width``."""
    positions = np.arange(width)
    return words.numbers.take(starts[:, None] + positions, mode="clip") * (
        positions < lengths[:, None]
    )


def _split_passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Tokenize the items, splitting long ones into overlapping passages to balance block sizes."""

    def split_items(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            words, counts = _split_words(chunk["text"])
            words, rows, passages = words.to_pylist(), [], []
            for row, (offset, count) in enumerate(
                zip(lengths_to_offsets(counts), counts)
            ):
                item = words[offset : offset + count]
                for start in range(
                    0, max(count - window + 1, min(count, 1)), _PASSAGE_WINDOWS
                ):
                    rows.append(row)
                    passages.append(
                        b" ".join(item[start : start + _PASSAGE_WINDOWS + window - 1])
                    )
            if rows:
                yield pa.record_batch(
                    {"item_id": chunk["item_id"].take(rows), "text": passages}
                )

    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty(benchmark).alias("text")
    )
    return map_batches(items, split_items, "item_id string, text binary").distinct()


def _find_block_hits(text_df: DataFrame, passages: pa.Table, window: int) -> DataFrame:
    """Match one block against all rows in two passes: count shingles, then join on prefixes."""
    sc = text_df.sparkSession.sparkContext
    local_block = BenchmarkBlock(passages, window)
    block = sc.broadcast(local_block)

    def count_shingles(batches: Batches) -> Batches:
        counts = np.zeros(len(block.value.shingles), np.int64)
        for chunk in iter_chunks(batches):
            counts += block.value.count_shingles(chunk["text"])
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_batches(
        text_df.select("text"), count_shingles, "shingle long, n long"
    )
    shingles, totals = (
        partial_counts.groupBy("shingle").agg(F.sum("n")).toArrow().columns
    )
    frequency = np.zeros(len(local_block.shingles), np.int64)
    frequency[shingles.to_numpy()] = totals.to_numpy()
    prefixes = sc.broadcast(local_block.prefixes(frequency))

    def match(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            columns = block.value.match(chunk["text"], prefixes.value)
            yield pa.record_batch({ROW_KEY: chunk[ROW_KEY], **columns})

    key = f"{ROW_KEY} struct<doc_id: long, text_hash: long>"
    return map_batches(
        text_df, match, f"{key}, n_words long, hits array<int>, items array<string>"
    )


def _merge_hits(so_far: DataFrame, block: DataFrame) -> DataFrame:
    """Merge in another block's hits, materializing them so that tasks hold one block at a time."""
    new_hits = block.filter(F.size("hits") > 0).dropDuplicates([ROW_KEY])
    new_hits = materialize(
        new_hits.select(ROW_KEY, F.struct("hits", "items").alias("more")), "hits"
    )
    merged = {
        name: F.coalesce(F.array_union(name, f"more.{name}"), name)
        for name in ("hits", "items")
    }
    return (
        so_far.join(hint_shuffle_join(new_hits), ROW_KEY, "left")
        .withColumns(merged)
        .drop("more")
    )
