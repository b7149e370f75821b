"""Exact substring deduplication across documents (Lee et al., 2022) using suffix arrays.

Tasks parse texts into phrases (see :mod:`isotherm.llm.phrases`) and partition them into shards by
closing trigger. Each shard combines the suffix arrays of its dictionary and its parse to build its
ranges of the global suffix order, where identical windows are adjacent, and marks all but those in
the earliest document as duplicates. The marks are then joined back to the texts.

Identical occurrences are combined before every shuffle. To handle skew, the phrases of a hot
trigger that would overflow a shard are partitioned by a key extended by half a window, or by
individual window if that key is also hot. When the shard count exceeds a task's fan-out, phrases
are shuffled in several hops and processed in the same number of waves. This keeps blocks large
enough to compress without increasing peak disk usage.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import flatten_bytes, batch_by_size, concat_ranges, mix64
from isotherm.llm.phrases import Occurrences, PhraseParser, rolling_hash
from isotherm.llm.rows import ROW_KEY, materialize, select_text_columns
from isotherm.llm.tasks import Batches, iter_chunks, map_batches, iter_tuples
from isotherm.operators.layout import get_shuffle_partitions, hint_shuffle_join
from isotherm.operators.records import union_inputs

_LAST_ID = 2**63 - 1
_HELD_BYTES = 32 << 20
_MIN_HOT_COUNT = 1000
_TALLY_EVERY = 32
_MAX_HOT_WORDS = 1 << 22
_SHARDS_PER_TASK = 8
_WINDOWS_PER_STEP = 1 << 16
_DOC = ["doc", "variant"]
_BLOCKS = "shard long, places binary, text binary, decided binary"


def remove_repeated_spans(
    docs: DataFrame, length: int = 50, shard_bytes: int = 4 << 20, fan_out: int = 512
) -> DataFrame:
    """Remove spans found in earlier documents and return ``doc_id, n_bytes, spans, kept`` per row.

    A byte of the UTF-8 text is removed if it falls in a ``length``-byte window that also occurs in
    a document with a smaller id. ``spans`` lists the maximal removed ranges as ``start, end``.
    ``kept`` holds the remaining bytes and is binary because a span may end mid-character. Each
    shard processes the windows of about ``shard_bytes`` of text and needs roughly 30 times that in
    memory. Each shuffle hop splits a task's phrases at most ``fan_out`` ways.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Rows that
    share an id are not deduplicated against each other, and each gets its own result. A null id is
    treated as the largest id.
    """
    if fan_out < 2:
        raise ValueError("A hop divides phrases at least two ways")
    parser = PhraseParser(length)
    rows = _add_doc_keys(docs)
    total_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        math.ceil(total_bytes / shard_bytes),
        min(2 * get_shuffle_partitions(docs), total_bytes >> 16),
        1,
    )
    hot_bitmap = _hot_keys(
        rows, parser, total_bytes / parser.windows_per_phrase, num_shards
    )
    num_hops = next(hops for hops in count(1) if fan_out**hops >= num_shards)
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(hot_bitmap)
    sorter = _PhraseSorter(
        parser, broadcast_bitmap, math.ceil(num_shards / num_hops), num_hops, fan_out
    )
    marks = union_inputs(
        *(materialize(sorter.marks(rows, wave), "marks") for wave in range(num_hops))
    )
    marks_by_doc = marks.groupBy(*_DOC).agg(F.collect_set("mark").alias("marks"))
    marked_df = rows.join(hint_shuffle_join(marks_by_doc), _DOC, "left").select(
        "doc_id", "text", "marks"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        marked_df,
        lambda batches: (_remove_marked_spans(c, length) for c in iter_chunks(batches)),
        schema,
    )


def _add_doc_keys(docs: DataFrame) -> DataFrame:
    """Add the ``doc, variant`` key, where ``variant`` is 0 if ids are unique, else the text hash."""
    rows = select_text_columns(docs).withColumn(
        "doc", F.coalesce("doc_id", F.lit(_LAST_ID))
    )
    has_unique_ids = rows.groupBy("doc").count().filter(F.col("count") > 1).isEmpty()
    variant = F.lit(0).cast("long") if has_unique_ids else F.col(ROW_KEY)["text_hash"]
    return rows.select("doc_id", "doc", variant.alias("variant"), "text")


def _parse_phrases(batches: Batches, parsing: PhraseParser) -> Iterator[Occurrences]:
    for chunk in iter_chunks(batches):
        doc_keys = (chunk[name].to_numpy() for name in _DOC)
        yield from parsing.parse(*flatten_bytes(chunk["text"]), *doc_keys)


def _hot_keys(
    rows: DataFrame, parsing: PhraseParser, phrases: float, shards: int
) -> np.ndarray:
    """Build a bounded-size bitmap of the trigger and half-window keys that would fill half a shard.

    The bitmap affects only routing: identical windows always reach the same shard. It is therefore
    enough to count a sample of each text's phrases, and bit collisions are harmless.
    """

    def sample_occurrences(occurrences: Occurrences) -> Occurrences:
        doc, origin = (
            occurrences.places[name].astype(np.uint64) for name in ("doc", "origin")
        )
        return occurrences.take(
            np.flatnonzero(mix64(mix64(doc) + origin) % _TALLY_EVERY == 0)
        )

    def count_keys(batches: Batches) -> Batches:
        for buffered in batch_by_size(
            map(sample_occurrences, _parse_phrases(batches, parsing)), _WINDOWS_PER_STEP
        ):
            sample = Occurrences.joined(buffered)
            keys = np.append(
                parsing.trigger_keys(sample), parsing.half_keys(parsing.halves(sample))
            )
            keys, counts = np.unique(keys, return_counts=True)
            # The counts dropped here add up to less than a quarter of a shard for any key.
            is_frequent = 4 * shards * counts >= len(sample)
            yield pa.record_batch(
                {
                    "key": (keys[is_frequent] >> 1).view(np.int64),
                    "n": counts[is_frequent],
                }
            )

    bitmap = np.zeros(min(1024 * shards, _MAX_HOT_WORDS), np.int64)
    word_indices, bitmasks = (
        map_batches(rows, count_keys, "key long, n long")
        .groupBy("key")
        .agg((F.sum("n") * _TALLY_EVERY).alias("n"))
        .filter(F.col("n") >= max(_MIN_HOT_COUNT, phrases / shards / 2))
        .groupBy(F.shiftright("key", 6) % len(bitmap))
        .agg(F.expr("bit_or(shiftleft(1L, int(key % 64)))"))
        .toArrow()
        .columns
    )
    bitmap[word_indices.to_numpy()] = bitmasks.to_numpy()
    return bitmap.view(np.uint64)


@dataclass(frozen=True)
class _PhraseSorter:
    """Shuffles one wave of phrases into ``shards`` shards and marks the duplicate windows.

    Phrases are shuffled in blocks. Marks computed upstream pass through in the ``decided`` column.
    Block contents depend on row order, so each task's input is sorted first to ensure that a
    retried task produces the same output as the failed attempt.
    """

    parsing: PhraseParser
    hot: Broadcast
    shards: int
    hops: int
    fan_out: int

    def marks(self, rows: DataFrame, wave: int) -> DataFrame:
        """Return ``doc, variant, mark`` for this wave's windows that occur in an earlier document."""
        num_tasks = max(
            get_shuffle_partitions(rows), math.ceil(self.shards / _SHARDS_PER_TASK)
        )
        rows = rows.sortWithinPartitions(*_DOC)
        map_fn = partial(self._from_texts, wave)
        for hop in reversed(range(self.hops)):
            blocks = map_batches(rows, partial(map_fn, self.fan_out**hop), _BLOCKS)
            rows = blocks.repartitionById(
                min(num_tasks, self.shards), F.col("shard").cast("int")
            )
            rows = rows.sortWithinPartitions(*blocks.columns)
            map_fn = self._passed_on
        return map_batches(rows, self._sorted, "doc long, variant long, mark long")

    def _from_texts(self, wave: int, spread: int, batches: Batches) -> Batches:
        parts = (
            self._of_wave(parsed, wave)
            for parsed in _parse_phrases(batches, self.parsing)
        )
        for occurrences, marks in self._collapsed(
            (part, b"") for part in parts if len(part)
        ):
            yield self._blocks(occurrences, marks, spread)

    def _passed_on(self, spread: int, batches: Batches) -> Batches:
        for shard in self._arrivals(batches):
            yield from (
                self._blocks(occurrences, marks, spread) for occurrences, marks in shard
            )

    def _sorted(self, batches: Batches) -> Batches:
        for shard in self._arrivals(batches):
            parts = []
            for occurrences, marks in shard:
                parts.append(occurrences)
                yield pa.record_batch(list(marks.T), [*_DOC, "mark"])
            occurrences = parts[0] if len(parts) == 1 else Occurrences.joined(parts)
            for places in self.parsing.later_windows(
                occurrences, self._keys(occurrences)
            ):
                yield pa.record_batch(list(_as_marks(places).T), [*_DOC, "mark"])

    def _of_wave(self, occurrences: Occurrences, wave: int) -> Occurrences:
        parser, parts = self.parsing, []
        for key_fn, split_fn in (
            (parser.trigger_keys, parser.halves),
            (parser.half_keys, parser.single_windows),
        ):
            if not (is_hot := self._is_hot(key_fn(occurrences))).any():
                break
            parts.append(occurrences.take(np.flatnonzero(~is_hot)))
            occurrences = split_fn(occurrences.take(np.flatnonzero(is_hot)))
        occurrences = (
            Occurrences.joined([*parts, occurrences]) if parts else occurrences
        )
        if self.hops > 1:
            occurrences = occurrences.take(
                np.flatnonzero(self._keys(occurrences) % np.uint64(self.hops) == wave)
            )
        return occurrences

    def _keys(self, occurrences: Occurrences) -> np.ndarray:
        """Return each occurrence's partition key. Identical windows get the same key."""
        keys = self.parsing.trigger_keys(occurrences)
        hot_indices = np.arange(len(occurrences))
        for key_fn in (self.parsing.half_keys, self.parsing.content_keys):
            hot_indices = hot_indices[self._is_hot(keys[hot_indices])]
            keys[hot_indices] = key_fn(occurrences.take(hot_indices))
        return keys

    def _is_hot(self, keys: np.ndarray) -> np.ndarray:
        word_index, bit_index = np.divmod(keys >> 1, 64)
        return self.hot.value[word_index % len(self.hot.value)] >> bit_index & 1 == 1

    def _blocks(
        self, occurrences: Occurrences, marks: np.ndarray, spread: int
    ) -> pa.RecordBatch:
        """Build one block per range of ``spread`` adjacent shards, routed to a shard in that range."""
        keys = self._keys(occurrences)
        order = np.argsort(keys)
        shard_ids = ((keys[order] >> 32) * np.uint64(self.shards) >> 32).view(np.int64)
        shard_ids, starts = np.unique(shard_ids // spread * spread, return_index=True)
        shard_ids += (int(keys.sum()) >> 1) % np.minimum(
            spread, self.shards - shard_ids
        )
        places, text = zip(
            *(
                self.parsing.pack(occurrences.take(p))
                for p in np.split(order, starts[1:])
            )
        )
        packed_marks = [
            part.tobytes() for part in np.array_split(marks, len(shard_ids))
        ]
        return pa.record_batch(
            {
                "shard": shard_ids,
                "places": places,
                "text": text,
                "decided": packed_marks,
            }
        )

    def _arrivals(
        self, batches: Batches
    ) -> Iterator[Iterator[tuple[Occurrences, np.ndarray]]]:
        for _, blocks in groupby(iter_tuples(batches), lambda block: block[0]):
            yield self._collapsed(
                (self.parsing.unpack(*block[1:3]), block[3]) for block in blocks
            )

    def _collapsed(
        self, parts: Iterable[tuple[Occurrences, bytes]]
    ) -> Iterator[tuple[Occurrences, np.ndarray]]:
        """Deduplicate occurrences in bounded batches and mark those from later documents."""
        for buffered in batch_by_size(
            parts, _HELD_BYTES, lambda part: part[0].rows.nbytes + len(part[1])
        ):
            occurrences = Occurrences.joined([part[0] for part in buffered])
            marks = np.frombuffer(
                b"".join(part[1] for part in buffered), np.int64
            ).reshape(-1, 3)
            buffered.clear()
            occurrences, duplicates = self.parsing.collapse(occurrences)
            yield occurrences, np.concatenate([marks, _as_marks(duplicates)])


def _as_marks(places: np.ndarray) -> np.ndarray:
    """Encode window ranges as ``doc, variant, mark`` rows, merging adjacent ranges.

    A mark packs the start offsets of its first and last windows, with the ``echoed`` flag in the
    least significant bit.
    """
    first, last = (
        places["origin"].astype(np.int64) + places[field] for field in ("first", "last")
    )
    columns = np.stack(
        [last, first, places["echoed"], places["variant"], places["doc"]]
    )
    last, first, echoed, variant, doc = columns = columns[:, np.lexsort(columns[1:])]
    is_run_start = np.ones(len(places), bool)
    is_run_start[1:] = (columns[2:, 1:] != columns[2:, :-1]).any(axis=0) | (
        first[1:] != last[:-1] + 1
    )
    marks = (
        first[is_run_start] << 32
        | last[np.roll(is_run_start, -1)] << 1
        | echoed[is_run_start]
    )
    return np.stack([doc[is_run_start], variant[is_run_start], marks], axis=1)


def _remove_marked_spans(chunk: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts = chunk["text"].cast(pa.binary()).to_pylist()
    spans, deduplicated_texts = [], []
    for text, marks in zip(texts, chunk["marks"]):
        bounds = (
            _span_boundaries(text, marks.values.to_numpy(), length)
            if marks.is_valid
            else []
        )
        spans.append(list(zip(bounds[::2], bounds[1::2])))
        bounds = [0, *bounds, len(text)]
        deduplicated_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_bytes": list(map(len, texts)),
            "spans": pa.array(spans, pa.list_(span_type)),
            "kept": deduplicated_texts,
        }
    )


def _span_boundaries(text: bytes, marks: np.ndarray, length: int) -> list[int]:
    """Return alternating start and end offsets of the byte ranges covered by marked windows."""
    range_starts = marks >> 32
    counts = ((marks & 0xFFFFFFFF) >> 1) - range_starts + 1
    is_marked = np.zeros(len(text) - length + 1, bool)
    is_marked[concat_ranges(range_starts, counts)] = True
    if (has_repeats := marks & 1 == 1).any():
        data = np.frombuffer(text, np.uint8)
        _mark_repeated_windows(
            data,
            concat_ranges(range_starts[has_repeats], counts[has_repeats]),
            is_marked,
            length,
        )
    starts = np.flatnonzero(is_marked)
    is_run_start = np.append(True, np.diff(starts) > length)
    return (
        np.stack(
            [starts[is_run_start], starts[np.roll(is_run_start, -1)] + length], axis=1
        )
        .ravel()
        .tolist()
    )


def _mark_repeated_windows(
    data: np.ndarray, pattern_starts: np.ndarray, is_marked: np.ndarray, length: int
) -> None:
    """Set ``is_marked`` for every window identical to one that starts at ``pattern_starts``."""
    windows = sliding_window_view(data, length)
    hashes = rolling_hash(data, length)
    pattern_starts = pattern_starts[np.argsort(hashes[pattern_starts])]
    pattern_hashes = hashes[pattern_starts]
    for start in range(0, len(windows), _WINDOWS_PER_STEP):
        pending = start + np.flatnonzero(~is_marked[start : start + _WINDOWS_PER_STEP])
        candidates = np.searchsorted(pattern_hashes, hashes[pending])
        while len(pending):
            same_hash = (candidates < len(pattern_hashes)) & (
                pattern_hashes.take(candidates, mode="clip") == hashes[pending]
            )
            pending = pending[same_hash]
            candidates = candidates[same_hash]
            is_match = (windows[pending] == windows[pattern_starts[candidates]]).all(
                axis=1
            )
            is_marked[pending[is_match]] = True
            pending = pending[~is_match]
            candidates = candidates[~is_match] + 1
