"""Prefix-free parsing of texts and the suffix sorting built on it (Boucher et al., 2019).

A *trigger* is a short string with a low rolling hash. A *phrase* runs from just after the start of
one trigger to the end of the next, so no phrase suffix is a prefix of another. Every corpus suffix
is therefore a phrase suffix followed by a suffix of the parse, and corpus suffixes sort by the
pair (rank in the dictionary's suffix array, rank in the parse's suffix array).

Only the first ``length`` bytes of a suffix, its *window*, matter here, so the work can be
partitioned. Each phrase occurrence includes as much of the following parse as its windows cover,
and equal windows have the same closing trigger, so each trigger's occurrences can be sorted
independently. A window with no trigger falls back to its minimum-hash substring, which bounds the
phrase length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from isotherm.llm.arrays import parent_indices, concat_ranges, mix64

# Location of an occurrence: its document, the document offset of its row's first byte, and the
# start columns of its first and last windows. ``echoed`` marks an occurrence that also represents
# duplicates within the same document.
LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("origin", "<i4"),
        ("first", "<i2"),
        ("last", "<i2"),
        ("echoed", "?"),
    ]
)
MAX_LENGTH = 1024

_BASE = 0x9E3779B1
_POSITION_BITS = 16
_SORTED_WINDOWS = 1 << 18


@dataclass(frozen=True)
class Occurrences:
    """A batch of phrases with their following parse, one per row, aligned at the closing trigger."""

    rows: np.ndarray
    places: np.ndarray

    def __len__(self) -> int:
        return len(self.places)

    def take(self, indices: np.ndarray) -> Occurrences:
        """Return the occurrences at the given indices."""
        return Occurrences(self.rows.take(indices, axis=0), self.places.take(indices))

    @staticmethod
    def joined(batches: Sequence[Occurrences]) -> Occurrences:
        """Concatenate one or more batches of occurrences."""
        rows = np.concatenate([batch.rows for batch in batches])
        locations = np.concatenate([batch.places.view(np.uint8) for batch in batches])
        return Occurrences(rows, locations.view(LOCATION_DTYPE))


def rolling_hash(content: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``width`` consecutive bytes by repeated doubling."""
    byte_hashes = (content + np.uint32(1)) * np.uint32(_BASE)
    hashes, span = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-span] * np.uint32(pow(_BASE, span, 2**32)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint32(_BASE) + byte_hashes[span:]
            span += 1
    return hashes


class PhraseParser:
    """Prefix-free parser for ``length``-byte windows. About 1 in ``modulus`` strings is a trigger."""

    def __init__(self, length: int = 50, trigger: int = 10, modulus: int = 48):
        if not 1 <= length <= MAX_LENGTH:
            raise ValueError(f"A window has 1 to {MAX_LENGTH} bytes")
        self.length = length
        self.trigger = min(trigger, length)
        self._threshold = np.uint32((2**32 - 1) // modulus)
        # The trigger starts at column ``_lead``. Row width is rounded up to whole 8-byte words.
        self._lead = length - self.trigger
        self._middle = self._lead // 2
        self._width = -(-(self._lead + length) // 8) * 8
        starts = np.arange(self._lead + 1)[:, None]
        columns = np.arange(self._width)
        self._from = _as_mask(columns >= starts)
        self._until = _as_mask(columns < starts + length)
        self._weights = mix64(np.arange(1, self._width // 8 + 1, dtype=np.uint64)) | 1

    @property
    def windows_per_phrase(self) -> float:
        """Estimated number of windows per occurrence in typical text."""
        return self._lead / 2 + 1

    def parse(
        self,
        content: bytes,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        variants: np.ndarray,
    ) -> Iterator[Occurrences]:
        """Yield occurrences chunk by chunk, covering each window of the texts exactly once."""
        data = np.frombuffer(content, np.uint8)
        all_rows = sliding_window_view(
            np.pad(data, (self._lead, self._width)), self._width
        )
        bounds = np.concatenate([offsets, offsets - self.length + 1])
        chunk_size = 2**_POSITION_BITS - self.length
        for start in range(0, len(data) - self.length + 1, chunk_size):
            triggers = self._closing_triggers(
                data[start : start + chunk_size + self.length - 1]
            )
            is_start = np.append(True, triggers[1:] != triggers[:-1])
            is_start[
                bounds[(bounds >= start) & (bounds < start + len(triggers))] - start
            ] = True
            first = np.flatnonzero(is_start)
            last = np.append(first[1:], len(triggers)) - 1
            text_idx = np.searchsorted(offsets, start + first, "right") - 1
            in_bounds = start + first + self.length <= offsets[text_idx + 1]
            first = first[in_bounds]
            last = last[in_bounds]
            text_idx = text_idx[in_bounds]
            origin = triggers[first].astype(np.int64) - self._lead
            locations = np.zeros(len(first), LOCATION_DTYPE)
            locations["doc"], locations["variant"] = (
                doc_ids[text_idx],
                variants[text_idx],
            )
            locations["origin"] = start + origin - offsets[text_idx]
            locations["first"], locations["last"] = first - origin, last - origin
            yield self._trimmed(
                all_rows[start + origin + self._lead].view(np.uint64), locations
            )

    def trigger_keys(self, batch: Occurrences) -> np.ndarray:
        """Hash each occurrence's closing trigger."""
        return self._hash(batch, self._lead, self.length)

    def half_keys(self, batch: Occurrences) -> np.ndarray:
        """Hash the trigger and the half window common to all windows in each :meth:`halves` row."""
        return np.where(
            batch.places["first"] <= self._middle, *self._half_hashes(batch)
        )

    def content_keys(self, batch: Occurrences) -> np.ndarray:
        """Hash each occurrence's full content and window range."""
        return mix64(
            batch.rows @ self._weights + _extent_key(batch.places).astype(np.uint64)
        )

    def halves(self, batch: Occurrences) -> Occurrences:
        """Split each occurrence into the windows that lie mostly before the trigger and the rest."""
        left = batch.take(np.flatnonzero(batch.places["first"] <= self._middle))
        right = batch.take(np.flatnonzero(batch.places["last"] > self._middle))
        left.places["last"] = np.minimum(left.places["last"], self._middle)
        right.places["first"] = np.maximum(right.places["first"], self._middle + 1)
        combined = Occurrences.joined([left, right])
        return self._trimmed(combined.rows, combined.places)

    def single_windows(self, batch: Occurrences) -> Occurrences:
        """Explode the batch into one occurrence per window."""
        row_idx, column = _expand_windows(batch.places)
        exploded = batch.take(row_idx)
        exploded.places["first"] = exploded.places["last"] = column
        return self._trimmed(exploded.rows, exploded.places)

    def collapse(self, batch: Occurrences) -> tuple[Occurrences, np.ndarray]:
        """Deduplicate occurrences, keeping the one from the earliest document.

        Returns the remaining occurrences and the locations of duplicates in later documents.
        Equal phrases followed by an equal parse have the same ranks in both suffix arrays, so
        only one of them needs to be sorted.
        """
        keys = self.content_keys(batch)
        candidate_idx = np.flatnonzero(_is_repeated(keys))
        locations = batch.places.take(candidate_idx)
        candidate_idx = candidate_idx[
            np.lexsort((locations["variant"], locations["doc"], keys[candidate_idx]))
        ]
        candidates = batch.take(candidate_idx)
        locations = candidates.places
        is_start = _differs_from_previous(
            _extent_key(locations)
        ) | _differs_from_previous(candidates.rows).any(axis=1)
        is_later_doc = (
            locations["doc"] > locations["doc"][is_start][np.cumsum(is_start) - 1]
        )
        is_same_doc_dup = ~(
            is_start
            | _differs_from_previous(locations["doc"])
            | _differs_from_previous(locations["variant"])
        )
        locations["echoed"][:-1] |= is_same_doc_dup[1:]
        batch.places["echoed"][candidate_idx] = locations["echoed"]
        keep_mask = np.ones(len(batch), bool)
        keep_mask[candidate_idx[is_later_doc | is_same_doc_dup]] = False
        return (
            batch.take(np.flatnonzero(keep_mask)),
            locations[is_later_doc & ~is_same_doc_dup],
        )

    def later_windows(
        self, batch: Occurrences, keys: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the locations of windows that also occur in an earlier document.

        Equal windows must have equal ``keys``.
        """
        candidate_idx = np.flatnonzero(self._shares_half(batch))
        for bucket_id in range(
            n_buckets := -(-len(candidate_idx) * (self._lead + 1) // _SORTED_WINDOWS)
        ):
            if len(
                bucket := batch.take(
                    candidate_idx[
                        keys[candidate_idx] % np.uint64(n_buckets) == bucket_id
                    ]
                )
            ):
                row_idx, column, is_start = self.suffix_order(bucket)
                doc_ids = bucket.places["doc"][row_idx]
                min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_start))
                is_later_doc = doc_ids > min_doc_ids[np.cumsum(is_start) - 1]
                yield _merge_adjacent_windows(
                    bucket.places, row_idx[is_later_doc], column[is_later_doc]
                )

    def suffix_order(
        self, batch: Occurrences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort all windows in suffix order.

        Returns each window's occurrence index, its start column, and whether it differs from the
        previous window.
        """
        row_idx, column = _expand_windows(batch.places)
        phrase_rank = self._dictionary_ranks(batch, row_idx, column)
        parse_rank, lcp = self._parse_ranks(batch)
        order = np.argsort(phrase_rank * len(batch) + parse_rank[row_idx])
        row_idx, column = row_idx[order], column[order]
        # A window that starts at a later column extends that much further into the parse.
        required_lcp = self.trigger + np.arange(self._lead + 1)
        lcp_interval = np.cumsum(lcp[:, None] < required_lcp, axis=0)[
            parse_rank[row_idx], column
        ]
        return (
            row_idx,
            column,
            _differs_from_previous(phrase_rank[order])
            | _differs_from_previous(lcp_interval),
        )

    def following_phrases(self, batch: Occurrences) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted dictionary and the parse of the phrases that follow each occurrence.

        The parse has one row per occurrence: the dictionary ranks of the phrases from its closing
        trigger onward, padded with -1. These phrases include their full opening trigger, and the
        last one ends where the windows end. Only real triggers act as boundaries, since a fallback
        trigger depends on its window. As a result, no phrase is a prefix of another at the same
        offset, and rows sort in the same order as their texts.
        """
        text = self._following_bytes(batch)
        hashes = rolling_hash(text.T, self.trigger).T
        is_start = hashes >> _POSITION_BITS <= self._threshold >> _POSITION_BITS
        is_start[:, 0] = True
        row_idx, start = np.nonzero(is_start)
        next_start = np.roll(start, -1)
        sizes = np.where(next_start > 0, next_start + self.trigger, self.length) - start
        padded = np.pad(text, ((0, 0), (0, self._lead)))
        phrases = sliding_window_view(padded, self.length, axis=1)[row_idx, start]
        phrases *= np.arange(self.length) < sizes[:, None]
        dictionary, ranks = np.unique(_as_byte_strings(phrases), return_inverse=True)
        counts = np.bincount(row_idx)
        parse = np.full((len(batch), counts.max(initial=1)), -1, np.int32)
        parse[np.arange(parse.shape[1]) < counts[:, None]] = ranks
        return dictionary, parse

    def pack(self, batch: Occurrences) -> tuple[bytes, bytes]:
        """Serialize and compress the batch's locations and text for a shuffle."""
        planes = batch.places.view(np.uint8).reshape(len(batch), -1).T.tobytes()
        text = batch.rows.view(np.uint8)[self._in_use(batch.places)]
        return zstandard.compress(planes, 1), zstandard.compress(text.tobytes(), 1)

    def unpack(self, planes: bytes, text: bytes) -> Occurrences:
        """Deserialize the output of :meth:`pack`."""
        planes = np.frombuffer(zstandard.decompress(planes), np.uint8)
        locations = (
            planes.reshape(LOCATION_DTYPE.itemsize, -1).T.flatten().view(LOCATION_DTYPE)
        )
        rows = np.zeros((len(locations), self._width), np.uint8)
        rows[self._in_use(locations)] = np.frombuffer(
            zstandard.decompress(text), np.uint8
        )
        return Occurrences(rows.view(np.uint64), locations)

    def _closing_triggers(self, chunk: np.ndarray) -> np.ndarray:
        """Locate each window's first trigger, falling back to its minimum-hash substring."""
        min_keys = np.maximum(rolling_hash(chunk, self.trigger), self._threshold)
        min_keys &= np.uint32(2**32 - 2**_POSITION_BITS)
        min_keys |= np.arange(len(min_keys), dtype=np.uint32)
        span = 1
        while step := min(span, self._lead + 1 - span):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span += step
        return min_keys.astype(np.uint16)

    def _dictionary_ranks(
        self, batch: Occurrences, row_idx: np.ndarray, column: np.ndarray
    ) -> np.ndarray:
        """Return the rank of each window's phrase suffix in the suffix array of distinct phrases."""
        phrases = batch.rows.view(np.uint8)[:, : self.length]
        _, unique_idx, phrase_ids = np.unique(
            _as_byte_strings(phrases), return_index=True, return_inverse=True
        )
        dictionary = np.pad(phrases[unique_idx], ((0, 0), (0, self._lead + 2)))
        in_use = np.zeros((len(dictionary), self._lead + 1), bool)
        in_use[phrase_ids[row_idx], column] = True
        entry, start = np.nonzero(in_use)
        suffixes = sliding_window_view(dictionary, self.length + 2, axis=1)[
            entry, start
        ]
        # Append the length to distinguish a padded suffix from a longer one ending in zero bytes.
        suffixes[:, -2:] = (
            (self.length - start).astype(">u2").view(np.uint8).reshape(-1, 2)
        )
        ranks = np.zeros(in_use.shape, np.int64)
        ranks[entry, start] = np.unique(
            _as_byte_strings(suffixes), return_inverse=True
        )[1]
        return ranks[phrase_ids[row_idx], column]

    def _parse_ranks(self, batch: Occurrences) -> tuple[np.ndarray, np.ndarray]:
        """Return the parse's inverse suffix array and longest common prefix (LCP) array in bytes."""
        _, parse = self.following_phrases(batch)
        order = np.lexsort(parse.T[::-1])
        differs = _differs_from_previous(self._following_bytes(batch)[order])
        return np.argsort(order), np.where(
            differs.any(axis=1), differs.argmax(axis=1), self.length
        )

    def _following_bytes(self, batch: Occurrences) -> np.ndarray:
        return batch.rows.view(np.uint8)[:, self._lead : self._lead + self.length]

    def _shares_half(self, batch: Occurrences) -> np.ndarray:
        """Flag occurrences that match another on the half window before or after the trigger.

        Every window covers one of these halves, so unflagged occurrences cannot have duplicates.
        """
        side_masks = (
            batch.places["first"] <= self._middle,
            batch.places["last"] > self._middle,
        )
        has_match = np.zeros(len(batch), bool)
        for mask, hashes in zip(side_masks, self._half_hashes(batch)):
            has_match[mask] |= _is_repeated(hashes[mask])
        return has_match

    def _half_hashes(self, batch: Occurrences) -> tuple[np.ndarray, np.ndarray]:
        left_hashes = self._hash(batch, self._middle, self.length)
        return left_hashes, self._hash(batch, self._lead, self._middle + self.length)

    def _hash(self, batch: Occurrences, start: int, stop: int) -> np.ndarray:
        words = slice(start // 8, -(-stop // 8))
        columns = np.arange(self._width)
        mask = _as_mask((columns >= start) & (columns < stop))
        return mix64((batch.rows[:, words] & mask[words]) @ self._weights[words])

    def _mask(self, locations: np.ndarray) -> np.ndarray:
        mask = self._from.take(locations["first"], axis=0)
        mask &= self._until.take(locations["last"], axis=0)
        return mask

    def _in_use(self, locations: np.ndarray) -> np.ndarray:
        return self._mask(locations).view(np.uint8) != 0

    def _trimmed(self, rows: np.ndarray, locations: np.ndarray) -> Occurrences:
        rows &= self._mask(locations)
        return Occurrences(rows, locations)


def _as_mask(is_selected: np.ndarray) -> np.ndarray:
    return (is_selected * np.uint8(0xFF)).view(np.uint64)


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Flag elements that differ from the previous one. The first element is always flagged."""
    differs = np.ones(values.shape, bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    """Flag keys with duplicate high bits. The low bits store the original index during the sort."""
    index_bits = len(keys).bit_length()
    tagged = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    pair_starts = np.flatnonzero((tagged[1:] ^ tagged[:-1]) >> index_bits == 0)
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[
        tagged[np.append(pair_starts, pair_starts + 1)] & np.uint64(2**index_bits - 1)
    ] = True
    return is_duplicate


def _extent_key(locations: np.ndarray) -> np.ndarray:
    return locations["first"].astype(np.int32) * MAX_LENGTH + locations["last"]


def _expand_windows(locations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = locations["last"] - locations["first"] + 1
    return parent_indices(counts), concat_ranges(locations["first"], counts)


def _merge_adjacent_windows(
    locations: np.ndarray, row_idx: np.ndarray, column: np.ndarray
) -> np.ndarray:
    """Return the windows' locations, merging adjacent windows of an occurrence into one range."""
    stride = MAX_LENGTH + 1
    flat_idx = np.sort(row_idx * stride + column)
    is_start = _differs_from_previous(flat_idx - np.arange(len(flat_idx)))
    merged = locations.take(flat_idx[is_start] // stride)
    merged["first"], merged["last"] = (
        flat_idx[is_start] % stride,
        flat_idx[np.roll(is_start, -1)] % stride,
    )
    return merged
