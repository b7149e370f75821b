"""NumPy helpers for ragged arrays: texts or lists stored as a flat buffer plus offsets."""

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa

Part = TypeVar("Part")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def batch_by_size(
    parts: Iterable[Part], limit: int, size_fn: Callable[[Part], int] = len
) -> Iterator[list[Part]]:
    """Group parts into batches, yielding each as soon as its total size reaches ``limit``."""
    batch, total = [], 0
    for part in parts:
        batch.append(part)
        total += size_fn(part)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def find_in_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in a sorted array, and their positions in it."""
    if not len(sorted_array):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    positions = np.searchsorted(sorted_array, values)
    found = np.flatnonzero(sorted_array.take(positions, mode="clip") == values)
    return found, positions[found]


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts' concatenated bytes and offsets. The texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(content or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def binary_array(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a buffer and offsets without copying the buffer."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def make_byte_matcher(byte_values: Iterable[int]) -> Callable[[bytes], np.ndarray]:
    """Return a function that builds a boolean mask of the bytes that are in ``byte_values``."""
    byte_set = set(byte_values)
    table = bytes(value in byte_set for value in range(256))
    return lambda content: np.frombuffer(content.translate(table), bool)


def flatten_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' lowercased code points, with 0 for non-letters, and their offsets.

    Each text is padded with a 0 at both ends.
    """
    decoded = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    return _letter_table().take(code_points), lengths_to_offsets(
        np.fromiter(map(len, decoded), np.int64)
    )


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the starts and ends of the runs of true values, and the run count per text."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@cache
def _letter_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32
    )
