"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit values (Zukowski et al., 2006).

Values are encoded in blocks of ``BLOCK``. Each block subtracts its minimum and bit-packs the
residuals at the width required by a given percentile. The high bits of larger residuals are stored
as exceptions and patched back in during decoding. A frame is little-endian, with this layout:

header      ``PFOR``, value count (8 bytes), byte width of an exception's high part (1 byte)
index       per block, plus a final sentinel: minimum, first plane, first exception (4 bytes each)
planes      per block, one plane of ``BLOCK`` bits for each bit of its width, lowest bit first
positions   per exception, its position within its block (1 byte)
high parts  per exception, its residual shifted right by the block's bit width
"""

import math
import struct

import numpy as np

from isotherm.llm.arrays import lengths_to_offsets, parent_indices

BLOCK = 256

_MAGIC = b"PFOR"
_HEADER = struct.Struct("<4sQB")
_INDEX_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])
_PLANE_BYTES = BLOCK // 8


def encode(values: np.ndarray, percentile: float = 90) -> bytes:
    """Encode a frame in which at least ``percentile`` percent of each block needs no patching."""
    if not 0 < percentile <= 100:
        raise ValueError("The percentile is above 0 and at most 100")
    count = len(values)
    blocks = np.empty((-(-count // BLOCK), BLOCK), np.uint32)
    blocks.reshape(-1)[:count] = values
    if count % BLOCK:
        blocks[-1, count % BLOCK :] = blocks[-1, : count % BLOCK].min()
    minimums = blocks.min(axis=1)
    blocks -= minimums[:, None]
    blocks = blocks.astype(np.min_scalar_type(blocks.max(initial=0)))

    percentile_values = np.sort(blocks, axis=1)[
        :, math.ceil(BLOCK * percentile / 100) - 1
    ]
    bit_widths = np.frexp(percentile_values.astype(np.float64))[1]
    planes = np.empty((len(blocks), bit_widths.max(initial=0), _PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            blocks & (1 << bit) != 0, axis=1, bitorder="little"
        )

    is_exception = (
        blocks > ((1 << bit_widths.astype(np.int64)) - 1).astype(blocks.dtype)[:, None]
    )
    block_idx, positions = np.divmod(np.flatnonzero(is_exception), BLOCK)
    high_bits = blocks[block_idx, positions] >> bit_widths[block_idx].astype(
        blocks.dtype
    )
    high_bits = high_bits.astype(
        np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")
    )

    index = np.zeros(len(blocks) + 1, _INDEX_DTYPE)
    index["minimum"][:-1] = minimums
    index["plane"] = lengths_to_offsets(bit_widths)
    index["exception"] = lengths_to_offsets(
        np.bincount(block_idx, minlength=len(blocks))
    )
    sections = index, planes[_in_use(bit_widths)], positions.astype(np.uint8), high_bits
    return _HEADER.pack(_MAGIC, count, high_bits.itemsize) + b"".join(
        s.tobytes() for s in sections
    )


def decode(frame: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, using the index to unpack only the blocks needed."""
    magic, count, high_itemsize = _HEADER.unpack_from(frame)
    if magic != _MAGIC:
        raise ValueError("These bytes are not a frame of token ids")
    index = np.frombuffer(frame, _INDEX_DTYPE, -(-count // BLOCK) + 1, _HEADER.size)
    n_planes = int(index["plane"][-1])
    n_exceptions = int(index["exception"][-1])
    section_sizes = [_HEADER.size + index.nbytes, n_planes * _PLANE_BYTES, n_exceptions]
    _, planes, positions, high_bits = np.split(
        np.frombuffer(frame, np.uint8), np.cumsum(section_sizes)
    )
    if len(frame) != sum(section_sizes) + n_exceptions * high_itemsize:
        raise ValueError("The frame is not as long as its index says")

    start, stop, _ = slice(start, stop).indices(count)
    stop = max(start, stop)
    index = index[start // BLOCK : -(-stop // BLOCK) + 1]
    bit_widths = np.diff(index["plane"])
    padded_planes = np.zeros(
        (len(bit_widths), bit_widths.max(initial=0), _PLANE_BYTES), np.uint8
    )
    planes = planes.reshape(-1, _PLANE_BYTES)
    padded_planes[_in_use(bit_widths)] = planes[index["plane"][0] : index["plane"][-1]]
    low_bits = np.zeros(
        (len(bit_widths), BLOCK), np.min_scalar_type(2 ** padded_planes.shape[1] - 1)
    )
    for bit in reversed(range(padded_planes.shape[1])):
        low_bits += low_bits
        low_bits += np.unpackbits(padded_planes[:, bit], axis=1, bitorder="little")

    blocks = low_bits + index["minimum"][:-1, None]
    patches = slice(index["exception"][0], index["exception"][-1])
    block_idx = parent_indices(np.diff(index["exception"]))
    blocks[block_idx, positions[patches]] += (
        high_bits.view(f"<u{high_itemsize}")[patches] << bit_widths[block_idx]
    )
    return blocks.reshape(-1)[start % BLOCK :][: stop - start]


def _in_use(bit_widths: np.ndarray) -> np.ndarray:
    return np.arange(bit_widths.max(initial=0)) < bit_widths[:, None]
