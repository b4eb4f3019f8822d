"""Compact binary encoding of integer columns, several times smaller to shuffle than one row per integer."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from pricebook.llm.batches import run_starts


def pack(*columns: np.ndarray) -> bytes:
    """Zigzag-encode integer columns and compress them by byte plane.

    Columns may differ in length. Values near zero take the least space.
    """
    header, planes = [len(columns)], []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8")
        zigzag = (values << 1 ^ values >> 63).view("<u8")
        byte_width = (int(zigzag.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), byte_width]
        planes += [
            plane.tobytes()
            for plane in zigzag.view(np.uint8).reshape(-1, 8).T[:byte_width]
        ]
    planes.insert(0, np.array(header, "<i4").tobytes())
    compressor = zstandard.ZstdCompressor(1).compressobj(sum(map(len, planes)))
    blocks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packed: pa.BinaryScalar) -> list[np.ndarray]:
    """Decode the output of ``pack`` into int64 columns."""
    data = zstandard.decompress(packed.as_buffer())
    header = np.frombuffer(data, "<i4", 1 + 2 * int.from_bytes(data[:4], "little"))
    columns, offset = [], header.nbytes
    for size, byte_width in header[1:].reshape(-1, 2).tolist():
        zigzag = np.zeros(size, "<u8")
        for plane in range(byte_width):
            zigzag.view(np.uint8)[plane::8] = np.frombuffer(
                data, np.uint8, size, offset
            )
            offset += size
        columns.append((zigzag >> 1 ^ -(zigzag & 1)).view(np.int64))
    return columns


def delta_encode(values: np.ndarray) -> np.ndarray:
    """Return the differences between consecutive values, which are small for sorted input. Decode with ``cumsum``."""
    return np.diff(values, prepend=0)


def sorted_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes in ascending order and their original indices. The sort is stable.

    Sorting values is much faster than ``argsort``, so the hashes are presorted with their indices packed into the
    low bits. Any ``argsort`` still needed then runs on nearly sorted data.
    """
    index_bits = len(hashes).bit_length()
    indices = np.arange(len(hashes))
    indices |= hashes & -1 << index_bits
    indices.sort()
    indices &= (1 << index_bits) - 1
    hashes = hashes[indices]
    if (hashes[1:] < hashes[:-1]).any():
        indices = indices[np.argsort(hashes, kind="stable")]
        hashes.sort(kind="stable")
    return hashes, indices


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order and the inverse indices that reconstruct the input."""
    hashes, indices = sorted_hashes(hashes)
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    hashes, ranks = hashes[is_first], is_first.cumsum(
        dtype=np.min_scalar_type(len(hashes))
    )
    inverse = np.empty_like(indices)
    inverse[indices] = ranks - 1
    return hashes, inverse


def hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each signed 64-bit hash to one of ``num_ranges`` equal-width, ascending ranges."""
    return ((hashes >> 32) + (1 << 31)) * num_ranges >> 32


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal values."""
    return (
        (int(values[start]), slice(start, end))
        for start, end in pairwise([*run_starts(values), len(values)])
    )
