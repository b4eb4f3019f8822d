"""Elias-Fano encoding of a non-decreasing integer sequence, with random access.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of each value are stored verbatim.
For the high bits, value ``i`` sets bit ``i + (value >> width)`` of a bit vector, so a *select* query (finding the
``i``-th set bit) recovers them. The position of every 256th set bit is sampled as a starting point for that search.
"""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER, _HEADER_BYTES = "<IB", 5
_SAMPLE, _SAMPLE_STEP = np.dtype("<u4"), 256


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of ``count`` values. ``low`` holds the low ``width`` bits of each and ``high`` the rest."""

    count: int
    width: int
    samples: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing sequence of non-negative integers."""
        values = np.asarray(values, np.int64)
        if not len(values) or (np.diff(values, prepend=0) < 0).any():
            raise ValueError(
                "Elias-Fano codes take one or more values that start at zero or above and never fall."
            )
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        set_bits = (values >> width) + np.arange(len(values))
        high = np.zeros(set_bits[-1] + 1, bool)
        high[set_bits] = True
        low = values[:, None] >> np.arange(width) & 1
        samples = set_bits[::_SAMPLE_STEP].astype(_SAMPLE)
        return cls(
            len(values),
            width,
            samples,
            *(np.packbits(bits, bitorder="little") for bits in (low, high)),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialise the output of ``to_bytes`` without copying or decoding the values."""
        count, width = struct.unpack_from(_HEADER, data)
        samples = np.frombuffer(data, _SAMPLE, -(-count // _SAMPLE_STEP), _HEADER_BYTES)
        bits = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + samples.nbytes)
        return cls(count, width, samples, *np.split(bits, [-(-count * width // 8)]))

    def to_bytes(self) -> bytes:
        """Serialise as little-endian count (32 bits), width (8 bits), samples (32 bits each), low bits, high bits."""
        header = struct.pack(_HEADER, self.count, self.width)
        return (
            header + self.samples.tobytes() + self.low.tobytes() + self.high.tobytes()
        )

    def select(self, start: int, end: int) -> np.ndarray:
        """Decode the values at indices ``[start, end)``, reading only the bits between the nearest samples."""
        if not 0 <= start < end <= self.count:
            raise IndexError(
                f"There are no values {start} to {end} among {self.count}."
            )
        start_sample = start // _SAMPLE_STEP
        end_sample = -(-end // _SAMPLE_STEP)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.high)
        )
        set_bits = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, end_bit))[
                start % _SAMPLE_STEP :
            ][: end - start]
        )
        low = _unpack_bits(self.low, start * self.width, end * self.width).reshape(
            end - start, self.width
        )
        return (set_bits - np.arange(start, end)) << self.width | low @ (
            1 << np.arange(self.width)
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
