"""Vectorised word splitting and hashing for batches of texts, without allocating a Python object per word."""

import sys
from collections.abc import Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import xxhash

from pricebook.llm.batches import sizes_to_offsets, run_starts

SPACE = 0x20
# The odd 64-bit multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIXER, _SECOND_MIXER = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
# Words are read eight bytes at a time, so pad the buffer to keep the last read in bounds.
_PADDING = 8


class Words(NamedTuple):
    """The words of a batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` starts at ``data[origins[t]]`` and contains the words from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over its full length."""
        raw = self.data.view(np.uint8)
        uint64_view = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
        starts = self.starts * self.data.itemsize
        sizes = (self.ends - self.starts) * self.data.itemsize
        hashes = mix64(
            (uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
            + sizes.view(np.uint64) * GOLDEN
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            next_blocks = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTES[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[sizes[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(raw[starts[i] : starts[i] + sizes[i]])
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words, so that two words share an id if and only if they are equal."""
        offsets = (
            np.append(np.column_stack([self.starts, self.ends]), len(self.data))
            * self.data.itemsize
        )
        return (
            to_arrow_segments(self.data, offsets)
            .take(np.arange(0, len(offsets) - 1, 2))
            .dictionary_encode()
            .indices.to_numpy()
        )


def to_arrow_segments(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes between consecutive ``offsets`` as a zero-copy Arrow array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * _FIRST_MIXER
    values = (values ^ (values >> 27)) * _SECOND_MIXER
    return values ^ (values >> 31)


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct values of each text."""
    sorted_segments = (np.sort(values[start:end]) for start, end in pairwise(offsets))
    return [segment[run_starts(segment)] for segment in sorted_segments]


def build_normalisation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lower-cases A-Z and maps ``separators`` to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def split_bytes(texts: Sequence[bytes], table: bytes) -> Words:
    """Translate the texts with a table from ``build_normalisation_table``, then split them on spaces."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b" " * _PADDING]).translate(table), np.uint8
    )
    return split_runs(data, data != SPACE, _text_start_offsets(texts))


def code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of UTF-8 texts, each surrounded by spaces, and each text's start offset."""
    decoded = [text.decode(errors="replace") for text in texts]
    return np.frombuffer(
        " ".join(["", *decoded, " " * _PADDING]).encode("utf-32-le"), np.uint32
    ), _text_start_offsets(decoded)


def split_runs(data: np.ndarray, kinds: np.ndarray, text_starts: np.ndarray) -> Words:
    """Split ``data`` into one word per run of a nonzero kind. ``kinds`` must be zero at both ends and between texts."""
    boundaries = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    word_runs = np.flatnonzero(kinds[boundaries])
    starts = boundaries[word_runs]
    return Words(
        data,
        starts,
        boundaries[word_runs + 1],
        text_starts,
        np.searchsorted(starts, text_starts),
    )


def _text_start_offsets(texts: Sequence[bytes | str]) -> np.ndarray:
    return 1 + sizes_to_offsets([len(text) + 1 for text in texts])


@cache
def character_table(*classes: str) -> np.ndarray:
    """Map every code point to the one-based index of its first matching character class, or 0 if none matches."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    for class_id, pattern in reversed(list(enumerate(classes, 1))):
        for match in regex.finditer(f"{pattern}+", all_chars, regex.VERSION1):
            table[match.start() : match.end()] = class_id
    return table
