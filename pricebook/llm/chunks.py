"""Cached chunk-level encoding for byte-level BPE tokenizers that pre-tokenize with ``SPLIT_PATTERN``.

Tokens never span pattern matches, and texts are split only where a match is guaranteed to start. Each distinct
chunk can therefore be encoded once, and concatenating the token ids gives the same result as encoding the full text.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricebook.llm.batches import sizes_to_offsets
from pricebook.llm.words import to_arrow_segments

# Standard byte-level BPE pre-tokenization: English contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TOKEN_ID_DTYPE = np.dtype("<u4")
# Limit on cached chunk text. A full cache uses about 30 MB including token ids.
_MAX_CACHE_BYTES = 6 << 20
_CACHE_SCHEMA = pa.schema({"chunk": pa.large_binary(), "ids": pa.large_binary()})

_BLANK, _LETTER, _STOP, _SOLID = 1, 2, 4, 8
# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTE_KINDS = bytes(
    _BLANK * (byte in b" \n")
    + _LETTER * bytes([byte]).isalpha()
    + _STOP * (byte in b'.,;:!?"()[]{}#$%&*+-/=|')
    + _SOLID * (byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES)
    for byte in range(256)
)


class ChunkEncoder:
    """Caching text encoder backed by ``encode_chunks``, which returns packed token ids for each string in a list.

    Texts that match the ``stays_whole`` predicate are encoded as a single chunk.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], list[bytes]],
        stays_whole: Callable[[bytes], bool] = lambda _: False,
    ):
        self.encode_chunks = encode_chunks
        self.stays_whole = stays_whole
        self.known = _CACHE_SCHEMA.empty_table()
        self.known_bytes = 0

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids with per-text offsets."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets([len(text) for text in texts])
        is_boundary = _match_starts(data)
        for text, text_offset in zip(texts, text_offsets):
            if self.stays_whole(text):
                is_boundary[text_offset : text_offset + len(text)] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_arrow_segments(data, boundaries).dictionary_encode()
        _, offsets_buffer, ids_buffer = (
            self._look_up(chunks.dictionary).take(chunks.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets_buffer, np.int64)[
                np.searchsorted(boundaries, text_offsets)
            ]
            // TOKEN_ID_DTYPE.itemsize
        )
        return (
            np.frombuffer(ids_buffer, TOKEN_ID_DTYPE, token_offsets[-1]),
            token_offsets,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Return packed token ids for distinct chunks. The cache uses Arrow to avoid a Python object per chunk."""
        if self.known_bytes > _MAX_CACHE_BYTES:
            self.known, self.known_bytes = _CACHE_SCHEMA.empty_table(), 0
        entries = self.known.filter(pc.is_in(self.known["chunk"], chunks))
        if (
            misses := chunks.filter(pc.invert(pc.is_in(chunks, entries["chunk"])))
            .to_numpy(zero_copy_only=False)
            .tolist()
        ):
            self.known_bytes += sum(map(len, misses))
            new_entries = pa.table(
                [
                    misses,
                    self.encode_chunks(
                        [chunk.decode(errors="replace") for chunk in misses]
                    ),
                ],
                schema=_CACHE_SCHEMA,
            )
            self.known, entries = pa.concat_tables(
                [self.known, new_entries]
            ), pa.concat_tables([entries, new_entries])
        return (
            entries["ids"].take(pc.index_in(chunks, entries["chunk"])).combine_chunks()
        )


def _match_starts(data: bytes) -> np.ndarray:
    """Return a mask of safe split points: the last whitespace before non-whitespace, and a symbol after a letter."""
    byte_flags = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_flags[:-1] == _BLANK) & (byte_flags[1:] >= _SOLID)
    is_boundary[1:-1] |= (byte_flags[:-1] == _SOLID + _LETTER) & (
        byte_flags[1:] == _SOLID + _STOP
    )
    return is_boundary
