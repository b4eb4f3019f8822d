"""Byte-level BPE tokenizer built on SentencePiece from a ranks file.

The model is serialized directly from the vocabulary. Each byte maps to a unique character, each token becomes a piece
of those characters scored by its negative rank, and normalization is the identity. SentencePiece merges the
highest-scoring adjacent pair first, which is equivalent to merging by rank. Decoding maps pieces back to bytes.
"""

import base64
import codecs
import struct
from collections.abc import Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pricebook.llm.batches import (
    Batches,
    limit_buffer_sizes,
    list_array,
    sizes_to_offsets,
    broadcast_object,
    split_batches,
)
from pricebook.llm.chunks import TOKEN_ID_DTYPE, SPLIT_PATTERN, ChunkEncoder
from pricebook.llm.documents import doc_id, utf8

# One character per byte, from a Unicode range with no whitespace or characters that SentencePiece treats specially.
_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
_INVERSE_ALPHABET = codecs.charmap_build(_ALPHABET)

# Field numbers and enum values from SentencePiece's model protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALISER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALISER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_VARINT, _LENGTH_DELIMITED, _FIXED_32 = 0, 2, 5


def read_ranks(path: str) -> list[bytes]:
    """Read tokens in rank order from a file with one 'base64 rank' per line. Only the driver needs the file."""
    ranked_tokens = sorted(
        (int(rank), token)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    )
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError(f"The ranks in {path} do not count up from 0.")
    return [base64.b64decode(token) for _, token in ranked_tokens]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize a SentencePiece model whose token ids equal the ranks. The required ``<unk>`` piece comes last."""
    if sum(len(token) == 1 for token in set(tokens)) < 256:
        raise ValueError("A byte-level vocabulary has a token for each byte.")
    pieces = [
        {_PIECE_TEXT: _token_to_piece(token).encode(), _PIECE_SCORE: -float(rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE_TEXT: b"<unk>", _PIECE_TYPE: _TYPE_UNKNOWN})
    disabled_flags = dict.fromkeys(
        [_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES], 0
    )
    settings = {
        _MODEL_TRAINER: _encode_protobuf_message({_TRAINER_MODEL_TYPE: _TYPE_BPE}),
        _MODEL_NORMALISER: _encode_protobuf_message(
            {_NORMALISER_NAME: b"identity", **disabled_flags}
        ),
    }
    return b"".join(
        _encode_protobuf_message({_MODEL_PIECE: _encode_protobuf_message(piece)})
        for piece in pieces
    ) + _encode_protobuf_message(settings)


def encode_texts(
    docs: DataFrame, model: bytes, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id, token_ids``. With ``round_trip``, also return the ``decoded`` bytes.

    Each ``SPLIT_PATTERN`` match is encoded separately, and there are no special tokens. Null text is treated as empty
    and yields no tokens. Rows are encoded independently, even if ``doc_id`` is null or duplicated.
    """
    limit_buffer_sizes(docs.sparkSession)
    codec = broadcast_object(docs.sparkSession, _Codec(model))

    def encode_partition(batches: Batches) -> Batches:
        encoder = ChunkEncoder(codec.value.encode_chunks)
        for batch in split_batches(batches):
            ids, offsets = encoder.encode(batch["text"].to_pylist())
            columns = {
                "doc_id": batch["doc_id"],
                "token_ids": list_array(offsets, ids.view(np.int32)),
            }
            if round_trip:
                columns["decoded"] = codec.value.decode(columns["token_ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return docs.select(doc_id(), utf8()).mapInArrow(encode_partition, schema)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode each ``doc_id, token_ids`` row into ``doc_id, decoded``.

    The result is binary because a token sequence may end mid-character. It is null if the array is null or contains
    a null or out-of-vocabulary id.
    """
    codec = broadcast_object(encoded.sparkSession, _Codec(model))

    def decode_partition(batches: Batches) -> Batches:
        return (
            pa.record_batch(
                {"doc_id": batch[0], "decoded": codec.value.decode(batch[1])}
            )
            for batch in batches
        )

    token_ids_df = encoded.select(doc_id(), F.col("token_ids").cast("array<int>"))
    return token_ids_df.mapInArrow(decode_partition, "doc_id long, decoded binary")


class _Codec:
    """A loaded SentencePiece model with a lookup table from token ids to bytes for decoding."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = self.processor.id_to_piece(list(range(self.processor.unk_id())))
        self.ranks = {piece: [rank] for rank, piece in enumerate(pieces)}
        self.tokens = pa.array(
            [
                codecs.charmap_encode(piece, "strict", _INVERSE_ALPHABET)[0]
                for piece in pieces
            ]
        )
        self.pattern = regex.compile(SPLIT_PATTERN)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Encode each chunk as packed token ids.

        A pre-token found in the vocabulary maps directly to that token, even if no merge sequence produces it.
        """
        matches = list(map(self.pattern.findall, chunks))
        pre_tokens = [
            _token_to_piece(match.encode()) for match in chain.from_iterable(matches)
        ]
        ids = list(
            map(
                self.ranks.get,
                pre_tokens,
                self.processor.encode(pre_tokens, num_threads=1),
            )
        )
        byte_offsets = (
            sizes_to_offsets(list(map(len, ids)))[
                sizes_to_offsets(list(map(len, matches)))
            ]
            * TOKEN_ID_DTYPE.itemsize
        )
        packed = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE).tobytes()
        return [packed[start:end] for start, end in pairwise(byte_offsets.tolist())]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        decoded = pc.binary_join(
            list_array(sizes_to_offsets(id_lists.value_lengths().fill_null(0)), tokens),
            pa.scalar(b""),
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _ALPHABET)[0]


def _encode_protobuf_message(fields: dict[int, bytes | int | float]) -> bytes:
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            encoded += (
                _encode_varint(field_number << 3 | _LENGTH_DELIMITED)
                + _encode_varint(len(value))
                + value
            )
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | _FIXED_32) + struct.pack(
                "<f", value
            )
        else:
            encoded += _encode_varint(field_number << 3 | _VARINT) + _encode_varint(
                value
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
