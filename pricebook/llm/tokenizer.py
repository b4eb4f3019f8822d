"""Encode text inside Spark tasks using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

from pricebook.llm.batches import sizes_to_offsets
from pricebook.llm.chunks import TOKEN_ID_DTYPE, ChunkEncoder


class FileTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE encodes each distinct chunk once. Texts are encoded whole for any other tokenizer, or when
    they contain an added token.
    """

    def __init__(self, config_json: str):
        self.tokenizer = Tokenizer.from_str(config_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.is_byte_level = _is_plain_byte_level(json.loads(config_json))
        self.added_tokens = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self.tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self.token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.token_bytes[list(self.tokenizer.get_added_tokens_decoder())] = list(
            map(len, self.added_tokens)
        )

    def new_encoder(self) -> ChunkEncoder:
        """Create an encoder for one task. Tokenizer parallelism defaults to off, as Spark runs one task per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self.is_byte_level:
            return ChunkEncoder(self._encode_each, lambda _: True)
        return ChunkEncoder(
            self._encode_together,
            lambda text: any(token in text for token in self.added_tokens),
        )

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]

    def _encode_together(self, chunks: list[str]) -> list[bytes]:
        """Encode all chunks in one call, then recover the chunk boundaries from the tokens' byte lengths."""
        (encoding,) = self.tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        offsets = np.searchsorted(
            sizes_to_offsets(self.token_bytes[ids]),
            sizes_to_offsets([len(chunk.encode()) for chunk in chunks]),
        )
        packed_ids = ids.tobytes()
        return [
            packed_ids[start:end]
            for start, end in pairwise((offsets * TOKEN_ID_DTYPE.itemsize).tolist())
        ]


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
    )
