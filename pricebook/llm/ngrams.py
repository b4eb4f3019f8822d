"""N-gram extraction, hashing and task-local counting."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pricebook.llm.batches import offsets_to_segment_ids
from pricebook.llm.packing import delta_encode, pack, unpack
from pricebook.llm.vocabulary import BEGIN, END, Vocabulary
from pricebook.llm.words import GOLDEN, mix64

MEASURES = ["perplexity", "class_perplexity"]
# model_id = measure_index * FOLDS + fold
FOLDS = 2
# Seed and primes used by Spark's ``xxhash64``.
_SEED = np.array([42], np.uint64)
_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def token_codes(model_id: int, tokens: np.ndarray) -> np.ndarray:
    """Compute unigram hash codes, matching Spark's ``xxhash64(model_id, token)``."""

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return values << bits | values >> 64 - bits

    state = _SEED
    for column in (np.array([model_id], np.int64), tokens):
        lane = rotate_left(column.view(np.uint64) * _PRIMES[1], 31) * _PRIMES[0]
        state = (
            rotate_left((state + _PRIMES[4] + 8) ^ lane, 27) * _PRIMES[0] + _PRIMES[3]
        )
        state = (state ^ state >> 33) * _PRIMES[1]
        state = (state ^ state >> 29) * _PRIMES[2]
        state = state ^ state >> 32
    return state.view(np.int64)


def ngram_codes(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Compute hash codes for each n-gram order, from unigrams up, given ``token_codes`` columns (last token first)."""
    codes_by_order = accumulate(
        (col.view(np.uint64) for col in columns),
        lambda suffix, token: mix64(suffix * GOLDEN + token),
    )
    return [codes.view(np.int64) for codes in codes_by_order]


class Ngrams(NamedTuple):
    """The n-grams ending at each token in a batch of texts, with ``tokens`` in reverse and ``codes`` for each order."""

    model: int
    tokens: list[np.ndarray]
    codes: list[np.ndarray]
    rows: np.ndarray


@dataclass(frozen=True)
class NgramHasher:
    """Extracts n-grams and identifies each by a 64-bit hash code of its model id and tokens."""

    vocabulary: Vocabulary
    order: int

    def grams(self, texts: pa.Array, fold: int) -> Iterator[Ngrams]:
        """Yield the n-grams ending at each token, including ``BEGIN`` and ``END``, for each model in ``fold``."""
        *encodings, offsets = self.vocabulary.encode(texts.to_pylist())
        padded_offsets = offsets + 2 * np.arange(len(offsets))
        rows = offsets_to_segment_ids(padded_offsets)

        def build_lags(values: np.ndarray) -> list[np.ndarray]:
            columns = [values]
            while len(columns) < self.order:
                columns.append(np.roll(columns[-1], 1))
                columns[-1][padded_offsets[:-1]] = values[padded_offsets[:-1]]
            return columns

        for measure_index, token_ids in enumerate(encodings):
            model_id = measure_index * FOLDS + fold
            padded_ids = np.insert(
                token_ids,
                np.repeat(offsets, 2)[1:-1],
                np.tile([BEGIN, END], len(texts)),
            )
            yield Ngrams(
                model_id,
                build_lags(padded_ids),
                ngram_codes(build_lags(token_codes(model_id, padded_ids))),
                rows,
            )


class NgramLevel(NamedTuple):
    """The n-grams of a single order. ``suffixes`` holds the index of each n-gram's suffix in the next lower order."""

    codes: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray | None = None
    suffixes: np.ndarray | None = None


class GramCounts(NamedTuple):
    """Counts of distinct n-grams in suffix order (last token first). ``columns`` holds indices into ``tokens``."""

    tokens: np.ndarray
    columns: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, columns: np.ndarray, counts: np.ndarray
    ) -> "GramCounts":
        """Aggregate ``counts`` by n-gram. The input ``tokens`` may be unsorted and contain duplicates."""
        tokens, inverse = np.unique(tokens, return_inverse=True)
        columns = inverse.astype(np.int32)[columns]
        ranks = columns[0].astype(np.int64)
        for column in columns[1:]:
            ranks = np.unique(ranks * len(tokens) + column, return_inverse=True)[1]
        unique_indices = np.empty(ranks.max() + 1, np.int64)
        unique_indices[ranks] = np.arange(len(ranks))
        return cls(
            tokens,
            columns[:, unique_indices],
            np.bincount(ranks, counts).astype(np.int64),
        )

    @classmethod
    def merged(cls, parts: Sequence["GramCounts"]) -> "GramCounts":
        """Merge partial counts by summing them per n-gram."""
        offsets = accumulate((len(part.tokens) for part in parts), initial=0)
        columns = np.hstack(
            [part.columns + offset for part, offset in zip(parts, offsets)]
        )
        return cls.of(
            np.hstack([part.tokens for part in parts]),
            columns,
            np.hstack([part.counts for part in parts]),
        )

    @classmethod
    def unpacked(cls, packed: pa.BinaryScalar) -> "GramCounts":
        """Deserialise the output of ``packed()``."""
        token_deltas, counts, last_token_deltas, *context_columns = unpack(packed)
        return cls(
            token_deltas.cumsum(),
            np.array([last_token_deltas.cumsum(), *context_columns], np.int32),
            counts,
        )

    def packed(self) -> bytes:
        """Serialise the counts. Each token hash is stored only once, so an n-gram takes just a few bytes."""
        return pack(
            delta_encode(self.tokens),
            self.counts,
            delta_encode(self.columns[0]),
            *self.columns[1:]
        )

    def levels(self, model_id: int) -> list[NgramLevel]:
        """Return the n-grams of each order, from unigrams up.

        All but the highest order use continuation counts (the number of distinct preceding tokens). No token can
        precede ``BEGIN``, so n-grams that start with it keep their raw counts.
        """
        columns, counts = (
            list(token_codes(model_id, self.tokens)[self.columns]),
            self.counts,
        )
        begin_code = token_codes(model_id, np.array([BEGIN], np.int64))
        levels = []
        while len(columns) > 1:
            is_first = np.append(
                True, np.any([col[1:] != col[:-1] for col in columns[:-1]], axis=0)
            )
            codes = ngram_codes(columns)[-1]
            contexts = ngram_codes(columns[1:])[-1]
            levels.append(NgramLevel(codes, counts, contexts, is_first.cumsum() - 1))
            starts = np.flatnonzero(is_first)
            columns = [col[starts] for col in columns[:-1]]
            counts = np.where(
                columns[-1] == begin_code,
                np.add.reduceat(counts, starts),
                np.diff(starts, append=len(codes)),
            )
        return [NgramLevel(columns[0], counts), *reversed(levels)]
