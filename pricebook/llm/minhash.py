"""MinHash sketches of word shingles, with signature-based pruning and exact verification of candidate pairs.

The sequential test follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012), using the variant that verifies the remaining candidates exactly.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from pricebook.llm.batches import (
    list_array,
    sizes_to_offsets,
    expand_ranges,
    run_starts,
)
from pricebook.llm.words import (
    GOLDEN,
    build_normalisation_table,
    mix64,
    to_arrow_segments,
    distinct_per_text,
    split_bytes,
)

_NORMALISATION_TABLE = build_normalisation_table(b" \t\n\v\f\r")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. ``miss_probability`` bounds the false negative probability per pair. It is split evenly
    between LSH banding (``band_rows`` hashes per band) and signature comparison (up to ``batches`` steps of
    ``batch_size`` hashes).
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    band_rows: int = 6
    batch_size: int = 32
    batches: int = 5

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability lie strictly between 0 and 1."
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that rounding cannot reject a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator()

    @property
    def bands(self) -> int:
        """The number of LSH bands needed for a pair at the threshold to collide with the required probability."""
        return math.ceil(
            math.log(self.miss_probability / 2)
            / math.log1p(-self.threshold**self.band_rows)
        )

    def posteriors(self, num_hashes: int) -> list[float]:
        """Return P(similarity >= threshold), indexed by the number of matches among ``num_hashes`` hashes.

        With a uniform prior, the posterior is a beta distribution whose tail is a binomial sum.
        """
        trials = num_hashes + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        log_terms = (
            math.log(math.comb(trials, n)) + n * log_p + (trials - n) * log_q
            for n in range(trials)
        )
        return list(accumulate(map(math.exp, log_terms)))

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a pair needs after each batch to avoid being pruned.

        A pair at the threshold is pruned with probability at most ``1 / (1 - threshold)`` times the posterior.
        """
        min_posterior = self.miss_probability / 2 / self.batches * (1 - self.threshold)
        hash_counts = range(
            self.batch_size, self.batch_size * self.batches + 1, self.batch_size
        )
        return [
            sum(posterior < min_posterior for posterior in self.posteriors(n))
            for n in hash_counts
        ]


SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"


def compute_sketches(
    texts: list[bytes], similarity: SimilarityConfig
) -> dict[str, pa.Array]:
    """Compute the ``SKETCH_SCHEMA`` columns for each text.

    Texts with identical word sequences have the same ``digest``. Texts without words have no buckets.
    The signature stores one byte per hash; byte collisions can only delay pruning.
    """
    shingle_sets = hashed_shingles(texts, similarity)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    hashes = np.concatenate(shingle_sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]

    num_band_hashes = similarity.bands * similarity.band_rows
    signature_len = similarity.batches * similarity.batch_size
    multipliers = (
        mix64(
            np.arange(1, max(num_band_hashes, signature_len) + 1, dtype=np.uint64)
            * GOLDEN
        ).astype(np.uint32)
        | 1
    )
    minhashes = np.array(
        [np.minimum.reduceat(hashes * multiplier, starts) for multiplier in multipliers]
    )
    rows = minhashes[:num_band_hashes].reshape(
        similarity.band_rows, similarity.bands, len(starts)
    )
    buckets = _combine_hashes(
        [np.arange(similarity.bands, dtype=np.uint64)[:, None], *rows]
    )
    offsets = sizes_to_offsets(sizes > 0)
    return {
        "n_shingles": pa.array(sizes),
        "digest": pa.array(
            [hashlib.sha256(b" ".join(text.lower().split())).digest() for text in texts]
        ),
        "signature": to_arrow_segments(
            minhashes[:signature_len].T.astype(np.uint8).ravel(),
            offsets * signature_len,
        ).cast(pa.binary()),
        "buckets": list_array(
            offsets * similarity.bands, buckets.T.ravel().view(np.int64)
        ),
    }


def hashed_shingles(
    texts: list[bytes], similarity: SimilarityConfig
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles."""
    words = split_bytes(texts, _NORMALISATION_TABLE)
    columns, offsets = _shingles(
        words.hashes(), words.offsets, similarity.shingle_words
    )
    return distinct_per_text(_combine_hashes(columns).view(np.int64), offsets)


def rare_prefix(
    shingles: np.ndarray, common_shingles: pd.Index, similarity: SimilarityConfig
) -> tuple[np.ndarray, bool]:
    """Return the rare shingles in a set's prefix, and whether the entire prefix is rare.

    For prefix filtering, shingles are ordered by hash with ``common_shingles`` last. The prefix length is one more
    than the maximum number of shingles a similar set can be missing, so the first shingle shared by two similar
    sets is always in both prefixes.
    """
    prefix_len = (
        len(shingles) - math.ceil(similarity.exact_threshold * len(shingles)) + 1
    )
    rare_shingles = shingles[common_shingles.get_indexer(shingles) < 0][:prefix_len]
    return rare_shingles, len(rare_shingles) == prefix_len


def _shingles(
    words: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return shingles as one array per word position, plus per-text offsets. Short texts are zero-padded."""
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    shingle_counts = np.maximum(word_counts + padding - shingle_size + 1, 0)
    starts = expand_ranges(sizes_to_offsets(word_counts + padding)[:-1], shingle_counts)
    return [
        words[position:][starts] for position in range(shingle_size)
    ], sizes_to_offsets(shingle_counts)


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    hashes = columns[0]
    for column in columns[1:]:
        hashes = hashes * GOLDEN + column
    return mix64(hashes)


class SignatureTest:
    """Compares signatures batch by batch, pruning candidate pairs that are unlikely to meet the threshold."""

    def __init__(self, rows: pa.RecordBatch, least_matches: list[int]):
        signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint8)
        self.batches = np.ascontiguousarray(
            signatures.reshape(len(rows), len(least_matches), -1).swapaxes(0, 1)
        )
        self.least_matches = least_matches

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(self.batches, self.least_matches):
            matches += (
                batch.take(left[candidates], axis=0)
                == batch.take(right[candidates], axis=0)
            ).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(candidates):
                break
        return candidates


class ExactTest:
    """Verifies the exact Jaccard similarity of candidate pairs that pass the signature test.

    Words and shingles are dictionary-encoded, so hash collisions cannot affect verification.
    """

    def __init__(
        self,
        rows: pa.RecordBatch,
        least_matches: list[int],
        similarity: SimilarityConfig,
    ):
        words = split_bytes(rows["text"].to_pylist(), _NORMALISATION_TABLE)
        columns, offsets = _shingles(
            words.numbers() + 1, words.offsets, similarity.shingle_words
        )
        shingles = np.column_stack(columns)
        byte_offsets = (
            np.arange(len(shingles) + 1) * shingles.itemsize * similarity.shingle_words
        )
        self.sets = distinct_per_text(
            to_arrow_segments(shingles, byte_offsets)
            .dictionary_encode()
            .indices.to_numpy(),
            offsets,
        )
        self.sizes = np.array([len(shingle_set) for shingle_set in self.sets])
        self.holder = np.full(len(shingles), -1, np.int32)
        self.survivors = SignatureTest(rows, least_matches)
        self.threshold = similarity.exact_threshold

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        candidates = self.survivors(left, right)
        left, right, intersection_sizes = (
            left[candidates],
            right[candidates],
            np.zeros(len(candidates), np.int64),
        )
        for start, end in pairwise([*run_starts(left), len(left)]):
            self.holder[self.sets[left[start]]] = left[start]
            in_left = (
                self.holder[
                    np.concatenate([self.sets[row] for row in right[start:end]])
                ]
                == left[start]
            )
            intersection_sizes[start:end] = np.add.reduceat(
                in_left, sizes_to_offsets(self.sizes[right[start:end]])[:-1]
            )
        union_sizes = self.sizes[left] + self.sizes[right] - intersection_sizes
        return candidates[
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        ]
