"""Bloom filters for the hashes that occur in a table at least once and at least twice.

Each task builds both filters from its own partition. The filters are split into shards, which are merged in parallel:
a bit is set in the merged "twice" filter if it is set in either "twice" filter or in both "once" filters.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import Literal

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame

from pricebook.llm.batches import Batches, broadcast_object
from pricebook.llm.words import mix64

# Caps the broadcast size. An undersized filter has more false positives, but never false negatives.
MAX_FILTER_BYTES = 128 << 20
_SHARD_BYTES = 1 << 20
# These give a false positive rate of about 1 in 400.
_BYTES_PER_HASH, _CELLS_PER_HASH = 2, 4
_SHARD_SCHEMA = "shard long, once binary, twice binary"


class BloomFilter:
    """A probabilistic set of 64-bit hashes. Lookups may return false positives."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means the hash is definitely absent."""
        return self.are_set(self.cells_of(hashes)).all(axis=0)

    def cells_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bit indices of the hashes, one column per hash."""
        hashes = hashes.view(np.uint64)
        probes = np.arange(_CELLS_PER_HASH, dtype=np.uint64)[:, None]
        return ((hashes + probes * mix64(hashes)) % np.uint64(8 * len(self.bits))).view(
            np.int64
        )

    def are_set(self, bit_indices: np.ndarray) -> np.ndarray:
        """Return whether each of the given bits is set."""
        return (self.bits[bit_indices >> 3] >> (bit_indices & 7)) & 1 == 1

    def set(self, bit_indices: np.ndarray) -> None:
        """Set the given bits."""
        np.bitwise_or.at(
            self.bits, bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)
        )


def capacity(filter_bytes: int) -> int:
    """Return how many hashes a filter of this size can hold at the target false positive rate."""
    return filter_bytes // _BYTES_PER_HASH


def build_filter_from_table(
    df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Broadcast:
    """Build and broadcast a Bloom filter from a materialized table with a single hash column."""
    return build_filter(
        df,
        lambda batches: (batch[0].to_numpy() for batch in batches),
        df.count(),
        "once",
        max_bytes,
    )


def build_filter(
    df: DataFrame,
    extract_hashes: Callable[[Batches], Iterable[np.ndarray]],
    expected_count: int,
    min_occurrences: Literal["once", "twice"],
    max_bytes: int = MAX_FILTER_BYTES,
) -> Broadcast:
    """Build and broadcast a Bloom filter of hashes seen at least once or twice, sized for ``expected_count`` hashes."""
    if expected_count > 8 * max_bytes:
        # With more hashes than bits the filter would saturate, so skip the scan and match everything.
        return broadcast_object(
            df.sparkSession, BloomFilter(np.full(1, 0xFF, np.uint8))
        )
    filter_bytes = min(max(expected_count * _BYTES_PER_HASH, 1024), max_bytes)
    num_shards = math.ceil(filter_bytes / _SHARD_BYTES)
    shard_bytes = filter_bytes // num_shards

    def build_partial_filters(batches: Batches) -> Batches:
        bits = np.zeros((2, num_shards, shard_bytes), np.uint8)
        once = BloomFilter(bits[0].ravel())
        twice = BloomFilter(bits[1].ravel())
        for hashes in extract_hashes(batches):
            bit_indices, counts = np.unique(once.cells_of(hashes), return_counts=True)
            twice.set(bit_indices[(counts > 1) | once.are_set(bit_indices)])
            once.set(bit_indices)
        return (
            _pack_shard(shard_id, *bits[:, shard_id])
            for shard_id in range(num_shards)
            if bits[0, shard_id].any()
        )

    def merge_shards(batches: Batches) -> Batches:
        merged = defaultdict(lambda: np.zeros((2, shard_bytes), np.uint8))
        for row in (row for batch in batches for row in batch.to_pylist()):
            (once, twice), other_once = merged[row["shard"]], _decompress_bits(
                row["once"]
            )
            twice |= _decompress_bits(row["twice"]) | (once & other_once)
            once |= other_once
        return (_pack_shard(shard_id, *bits) for shard_id, bits in merged.items())

    filter_bits = np.zeros((num_shards, shard_bytes), np.uint8)
    shards_df = (
        df.mapInArrow(build_partial_filters, _SHARD_SCHEMA)
        .repartition(num_shards, "shard")
        .mapInArrow(merge_shards, _SHARD_SCHEMA)
    )
    for shard_id, compressed in shards_df.select("shard", min_occurrences).collect():
        filter_bits[shard_id] = _decompress_bits(compressed)
    return broadcast_object(df.sparkSession, BloomFilter(filter_bits.ravel()))


def _pack_shard(shard_id: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    once, twice = (zstandard.compress(bits.tobytes(), 1) for bits in (once, twice))
    return pa.record_batch({"shard": [shard_id], "once": [once], "twice": [twice]})


def _decompress_bits(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.uint8)
