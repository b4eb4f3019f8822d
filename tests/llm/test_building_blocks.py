"""Tests for word tokenization, batching and Bloom filters."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from pricebook.llm.batches import (
    BUFFER_SETTINGS,
    limit_buffer_sizes,
    split_batches,
    rebatch_by_key,
)
from pricebook.llm.bloom import build_filter
from pricebook.llm.chunks import ChunkEncoder
from pricebook.llm.documents import might_contain_doc_id
from pricebook.llm.packing import delta_encode, pack, sorted_hashes, unpack
from pricebook.llm.words import build_normalisation_table, split_bytes

WORDS = strategies.lists(
    strategies.sampled_from([b"a", b"A", b"\0", b" ", b"\n", b"b" * 7, b"c" * 60])
).map(b"".join)
LONGS = strategies.lists(
    strategies.integers(-3, 3) | strategies.integers(-(2**63), 2**63 - 1)
)


@settings(database=None, derandomize=True, deadline=None)
@given(strategies.lists(WORDS))
def test_hashes_and_ids_match_iff_words_are_equal(texts):
    actual = split_bytes(texts, build_normalisation_table(b" \n"))
    expected = [text.lower().split() for text in texts]
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    all_words = [word for doc_words in expected for word in doc_words]
    for codes in (actual.hashes().tolist(), actual.numbers().tolist()):
        assert (
            len(set(zip(all_words, codes, strict=True)))
            == len(set(codes))
            == len(set(all_words))
        )


def test_split_batches_limits_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": [b"x" * size for size in (10, 5000, 300, 300, 300, 300, 0)]}
    )
    batches = list(split_batches([batch, batch[:0]], limit=1000))
    assert pa.concat_batches(batches) == batch and len(batches) > 2


def test_limit_buffer_sizes_preserves_explicit_settings(spark, settings):
    batch_size_key, vectored_reads_key = BUFFER_SETTINGS
    settings({batch_size_key: "1000000"})
    spark.conf.unset(vectored_reads_key)
    limit_buffer_sizes(spark)
    assert (spark.conf.get(batch_size_key), spark.conf.get(vectored_reads_key)) == (
        "1000000",
        "false",
    )


def test_chunks_are_encoded_once_and_cached_with_low_memory_overhead():
    batch_sizes = []

    def encode_chunks(chunks):
        batch_sizes.append(len(chunks))
        return [int(chunk).to_bytes(4, "little") for chunk in chunks]

    encoder = ChunkEncoder(encode_chunks)
    encoder.encode([b" 0"])
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        for numbers in (range(60_000), range(99_999, 30_000, -1), range(0, 100_000, 7)):
            assert encoder.encode([b"".join(b" %d" % n for n in numbers)])[
                0
            ].tolist() == list(numbers)
        retained_bytes = (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - baseline_bytes
        )
    finally:
        tracemalloc.stop()
    assert sum(batch_sizes) == 100_000 and retained_bytes < 50 * sum(batch_sizes)


@pytest.mark.parametrize("size", [1, 2, 3, 10])
def test_rebatch_by_key_never_splits_groups(size):
    batch = pa.record_batch({"key": [1, 1, 2, 3, 3, 3, 3, 4]})
    batches = list(
        rebatch_by_key(
            (batch.slice(start, size) for start in range(0, len(batch), size)), "key"
        )
    )
    assert (
        pa.concat_batches(batches) == batch
        and sum(len(part["key"].unique()) for part in batches) == 4
    )


@pytest.mark.parametrize("expected", [20_000, 2_000_000])
def test_bloom_filter_detects_duplicates_within_and_across_partitions(spark, expected):
    hashes = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "xxhash64(if(id < 100, id % 50, id % 19000))"
    )
    distinct, counts = np.unique(hashes.toArrow()[0], return_counts=True)
    duplicate_filter = build_filter(
        hashes,
        lambda batches: (batch[0].to_numpy() for batch in batches),
        expected,
        "twice",
    )
    is_candidate = duplicate_filter.value.may_hold(distinct)
    assert is_candidate[counts > 1].all() and is_candidate[counts == 1].mean() < 0.01


def test_doc_id_prefilter_has_few_false_positives(spark):
    docs = spark.range(20_000).toDF("doc_id")
    candidate_ids = {
        row.doc_id
        for row in docs.filter(
            might_contain_doc_id(docs.filter("doc_id < 1000"))
        ).collect()
    }
    assert candidate_ids >= set(range(1000)) and len(candidate_ids) < 1200


@settings(deadline=None)
@given(strategies.lists(LONGS))
def test_pack_unpack_round_trip(columns):
    packed = pa.scalar(
        pack(*(delta_encode(np.array(column, np.int64)) for column in columns))
    )
    assert [deltas.cumsum().tolist() for deltas in unpack(packed)] == columns


@settings(deadline=None)
@given(LONGS)
def test_hash_sort_is_stable_and_uses_all_bits(values):
    hashes, positions = sorted_hashes(np.array(values, np.int64))
    assert list(zip(hashes.tolist(), positions.tolist())) == sorted(
        (value, i) for i, value in enumerate(values)
    )
