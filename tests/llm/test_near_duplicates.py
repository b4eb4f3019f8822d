"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricebook.llm import linking, near_duplicates
from pricebook.llm.minhash import SignatureTest, SimilarityConfig, compute_sketches
from pricebook.llm.near_duplicates import (
    TILE_SIZE,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    make_prose,
    remaining,
    words,
)
from tests.support.tables import collect_row_counts


def apply_random_edits(tokens, num_edits, rng):
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


def make_edge_case_texts():
    """Build a large near-threshold cluster, a chain, texts sharing a passage, and pairs at and just off the threshold."""
    rng = random.Random(1)
    base = words(1, 120)
    chain = words(2, 400)
    pair = words(3, 103)
    cluster = [apply_random_edits(base, rng.randint(1, 5), rng) for _ in range(120)]
    windows = [chain[start : start + 100] for start in range(0, 300, 8)]
    shared_prefix = [words(4, 60) + words(seed, 25) for seed in range(100, 160)]
    shared_prefix += [text[:-trim] for trim, text in enumerate(shared_prefix[:24], 1)]
    boundary_cases = [
        pair,
        pair[:83],
        words(5, 103),
        words(5, 82),
        ["Few", "words"],
        ["few", "WORDS"],
        ["few"],
        ["a"] * 9,
    ]
    texts = [
        *map(" ".join, cluster + windows + shared_prefix + boundary_cases),
        "a a a a",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts, -10))


@pytest.mark.parametrize("tile_size", [TILE_SIZE, 12])
def test_groups_match_brute_force_regardless_of_tile_size(spark, tile_size):
    texts = make_edge_case_texts()
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=4), tile_size=tile_size
    )
    assert collect_row_counts(result_df) == Counter(
        brute_force.near_duplicates(texts, 4)
    )


def test_keeps_one_document_per_group(spark):
    text = make_prose(1, 200)
    expected = [
        (1, text),
        (1, text),
        (3, LONG_TEXT),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (2, text + " more"),
            (2, text + " more"),
            (4, "new start " + LONG_TEXT),
        ],
    )
    assert remaining(drop_near_duplicates(docs), docs) == expected


def test_shared_passage_does_not_skew_candidate_groups(spark, monkeypatch):
    max_group_sizes = []

    def link_spy(members, *args):
        max_group_sizes.append(
            members.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return linking.link_within_groups(members, *args)

    monkeypatch.setattr(near_duplicates, "link_within_groups", link_spy)
    texts = {
        doc_id: f"{make_prose('passage', 140)} {make_prose(doc_id % 3900, 60 - doc_id // 3900)}"
        for doc_id in range(4000)
    }
    component_ids = by_id(
        find_near_duplicates(documents(spark, texts), tile_size=400), "component_id"
    )
    assert (
        component_ids == {doc_id: doc_id % 3900 for doc_id in texts}
        and max(max_group_sizes) < 400
    )


def test_false_negative_rate_at_threshold_is_within_miss_probability():
    config = SimilarityConfig(miss_probability=1e-4)
    prune_probability = sum(
        math.comb(num_hashes, matches) * 0.8**matches * 0.2 ** (num_hashes - matches)
        for num_hashes, min_matches in zip(
            range(32, 161, 32), config.least_matches(), strict=True
        )
        for matches in range(min_matches)
    )
    assert 0 < prune_probability + (1 - 0.8**config.band_rows) ** config.bands <= 1e-4


@pytest.mark.parametrize(("shared", "survivors"), [(80, 300), (30, 0)])
def test_signatures_estimate_similarity_and_prune_only_dissimilar_pairs(
    shared, survivors
):
    config = SimilarityConfig()
    texts = [
        make_prose(seed, size + 4).encode()
        for seed in range(300)
        for size in (100, shared)
    ]
    sketches = pa.record_batch(compute_sketches(texts, config))
    signatures = np.array(
        [list(signature) for signature in sketches["signature"].to_pylist()]
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 100, abs=0.015
    )
    assert (
        len(
            SignatureTest(sketches, config.least_matches())(
                np.arange(0, 600, 2), np.arange(1, 600, 2)
            )
        )
        == survivors
    )


def test_tile_of_near_duplicates_needs_one_comparison_per_member():
    compared = []

    def match_all(left, right):
        compared.extend(right)
        return np.arange(len(left))

    links = linking._link_tiles(
        pa.record_batch({"tile": [7] * 1000, "label": range(1000)}), match_all
    )
    assert len(compared) == len(links) == 999 and set(links["root"].to_pylist()) == {0}
