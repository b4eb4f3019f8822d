"""Tests for exact deduplication."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricebook.llm import exact_duplicates
from pricebook.llm.exact_duplicates import (
    DigestCollision,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, remaining
from tests.support.tables import collect_row_counts


@pytest.mark.parametrize("fan_in", [2, 8])
def test_duplicate_groups_are_independent_of_fan_in(spark, fan_in):
    skewed_texts = ["hot" if i % 3 == 0 else f"text {i % 700}" for i in range(1500)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                LONG_TEXT,
                LONG_TEXT + ".",
                LONG_TEXT.replace(" ", "\n "),
                *skewed_texts,
            ],
            -5,
        )
    )
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for doc_id, text in texts.items()
    }
    first_ids = {text: doc_id for doc_id, text in reversed(normalized.items())}
    group_sizes = Counter(normalized.values())
    assert collect_row_counts(
        find_exact_duplicates(documents(spark, texts, partitions=7), fan_in=fan_in)
    ) == Counter(
        (
            doc_id,
            first_ids[text],
            group_sizes[text],
            doc_id == first_ids[text],
            hashlib.sha256(text.encode()).digest(),
        )
        for doc_id, text in normalized.items()
    )


def test_deduplicates_with_repeated_rows_and_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a\t b"),
        (2, "A b"),
        (3, " a b"),
        (4, None),
        (5, ""),
        (None, "a b"),
    ]
    docs = documents(spark, rows)
    deduplicated = remaining(drop_exact_duplicates(docs), docs)
    assert deduplicated == [
        (1, "a b"),
        (2, "A b"),
        (3, " a b"),
        (4, None),
        (None, "a b"),
    ]


def test_raises_on_fingerprint_collision(spark, monkeypatch):
    monkeypatch.setattr(
        exact_duplicates,
        "_fingerprint",
        lambda _: F.lit(bytes(44)).alias("fingerprint"),
    )
    with pytest.raises(DigestCollision):
        find_exact_duplicates(documents(spark, {1: "one", 2: "two"}))
