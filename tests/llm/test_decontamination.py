"""Tests for detecting and removing benchmark contamination."""

import numpy as np
import pytest

from pricebook.llm import decontamination
from pricebook.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import LONG_TEXT, by_id, documents, remaining
from tests.support.tables import make_dataframe

ITEMS = [
    (10, "One two three four five"),
    (9, "three, four; five six"),
    (9, "three, four; five six"),
    (2, "Café noir"),
    (None, "nameless item here"),
    (3, None),
    (4, "?!"),
]


@pytest.fixture
def benchmark(spark):
    return make_dataframe(spark, ITEMS, "item_id long, text string")


@pytest.mark.parametrize("bytes_per_pass", [1 << 20, 30])
def test_finds_contamination_regardless_of_pass_count(spark, benchmark, bytes_per_pass):
    texts = {
        1: "é ONE-two\nthree four five six. Then café NOIR!",
        2: "CAFÉ noir, one two",
        3: "three nameless item here",
        4: None,
        5: LONG_TEXT + " four five six",
    }
    docs = documents(spark, texts, partitions=1)
    result = find_contamination(
        docs, benchmark, window=3, bytes_per_pass=bytes_per_pass
    )
    assert {
        doc_id: (
            row["n_words"],
            row["item_ids"],
            [(span["first_word"], span["end_word"]) for span in row["spans"]],
        )
        for doc_id, row in by_id(result).items()
    } == {
        1: (10, ["10", "2", "9"], [(1, 7), (8, 10)]),
        2: (4, [], []),
        3: (4, [], [(1, 4)]),
        4: (0, [], []),
        5: (200_003, ["9"], [(200_000, 200_003)]),
    }


def test_removes_contaminated_spans_or_documents(spark, benchmark):
    contaminated_text = "é one two three four. Kept, café noir"
    docs = documents(
        spark,
        [(1, contaminated_text), (1, "clean"), (2, None), (None, contaminated_text)],
    )
    cleaned_rows = remaining(remove_contaminated_spans(docs, benchmark, window=3), docs)
    assert cleaned_rows == [
        (1, "clean"),
        (1, "é . Kept, "),
        (2, None),
        (None, "é . Kept, "),
    ]
    assert remaining(drop_contaminated(docs, benchmark, window=3), docs) == [
        (1, "clean"),
        (2, None),
    ]


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination.Words,
        "hashes",
        lambda words: np.zeros(len(words.starts), np.uint64),
    )
    index = decontamination._WindowIndex([("a", b"one two"), ("b", b"three four")], 2)
    assert [
        items for _, items, _ in index.scan([b"two one", b"three four"], [None, None])
    ] == [[], ["b"]]


def test_empty_benchmark_returns_no_spans(spark, benchmark):
    assert by_id(
        find_contamination(documents(spark, {1: "a b"}), benchmark.limit(0)), "spans"
    ) == {1: []}
