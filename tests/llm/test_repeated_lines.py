"""Tests for line deduplication."""

import pytest

from pricebook.llm.repeated_lines import (
    LineRule,
    find_repeated_lines,
    remove_repeated_lines,
    suspected_lines,
)
from tests.llm.corpus import LONG_TEXT, documents, make_prose, remaining
from tests.support.tables import assert_same_rows

FORTY_CHAR_LINE = "é" * 20 + "x" * 20


@pytest.mark.parametrize("filter_bytes", [1 << 20, 16, 1])
def test_filter_size_does_not_affect_results(spark, filter_bytes):
    texts = {
        1: f" {FORTY_CHAR_LINE}\r\nown\n{FORTY_CHAR_LINE[1:]}\n{FORTY_CHAR_LINE.replace('x', 'X')}",
        2: f"{FORTY_CHAR_LINE}\n{FORTY_CHAR_LINE[1:]}\n{LONG_TEXT}\n{LONG_TEXT}\n",
        3: f"{FORTY_CHAR_LINE[1:]}\n{FORTY_CHAR_LINE}\n{FORTY_CHAR_LINE}\n{LONG_TEXT}",
        4: FORTY_CHAR_LINE.upper(),
        5: None,
    }
    rule = LineRule(min_documents=3, keep="last", filter_bytes=filter_bytes)
    expected = [
        (1, 4, [0, 3], f"own\n{FORTY_CHAR_LINE[1:]}"),
        (2, 5, [0], texts[2][41:]),
        (3, 4, [], texts[3]),
        (4, 1, [], texts[4]),
        (5, 1, [], ""),
    ]
    result_df = find_repeated_lines(documents(spark, texts), rule)
    assert_same_rows(result_df, [dict(zip(result_df.columns, row)) for row in expected])


def test_document_frequency_ignores_duplicate_rows_and_null_ids(spark):
    other_line = FORTY_CHAR_LINE[::-1]
    both_lines = f"{FORTY_CHAR_LINE}\n{other_line}"
    docs = documents(
        spark,
        [
            (1, FORTY_CHAR_LINE),
            (2, both_lines),
            (2, both_lines),
            (3, None),
            (None, both_lines),
        ],
    )
    actual = remaining(remove_repeated_lines(docs, LineRule(min_documents=2)), docs)
    assert actual == [
        (1, FORTY_CHAR_LINE),
        (2, other_line),
        (2, other_line),
        (3, None),
        (None, other_line),
    ]


@pytest.mark.parametrize(
    "rule",
    [LineRule(), LineRule(filter_bytes=64)],
    ids=["filters fit", "too many lines"],
)
def test_only_candidate_lines_are_shuffled(spark, rule):
    texts = {
        doc_id: "\n".join(
            [
                FORTY_CHAR_LINE,
                *(make_prose(f"{doc_id} {line_no}", 20) for line_no in range(40)),
            ]
        )
        for doc_id in range(100)
    }
    assert 100 <= suspected_lines(documents(spark, texts), rule).count() < 140


@pytest.mark.parametrize("expected_lines", [None, 10**12])
def test_empty_input_returns_no_rows(spark, expected_lines):
    assert find_repeated_lines(
        documents(spark, {}), LineRule(expected_lines=expected_lines)
    ).isEmpty()
