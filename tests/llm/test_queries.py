"""Tests for the jobs on the sample corpus against SQL, reference implementations and held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate
from statistics import mean

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from pricebook.llm import queries
from tests.llm import brute_force
from tests.llm.corpus import by_id
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    sql_file,
    collect_row_counts,
)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"] or "")
            for row in read_rows(sample_dir, "documents")
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_overlap,
        queries.exact_duplicate_groups,
        queries.repeated_line_counts,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create(name)
        expected = connection.sql(
            sql_file(job).read_text(encoding="utf-8")
        ).to_arrow_table()
    actual = job(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_near_duplicate_groups(spark, sample_dir, texts):
    assert collect_row_counts(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == Counter(brute_force.near_duplicates(texts, 4))


def test_token_offsets(spark, sample_dir, texts):
    reference = Tokenizer.from_file(queries.vocabulary_path(queries.TOKENIZER_FILE))
    ids = [
        np.array([*reference.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for text in texts.values()
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert collect_row_counts(queries.token_offsets(spark, sample_dir)) == Counter(
        expected
    )


def test_token_round_trip(spark, sample_dir, texts):
    reference = brute_force.rank_encoding(queries.vocabulary_path(queries.RANKS_FILE))
    assert collect_row_counts(queries.token_round_trip(spark, sample_dir)) == Counter(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in zip(
            texts.items(), map(reference.encode_ordinary, texts.values())
        )
    )


def test_page_texts(spark, sample_dir):
    expected = Counter()
    for page in read_rows(sample_dir, "pages"):
        markup = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        article = " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())
        expected[page["page_id"], page["url"], article, len(article)] += 1
    assert collect_row_counts(queries.page_texts(spark, sample_dir)) == expected


def test_predicted_languages(spark, sample_dir):
    predicted = by_id(queries.predicted_languages(spark, sample_dir))
    docs = read_rows(sample_dir, "documents")
    held_out = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
    }
    assert {
        doc_id for doc_id, row in predicted.items() if row["held_out"]
    } == held_out.keys()
    assert (
        mean(
            predicted[doc_id]["lang_pred"] == lang for doc_id, lang in held_out.items()
        )
        > 0.98
    )


def test_quality_scores(spark, sample_dir):
    kept_by_id = by_id(queries.quality_scores(spark, sample_dir), "kept")
    labels = read_rows(sample_dir, "labels")
    assert (
        mean(kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 1) > 0.97
    )
    assert (
        mean(kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 0) < 0.1
    )


def test_document_licenses(spark, sample_dir, texts):
    notice_pattern = re.compile(
        r"(licensed|released) under|all rights reserved", re.IGNORECASE
    )
    licenses = by_id(queries.document_licenses(spark, sample_dir), "license")
    expected = {doc_id for doc_id, text in texts.items() if notice_pattern.search(text)}
    assert {doc_id for doc_id, name in licenses.items() if name} == expected != set()
