"""End-to-end tests for the corpus pipeline."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from pricebook.workspace import materialize
from tests.llm.corpus import by_id, documents, remaining, make_sentences, words
from tests.support.crashes import crash_on_writing
from tests.support.scratch import track_scratch_sizes
from tests.support.tables import make_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture
def corpus_dir(spark, tmp_path):
    spark.range(40).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = make_dataframe(
        spark,
        [(1, make_sentences("aa", "question", 3)), (2, None)],
        "item_id long, text string",
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_only_its_target_documents(spark, corpus_dir):
    clean = {doc_id: make_sentences("aa", doc_id, 40) for doc_id in range(60)} | {
        None: make_sentences("aa", "no id", 40)
    }
    rejects_by_stage = [
        {100: clean[0].replace(" ", "### "), 101: None, 102: ""},
        {110: clean[1], 111: clean[1].replace(" ", "\t ")},
        {120: clean[2] + " " + make_sentences("aa", "more", 1)},
        {
            130: make_sentences("aa", "before", 40)
            + " "
            + make_sentences("aa", "question", 2)
        },
    ]
    rows = [
        (doc_id, text, "aa")
        for texts in (clean, *rejects_by_stage)
        for doc_id, text in texts.items()
    ]
    docs = input_df = documents(spark, [*rows, rows[5]], DOCUMENT_SCHEMA)
    expected_ids = {doc_id for doc_id, _, _ in rows}
    for (name, stage), rejects in zip(corpus_pipeline.STAGES, rejects_by_stage):
        docs = materialize(stage(spark, docs, corpus_dir), name)
        expected_ids -= rejects.keys()
        assert by_id(docs).keys() == expected_ids, name
    assert remaining(docs, input_df) == list(clean.items())
    assert (
        by_id(
            corpus_pipeline.tokenize(spark, docs, corpus_dir).filter("n_tokens > 0")
        ).keys()
        == clean.keys()
    )


def test_crashed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    calls, output_dir = [], tmp_path / "stages [1]"

    def deduplicate_spy(*args):
        calls.append(True)
        return corpus_pipeline.keep_first_copy(*args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("unique", deduplicate_spy), ("ids", corpus_pipeline.tokenize)],
    )
    documents(spark, {1: "one", 2: "one", 3: "two"}).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    (output_dir / "ids/attempt-0").mkdir(parents=True)
    (output_dir / "ids/attempt-0/part-0.parquet").write_text(
        "made up for the test: half a file"
    )
    with crash_on_writing("/ids/"):
        corpus_pipeline.run(spark, corpus_dir, str(output_dir))

    assert by_id(corpus_pipeline.run(spark, corpus_dir, str(output_dir))).keys() == {
        1,
        3,
    }
    assert len(calls) == 1


def test_empty_corpus_passes_through_all_stages(spark, corpus_dir):
    documents(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, corpus_dir).isEmpty()


def test_large_partition_is_split_into_bounded_arrow_batches(spark, corpus_dir):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 2000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(concat(id, ' '), 2000) AS text"
    )
    uncontaminated_df = corpus_pipeline.keep_uncontaminated(spark, docs, corpus_dir)
    batch_sizes = uncontaminated_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        ),
        "rows long, bytes long",
    ).collect()
    assert (
        sum(size.rows for size in batch_sizes) == 2000
        and max(size.bytes for size in batch_sizes) < 5 << 20
    )


def test_quality_stage_scratch_tables_are_smaller_than_input_text(
    spark, corpus_dir, monkeypatch
):
    nouns = words("nouns", 3000)
    rows = [
        (doc_id, " ".join(random.Random(doc_id).choices(nouns, k=3000)), "aa")
        for doc_id in range(120)
    ]
    sizes = track_scratch_sizes(spark, monkeypatch)
    assert corpus_pipeline.keep_fluent(
        spark, documents(spark, rows, DOCUMENT_SCHEMA), corpus_dir
    ).count() == len(rows)
    assert 0 < max(sizes) < sum(len(text) for _, text, _ in rows)
