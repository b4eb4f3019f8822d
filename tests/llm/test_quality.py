"""Tests for the Kneser-Ney model, sharded scoring and quality thresholds."""

import random

import pytest

from pricebook.llm.kneser_ney import train_kneser_ney
from pricebook.llm.perplexity import perplexities
from pricebook.llm.quality import QualityRule, classify_quality
from pricebook.llm.vocabulary import BEGIN, END, UNKNOWN
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents, make_sentences, words
from tests.support.scratch import track_scratch_sizes
from tests.support.tables import collect_rows, collect_row_counts


@pytest.mark.parametrize("order", [3, 4])
def test_sharded_scores_match_recursive_definition(spark, order):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a a a a a a # b",
                *(make_sentences("aa", seed, seed % 9) for seed in range(150)),
            ]
        )
    )
    docs = documents(spark, texts)
    model = train_kneser_ney(docs.filter("doc_id % 3 > 0"), order=order)
    scores = by_id(perplexities(docs, model, grams_per_shard=500))

    vocabulary = model.code.vocabulary
    tokens = {
        doc_id: vocabulary.encode([(text or "").encode()])
        for doc_id, text in texts.items()
    }
    for metric, token_field in {
        "perplexity": "words",
        "class_perplexity": "classes",
    }.items():
        ids = {
            doc_id: getattr(doc_tokens, token_field).tolist()
            for doc_id, doc_tokens in tokens.items()
        }
        vocab_ids = {END, UNKNOWN}.union(
            *(ids[doc_id] for doc_id in texts if doc_id % 3)
        )
        for fold in (0, 1):
            held_out_ids = {
                doc_id for doc_id in texts if scores[doc_id]["text_hash"] % 2 == fold
            }
            training_ids = [
                doc_id for doc_id in texts.keys() - held_out_ids if doc_id % 3
            ]
            reference = brute_force.KneserNey(
                map(ids.get, training_ids), order, len(vocab_ids)
            )
            for context in [(BEGIN,) * (order - 1), tuple(ids[19][: order - 1])]:
                assert sum(
                    reference.probability((*context, token)) for token in vocab_ids
                ) == pytest.approx(1)
            for doc_id in held_out_ids:
                assert scores[doc_id][metric] == pytest.approx(
                    reference.perplexity(ids[doc_id]), rel=1e-5
                )


def test_splitting_into_parts_folds_and_passes_preserves_scores(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_sentences("aa", seed, seed % 9) for seed in range(150)),
    ]
    docs = documents(
        spark,
        [*enumerate(texts), (20, texts[20]), (None, texts[21])],
        "doc_id long, text string",
    )
    trusted_df = docs.filter("doc_id % 3 > 0")
    fold_models = [
        train_kneser_ney(trusted_df, folds=[fold], grams_per_part=300)
        for fold in (0, 1)
    ]
    fold0_df, fold1_df = (perplexities(docs, model, passes=3) for model in fold_models)
    assert collect_row_counts(fold0_df.union(fold1_df)) == collect_row_counts(
        perplexities(docs, train_kneser_ney(trusted_df), passes=1)
    )


def test_training_writes_under_sixteen_bytes_per_word(spark, monkeypatch):
    nouns = words("nouns", 3000)
    docs = documents(
        spark,
        {
            doc_id: " ".join(random.Random(doc_id).choices(nouns, k=1000))
            for doc_id in range(100)
        },
    )
    sizes = track_scratch_sizes(spark, monkeypatch)
    model = train_kneser_ney(docs)
    assert model.weights.count() > 200_000
    assert 0 < max(sizes) < 100_000 * 16


def test_model_does_not_prune_rare_words(spark):
    docs = documents(
        spark,
        {
            doc_id: " ".join(f"w{doc_id}x{position}" for position in range(100))
            for doc_id in range(50)
        },
    )
    model = train_kneser_ney(docs)
    tokens = model.code.vocabulary.encode(
        [row["text"].encode() for row in collect_rows(docs)]
    ).words.tolist()
    pairs_df = spark.createDataFrame(
        [(fold, token) for fold in (0, 1) for token in tokens], "model long, token long"
    )
    assert (
        pairs_df.selectExpr("xxhash64(model, token) AS gram")
        .join(model.weights, "gram", "left_semi")
        .count()
        == 5000
    )


def test_word_order_affects_quality_with_large_vocabulary(spark):
    phrases = [
        [f"w{phrase}x{position}" for position in range(6)] for phrase in range(600)
    ]
    common, rare = phrases[:300], phrases[300:]

    def join_phrases(selected):
        return " ".join(word for phrase in selected for word in phrase)

    rng = random.Random(1)
    texts = [
        join_phrases(rng.sample(common, 200) + rng.sample(rare, 60)) for _ in range(60)
    ]
    texts += [join_phrases(rare), join_phrases(map(reversed, rare))]
    docs = documents(
        spark,
        [(doc_id, text, "aa") for doc_id, text in enumerate(texts)],
        "doc_id long, text string, lang string",
    )
    kept_by_id = by_id(classify_quality(docs, spark.range(60).toDF("doc_id")), "kept")
    assert {doc_id for doc_id in kept_by_id if not kept_by_id[doc_id]} == {61}


def test_rejects_out_of_vocabulary_words_in_fluent_template(spark):
    def fill_template(seed, nouns):
        return " ".join(
            f"the {noun}." for noun in random.Random(seed).choices(nouns, k=200)
        )

    rows = [
        (doc_id, fill_template(doc_id, words("nouns", 300)), "aa")
        for doc_id in range(60)
    ]
    rows.append((60, fill_template(60, words("noise", 300)), "aa"))
    docs = documents(spark, rows, "doc_id long, text string, lang string")
    results = by_id(classify_quality(docs, spark.range(40).toDF("doc_id")))

    assert {doc_id for doc_id, row in results.items() if not row["kept"]} == {60}
    assert results[60]["class_perplexity"] < results[60]["max_class_perplexity"]


def test_shuffling_and_broadcasting_trusted_ids_give_same_results(spark):
    rows = [
        (doc_id, make_sentences("aa", doc_id, 9), "aa")
        for doc_id in [*range(40), 3, None]
    ]
    docs = documents(spark, rows, "doc_id long, text string, lang string")
    trusted_df = spark.range(-4, 30, 2).toDF("doc_id")
    shuffled_df = classify_quality(docs, trusted_df, QualityRule(broadcast_ids=0))
    assert collect_row_counts(shuffled_df) == collect_row_counts(
        classify_quality(docs, trusted_df)
    )


def test_rejects_junk_and_keeps_prose_in_every_language(spark):
    clean = [
        (make_sentences(lang or "cc", seed, 30), lang)
        for lang in ("aa", "aa", "bb", None)
        for seed in range(30)
    ]
    tokens = make_sentences("aa", "junk", 30).split()
    junk = [
        " | ".join(tokens),
        " ".join(reversed(tokens)),
        " ".join(tokens).upper(),
        f"{tokens[0]} " * 99,
        " ",
        None,
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*clean, *((text, "aa") for text in junk)])
    ]
    rows += [
        rows[0],
        (None, make_sentences("aa", "long", 40_000), "aa"),
        (200, junk[0], "untrusted"),
    ]
    trusted_df = spark.range(0, len(clean), 2).toDF("doc_id")
    results = collect_rows(
        classify_quality(
            documents(spark, rows, "doc_id long, text string, lang string"), trusted_df
        )
    )

    assert len(results) == len(rows)
    assert {row["doc_id"] for row in results if not row["kept"]} == set(
        range(len(clean), len(clean) + len(junk))
    )
    assert (
        sum(row["perplexity"] is None and row["tier"] is None for row in results) == 2
    )
    ranked = sorted(
        (row for row in results if row["lang"] == "bb"),
        key=lambda row: row["perplexity"],
    )
    tiers = [row["tier"] for row in ranked]
    assert tiers == sorted(tiers) and all(
        8 <= tiers.count(tier) <= 12 for tier in ("head", "middle", "tail")
    )


def test_junk_does_not_set_threshold_for_language_without_trusted_documents(spark):
    clean = [
        (make_sentences("aa", f"{lang}{seed}", 30), lang)
        for lang in ("aa", "untrusted", None)
        for seed in range(30)
    ]
    # Synthetic test data: deliberately corrupted prose.
    junk = [(text.replace(" ", " | "), lang) for text, lang in clean[30::3]]
    rows = [(doc_id, *row) for doc_id, row in enumerate(clean + junk)]
    docs = documents(spark, rows, "doc_id long, text string, lang string")
    kept_by_id = by_id(classify_quality(docs, spark.range(30).toDF("doc_id")), "kept")
    assert {doc_id for doc_id in kept_by_id if kept_by_id[doc_id]} == set(
        range(len(clean))
    )
