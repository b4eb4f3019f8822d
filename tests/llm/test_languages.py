"""Tests for language identification, using synthetic sentences."""

from itertools import pairwise, product

import numpy as np
import pytest

from pricebook.llm.languages import identify_languages, train_language_model
from pricebook.llm.viterbi import best_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, by_id, documents
from tests.support.tables import collect_rows

TRAINING = {
    "en": "the weather is fine and the children are playing in the garden with their friends while we watch them",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten während wir ihnen zuschauen",
    "ru": "погода хорошая и дети играют в саду со своими друзьями",
    "hi": "मौसम अच्छा है और बच्चे खेल रहे हैं",
    "no letters": "123",
    None: "unlabelled text",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING, "lang string, text string"))


@pytest.mark.parametrize("penalty", [0, 0.5, 2, 50])
def test_viterbi_matches_brute_force(penalty):
    offsets = np.cumsum([0, 5, 0, 1, 7, 7, 2, 0])
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3))
    for (doc_start, doc_end), spans in zip(
        pairwise(offsets), best_spans(scores, offsets, penalty), strict=True
    ):

        def score_path(labels):
            return scores[range(doc_start, doc_end), labels].sum() - penalty * sum(
                a != b for a, b in pairwise(labels)
            )

        actual = [label for start, stop, label in spans for _ in range(start, stop)]
        assert actual == max(
            map(list, product(range(3), repeat=doc_end - doc_start)), key=score_path
        )


def test_identifies_spans_in_multilingual_text(spark, model):
    segments = {
        "en": "The children watch the weather with their friends",
        "ru": "мир",
        "de": "WÄHREND die Kinder spielen",
    }
    text = "\U0001f377 " + "; ".join(segments.values()) + "!"
    [row] = collect_rows(identify_languages(documents(spark, {1: text}), model))
    assert {
        span["lang"]: text[span["start"] : span["end"]] for span in row["spans"]
    } == segments
    assert (row["lang"], row["score"]) == ("en", pytest.approx(42 / 68))


def test_classifies_out_of_vocabulary_words_by_script(spark, model):
    texts = {1: "щёлк", 2: "किताब", 3: TRAINING["de"] * 2_000}
    assert by_id(identify_languages(documents(spark, texts), model), "lang") == {
        1: "ru",
        2: "hi",
        3: "de",
    }


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "12 ² ́", "ʰ", "한국어"])) | {None: "the"}
    assert model.languages == ["de", "en", "hi", "ru"]
    for doc_id, row in by_id(
        identify_languages(documents(spark, texts), model)
    ).items():
        has_letter = any(map(str.isalpha, texts[doc_id] or ""))
        assert (
            row["lang"] in (model.languages if has_letter else ["und"])
            and 0 <= row["score"] <= has_letter
        )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [], "doc_id long, lang string, text string")
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    assert by_id(
        identify_languages(documents(spark, {1: "words"}), empty_model), "lang"
    ) == {1: "und"}
