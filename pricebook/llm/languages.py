"""Language identification for whole documents and for spans within mixed-language documents.

A word is a run of letters in a single script. The script determines its candidate languages, which are scored with
naive Bayes over character n-grams. Viterbi decoding then finds the best label sequence for the words, applying a
penalty to each language switch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricebook.llm.batches import (
    Batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    broadcast_object,
    split_batches,
)
from pricebook.llm.documents import doc_id, utf8
from pricebook.llm.viterbi import best_spans
from pricebook.llm.words import (
    GOLDEN,
    SPACE,
    Words,
    character_table,
    code_points,
    split_runs,
)

UNDETERMINED = "und"

# Unicode scripts that are distinguished by code point. All other letters are treated as one additional script.
_SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Syriac Thaana Devanagari Bengali Gurmukhi Gujarati Oriya Tamil "
    "Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Georgian Hangul Ethiopic Khmer Mongolian Hiragana "
    "Katakana Han"
).split()
_CHARACTER_CLASSES = (
    *(rf"[\p{{L}}&&\p{{{script}}}]" for script in _SCRIPTS),
    r"\p{L}",
    r"\p{M}",
)
_MARK = len(_CHARACTER_CLASSES)
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_FRACTION = 0.02
_EXCLUDED_SCORE = -1e4

_MAX_NGRAM_LENGTH = 4
# N-grams are hashed into buckets. The bucket count shrinks as languages are added, capping the model at 16 MB.
_MOST_BUCKETS, _MOST_WEIGHTS = 1 << 18, 1 << 22
_MAX_LANGUAGES = 4096
_SMOOTHING = 0.01
# Larger batches amortise the cost of each Viterbi step, but fewer texts fit as the number of languages grows.
_SLICE_BYTES = 4 << 20
_SLICE_BYTES_TIMES_LANGUAGES = 64 << 20

_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "lang": pa.string()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "lang": pa.string(),
        "score": pa.float64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log probabilities for each n-gram bucket and candidate flags for each script."""

    languages: list[str]
    weights: np.ndarray
    candidates: np.ndarray
    scripts: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train on ``text, lang`` rows, ignoring those with a null language or no letters in the text."""
    texts_df = labelled_df.select(F.col("lang").cast("string"), utf8()).where(
        "lang IS NOT NULL"
    )
    languages = sorted(
        row.lang for row in texts_df.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds over {_MAX_LANGUAGES} values, which cannot all be languages."
        )
    num_buckets = min(_MOST_BUCKETS, _MOST_WEIGHTS >> len(languages).bit_length())
    scripts = character_table(*_CHARACTER_CLASSES)
    scripts_bc = broadcast_object(labelled_df.sparkSession, scripts)
    shape = (len(languages), num_buckets + _MARK)

    def count_features(batches: Batches) -> Batches:
        """Yield the non-zero cells of a count matrix with one row per language: n-gram buckets, then scripts."""
        counts = np.zeros(shape)
        for batch in split_batches(batches, limit=_SLICE_BYTES):
            for language, texts in batch.to_pandas().groupby("lang")["text"]:
                counts[languages.index(language)] += _Lexicon(
                    texts.tolist(), scripts_bc.value
                ).counts(num_buckets)
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cells, "count": counts.ravel()[cells].astype(np.int64)}
        )

    totals = (
        texts_df.mapInArrow(count_features, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.ravel()[totals[0].to_numpy()] = totals[1].to_numpy()
    trained_idx = np.flatnonzero(counts.any(axis=1))
    ngram_freqs, script_freqs = (
        block / block.sum(axis=1, keepdims=True)
        for block in np.hsplit(counts[trained_idx], [num_buckets])
    )
    candidates = script_freqs >= _MIN_SCRIPT_FRACTION
    candidates[:, ~candidates.any(axis=0)] = True
    weights = np.log((1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / num_buckets).astype(
        np.float32
    )
    return LanguageModel(
        [languages[i] for i in trained_idx], weights, candidates, scripts
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, *, switch_penalty: float = 12.0
) -> DataFrame:
    """Return ``doc_id, lang, score, spans`` for each row, based only on its text.

    ``spans`` holds ``start, end, lang``, as zero-based code point offsets with an exclusive end. A language switch
    costs ``switch_penalty`` nats. ``lang`` is the language with the most letters, with ties broken by name, and
    ``score`` is its fraction of the letters, each weighted by the language's probability in its span.

    Null texts and texts without letters get 'und' with score 0 and no spans, as do all texts if the model is
    empty. All languages are candidates for a script that none of them uses. Rows are processed independently,
    including those with null or duplicate ids.
    """
    model_bc = broadcast_object(docs_df.sparkSession, model)
    max_batch_bytes = min(
        _SLICE_BYTES, _SLICE_BYTES_TIMES_LANGUAGES // max(len(model.languages), 1)
    )

    def predict_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, limit=max_batch_bytes):
            predictions = _predict_languages(
                batch["text"].to_pylist(), model_bc.value, switch_penalty
            )
            yield pa.record_batch(
                [batch["doc_id"], *map(list, zip(*predictions))], schema=_RESULT_SCHEMA
            )

    return docs_df.select(doc_id(), utf8()).mapInArrow(
        predict_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _predict_languages(
    texts: Sequence[bytes], model: LanguageModel, switch_penalty: float
) -> Iterator[tuple]:
    if not model.languages:
        yield from [(UNDETERMINED, 0.0, [])] * len(texts)
        return
    lexicon = _Lexicon(texts, model.scripts)
    words = lexicon.words
    scores = lexicon.scores(model)[lexicon.entries]
    letter_offsets = sizes_to_offsets(words.ends - words.starts)
    for text_start, spans in zip(
        words.origins, best_spans(scores, words.offsets, switch_penalty)
    ):
        letter_counts = np.zeros(len(model.languages))
        weighted_counts = np.zeros(len(model.languages))
        output_spans = []
        for start, end, lang_idx in spans:
            log_likelihoods = scores[start:end].sum(axis=0, dtype=np.float64)
            likelihoods = np.exp(log_likelihoods - log_likelihoods.max())
            letter_counts[lang_idx] += letter_offsets[end] - letter_offsets[start]
            weighted_counts += (
                (letter_offsets[end] - letter_offsets[start])
                * likelihoods
                / likelihoods.sum()
            )
            output_spans.append(
                (
                    words.starts[start] - text_start,
                    words.ends[end - 1] - text_start,
                    model.languages[lang_idx],
                )
            )
        if spans:
            yield model.languages[letter_counts.argmax()], weighted_counts[
                letter_counts.argmax()
            ] / weighted_counts.sum(), output_spans
        else:
            yield UNDETERMINED, 0.0, []


class _Lexicon:
    """Deduplicated words from a batch of texts. ``entries`` maps each occurrence to a word that is processed once."""

    def __init__(self, texts: Sequence[bytes], scripts: np.ndarray):
        chars, text_starts = code_points(texts)
        char_classes = scripts[chars]
        if (is_mark := char_classes == _MARK).any():
            # A combining mark inherits the class of the preceding character.
            char_classes = char_classes[
                np.maximum.accumulate(
                    np.where(is_mark, 0, np.arange(len(char_classes)))
                )
            ]
        self.words: Words = split_runs(chars, char_classes, text_starts)
        self.entries, unique_hashes = pd.factorize(self.words.hashes())
        representative_idx = np.zeros(len(unique_hashes), np.int64)
        representative_idx[self.entries] = np.arange(len(self.entries))
        starts = self.words.starts[representative_idx]
        sizes = (self.words.ends - self.words.starts)[representative_idx]
        self.scripts = char_classes[starts]
        self.offsets = sizes_to_offsets(sizes + 2)
        padded_chars = chars[expand_ranges(starts - 1, sizes + 2)]
        padded_chars[self.offsets[:-1]] = padded_chars[self.offsets[1:] - 1] = SPACE
        # The dotted capital I is the only letter that lowercases to two code points.
        lowercased = (
            padded_chars.tobytes().decode("utf-32-le").replace("İ", "i").lower()
        )
        self.spelled = np.frombuffer(lowercased.encode("utf-32-le"), np.uint32)

    def _grams(self, num_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the entry id and hash bucket of every n-gram in the space-padded words."""
        entry_ids = offsets_to_segment_ids(self.offsets)
        hashes = np.zeros(len(self.spelled) + 1, np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + self.spelled[offset:]) * GOLDEN
            within_word = entry_ids[offset:] == entry_ids[: len(hashes)]
            yield entry_ids[offset:][within_word], (
                hashes[within_word] >> 65 - num_buckets.bit_length()
            ).view(np.int64)

    def counts(self, num_buckets: int) -> np.ndarray:
        """Return the n-gram count per bucket, followed by the word count per script."""
        word_counts = np.bincount(self.entries)
        ngram_counts = sum(
            np.bincount(bucket_ids, word_counts[entry_ids], num_buckets)
            for entry_ids, bucket_ids in self._grams(num_buckets)
        )
        return np.concatenate(
            [ngram_counts, np.bincount(self.scripts, word_counts, _MARK)]
        )

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return an entry-by-language score matrix, averaged over n-gram lengths because the n-grams overlap."""
        scores = np.where(model.candidates[:, self.scripts], 0.0, _EXCLUDED_SCORE)
        for entry_ids, bucket_ids in self._grams(model.weights.shape[1]):
            for lang_scores, weights in zip(scores, model.weights):
                lang_scores += (
                    np.bincount(entry_ids, weights[bucket_ids], len(lang_scores))
                    / _MAX_NGRAM_LENGTH
                )
        return np.ascontiguousarray((scores - scores.max(axis=0)).T, np.float32)
