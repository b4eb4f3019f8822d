"""Detect benchmark contamination in training text and remove the affected spans or documents.

The hashes of all benchmark word windows (n-grams) are broadcast. Each task hashes the windows in its documents,
probes the index and verifies each hit against the benchmark text. The documents are never shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pricebook.llm.batches import (
    limit_buffer_sizes,
    slice_by_bytes,
    offsets_to_segment_ids,
    broadcast_object,
)
from pricebook.llm.documents import doc_id, utf8
from pricebook.llm.words import GOLDEN, Words, build_normalisation_table, split_bytes
from pricebook.workspace import materialize

WINDOW = 10
# Benchmark text indexed per pass. The resulting broadcast index is about 100 MB.
BYTES_PER_PASS = 16 << 20

_NORMALISATION_TABLE = build_normalisation_table(
    bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
)
_SPAN_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    bytes_per_pass: int = BYTES_PER_PASS
) -> DataFrame:
    """Return ``doc_id, n_words``, the sorted matching ``item_ids`` and the matched ``spans`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item matches wherever ``window`` of its consecutive words occur; shorter
    items must match in full. Overlapping or adjacent spans are merged. Each span has word offsets ``first_word``
    and ``end_word`` and UTF-8 byte offsets ``start`` and ``end``, zero-based and end-exclusive. Item ids are
    returned as strings.

    Null document or item text is treated as empty. Items with a null id produce spans but are omitted from
    ``item_ids``. Rows are evaluated independently, even if their ids are null or duplicated. A benchmark larger
    than ``bytes_per_pass`` is split into shards of about that size, and the corpus is scanned once per shard.
    """
    scanned_df = _scan_documents(
        docs.select(doc_id(), "text"), benchmark, window, bytes_per_pass
    )
    return scanned_df.select("row.doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    bytes_per_pass: int = BYTES_PER_PASS
) -> DataFrame:
    """Return the documents for which ``find_contamination`` reports no matches."""
    return (
        _scan_documents(docs, benchmark, window, bytes_per_pass)
        .where("size(found.spans) = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW,
    bytes_per_pass: int = BYTES_PER_PASS
) -> DataFrame:
    """Return all documents with the ``find_contamination`` spans removed from ``text``. Null text stays null."""
    text = F.col("row.text").cast("binary")
    starts = F.array_prepend("found.spans.end", 0)
    ends = F.array_append("found.spans.start", F.length(text))
    clean_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(text, start + 1, end - start).cast("string"),
    )
    row = F.col("row").withField(
        "text", F.when(text.isNotNull(), F.array_join(clean_segments, ""))
    )
    return (
        _scan_documents(docs, benchmark, window, bytes_per_pass)
        .select(row.alias("row"))
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, bytes_per_pass: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its contamination findings in ``found``."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    limit_buffer_sizes(docs.sparkSession)
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), utf8())
        .where("length(text) > 0")
        .distinct()
    )
    num_passes = (
        items_df.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0] // bytes_per_pass
        + 1
    )
    scanned_df = docs.select(
        F.struct("*").alias("row"),
        F.lit(None).cast(from_arrow_type(_FINDINGS_TYPE)).alias("found"),
    )
    for pass_idx in range(num_passes):
        if pass_idx:
            scanned_df = materialize(scanned_df, "scanned")
        shard = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_idx
        ).collect()
        index = broadcast_object(docs.sparkSession, _WindowIndex(shard, window))
        scanned_df = scanned_df.withColumn(
            "found", _scan(index, utf8("row.text"), F.col("found"))
        )
    return scanned_df


def _scan(index: Broadcast, text: Column, prior_findings: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        batches = (
            index.value.scan(
                texts[row_slice].to_pylist(), prior_findings[row_slice].to_pylist()
            )
            for row_slice in slice_by_bytes(texts)
        )
        return pa.array(
            [findings for batch in batches for findings in batch], _FINDINGS_TYPE
        )

    return scan(text, prior_findings)


def _window_hashes(
    words: Words, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(size, hashes)`` for each window size, with one hash per starting word."""
    word_hashes = hashes = words.hashes()
    for size in range(1, max(sizes, default=0) + 1):
        if size in sizes:
            yield size, hashes
        hashes = hashes[:-1] * GOLDEN + word_hashes[size:]


class _WindowIndex:
    """Index of benchmark windows sorted by hash, with a hash-prefix filter that rejects most non-matches."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        words = split_bytes(
            [
                b" ".join(bytes(text).translate(_NORMALISATION_TABLE).split())
                for _, text in items
            ],
            _NORMALISATION_TABLE,
        )
        item_indices = offsets_to_segment_ids(words.offsets)
        sizes = np.minimum(np.diff(words.offsets), window)[item_indices]
        starts = np.flatnonzero(
            np.arange(len(item_indices)) + sizes <= words.offsets[item_indices + 1]
        )
        self.sizes = np.unique(sizes).tolist()
        hashes = np.zeros(len(starts), np.uint64)
        for size, all_hashes in _window_hashes(words, self.sizes):
            hashes[sizes[starts] == size] = all_hashes[starts[sizes[starts] == size]]
        order = np.argsort(hashes)
        starts, self.hashes = starts[order], hashes[order]
        locations = [
            words.starts[starts],
            words.ends[starts + sizes[starts] - 1],
            item_indices[starts],
        ]
        self.places = np.column_stack([column.astype(np.int32) for column in locations])
        self.text = words.data.tobytes()
        self.item_ids = [item_id for item_id, _ in items]
        self.shift = 64 - min(len(hashes).bit_length() + 7, 24)
        self.occupied = np.zeros(1 << 64 - self.shift, bool)
        self.occupied[self.hashes >> self.shift] = True

    def scan(
        self, texts: list[bytes], prior_findings: list[dict | None]
    ) -> Iterator[tuple]:
        """Return the findings for each text, merged with those from previous passes."""
        words = split_bytes(texts, _NORMALISATION_TABLE)
        matched_ids = [
            set(findings["item_ids"] if findings else ()) for findings in prior_findings
        ]
        spans = [
            [tuple(span.values()) for span in findings["spans"]] if findings else []
            for findings in prior_findings
        ]
        ids_by_ngram = {}
        for row, first_word, end_word, slot in self._hash_hits(words):
            start = words.starts[first_word]
            stop = words.ends[end_word - 1]
            ngram = b" ".join(words.data[start:stop].tobytes().split())
            if ngram not in ids_by_ngram:
                ids_by_ngram[ngram] = self._items_with(ngram, slot)
            if ids_by_ngram[ngram]:
                matched_ids[row] |= ids_by_ngram[ngram]
                word_offset = words.offsets[row]
                byte_offset = words.origins[row]
                spans[row].append(
                    (
                        first_word - word_offset,
                        end_word - word_offset,
                        start - byte_offset,
                        stop - byte_offset,
                    )
                )
        return zip(
            np.diff(words.offsets),
            (sorted(ids - {None}) for ids in matched_ids),
            map(_merge_spans, spans),
        )

    def _hash_hits(self, words: Words) -> Iterator[list[int]]:
        """Yield the row, first word, end word and first index slot of each window whose hash is in the index."""
        for size, hashes in _window_hashes(words, self.sizes):
            starts = np.flatnonzero(
                self.occupied[(hashes >> self.shift).view(np.int64)]
            )
            slots = np.searchsorted(self.hashes, hashes[starts])
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            is_hit = (self.hashes.take(slots, mode="clip") == hashes[starts]) & (
                starts + size <= words.offsets[rows + 1]
            )
            yield from np.column_stack([rows, starts, starts + size, slots])[
                is_hit
            ].tolist()

    def _items_with(self, ngram: bytes, slot: int) -> set[str | None]:
        """Return the ids of items containing ``ngram``, comparing bytes to rule out hash collisions."""
        locations = self.places[
            slot : np.searchsorted(self.hashes, self.hashes[slot], "right")
        ]
        return {
            self.item_ids[item_idx]
            for start, end, item_idx in locations.tolist()
            if self.text[start:end] == ngram
        }


def _merge_spans(
    spans: list[tuple[int, int, int, int]],
) -> list[tuple[int, int, int, int]]:
    merged = []
    for first_word, end_word, start, end in sorted(spans):
        if merged and first_word <= merged[-1][1]:
            first_word, prev_end_word, start, prev_end = merged.pop()
            end_word = max(end_word, prev_end_word)
            end = max(end, prev_end)
        merged.append((first_word, end_word, start, end))
    return merged
