"""Deduplicate lines shared by many documents, such as navigation, signatures and disclaimers.

The first pass adds the hash of every long line to two Bloom filters, for hashes seen once and seen twice. The
second pass shuffles only the candidate lines that match the second filter. Candidates are counted by their text, so
a false positive costs one shuffled row and does not affect the result.

If the corpus has too many lines for broadcastable filters, the hashes are counted with a shuffle instead, and only
the repeated ones are added to the second filter. Unique lines then use none of its capacity.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.batches import Batches, count_items, split_batches
from pricebook.llm.bloom import (
    MAX_FILTER_BYTES,
    build_filter,
    capacity,
    build_filter_from_table,
)
from pricebook.llm.documents import (
    KEY,
    key,
    let,
    packed,
    utf8,
    text_or_empty,
    join_annotations,
)
from pricebook.operators.joins import lookup_join
from pricebook.workspace import materialize


@dataclass(frozen=True)
class LineRule:
    """Settings for line-level deduplication.

    A line's key is the line with ASCII whitespace trimmed and A-Z lower-cased. A key of at least ``min_length``
    code points found in at least ``min_documents`` documents is retained only in the first or last of them by id,
    according to ``keep``.
    ``filter_bytes`` caps each Bloom filter's size. Set ``expected_lines`` to skip the line count used to size it.
    """

    min_length: int = 40
    min_documents: int = 5
    keep: Literal["first", "last"] = "first"
    filter_bytes: int = MAX_FILTER_BYTES
    expected_lines: int | None = None

    def __post_init__(self):
        if self.min_documents < 2 or self.keep not in ("first", "last"):
            raise ValueError(
                "A repeated line is in at least two documents and stays in the 'first' or the 'last'."
            )


def find_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    r"""Return ``doc_id, n_lines``, the zero-based ``dropped_lines`` and the remaining ``text`` for every row.

    Lines are split on ``\n``; a null or empty text is one empty line. The document that retains a line retains all
    its occurrences. Rows that share an id count as one document, and each is returned. A row with a null id is
    not counted, and all repeated lines are removed from it.
    """
    annotated = join_annotations(
        docs.select(*key(), text_or_empty().alias("text")), _lines_to_drop(docs, rule)
    )
    return annotated.select(
        "doc_id",
        _line_count().alias("n_lines"),
        F.coalesce("dropped_lines", F.array()).alias("dropped_lines"),
        _remove_dropped_lines(F.col("text")).alias("text"),
    )


def remove_repeated_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return all documents with ``text`` deduplicated as in ``find_repeated_lines``. A null text stays null."""
    annotated = join_annotations(packed(docs), _lines_to_drop(docs, rule))
    return annotated.select(
        F.col("row")
        .withField("text", _remove_dropped_lines(F.col("row.text")))
        .alias("row")
    ).select("row.*")


def _line_count() -> Column:
    text = text_or_empty()
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    ).cast("long")


def _remove_dropped_lines(text: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(F.isnull("dropped_lines"), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _lines_to_drop(docs: DataFrame, rule: LineRule) -> DataFrame:
    candidates = materialize(suspected_lines(docs, rule), "suspected-lines")
    select_retained_id = F.min if rule.keep == "first" else F.max
    repeated_lines = (
        candidates.groupBy("line")
        .agg(
            F.count_distinct("doc_id").alias("holders"),
            select_retained_id("doc_id").alias("keeper"),
        )
        .filter(F.col("holders") >= rule.min_documents)
    )
    return (
        lookup_join(candidates, repeated_lines, ["line"], "inner")
        .filter(~F.equal_null("doc_id", "keeper"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.flatten(F.collect_set("numbers"))).alias("dropped_lines"))
    )


def suspected_lines(docs: DataFrame, rule: LineRule = LineRule()) -> DataFrame:
    """Return one row per document and candidate duplicate ``line`` key, with its line ``numbers``."""
    bloom_filter = _build_repeated_line_filter(docs, rule)

    def find_candidates(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            lines = _index_long_lines(batch, rule.min_length)
            hits = bloom_filter.value.may_hold(_hash_lines(lines))
            if candidates := [
                (*row_and_key, numbers)
                for (row_and_key, numbers), hit in zip(lines.items(), hits)
                if hit
            ]:
                rows, keys, numbers = zip(*candidates)
                columns = [
                    *batch.select(KEY).take(list(rows)),
                    pa.array(keys),
                    pa.array(numbers, pa.list_(pa.int32())),
                ]
                yield pa.record_batch(columns, [*KEY, "line", "numbers"])

    schema = "doc_id long, text_hash long, line binary, numbers array<int>"
    return docs.select(*key(), utf8()).mapInArrow(find_candidates, schema)


def _build_repeated_line_filter(docs: DataFrame, rule: LineRule) -> Broadcast:
    """Build a broadcast Bloom filter containing the hash of every repeated line."""

    def hash_batch(batch: pa.RecordBatch) -> np.ndarray:
        return _hash_lines(_index_long_lines(batch, rule.min_length)).view(np.int64)

    texts = docs.select(utf8())
    n_lines = (
        rule.expected_lines or docs.agg(F.zeroifnull(F.sum(_line_count()))).first()[0]
    )
    if n_lines <= capacity(rule.filter_bytes):
        return build_filter(
            texts,
            lambda batches: map(hash_batch, split_batches(batches)),
            n_lines,
            "twice",
            rule.filter_bytes,
        )
    repeated_hashes = count_items(texts, hash_batch).filter(
        F.col("count") >= rule.min_documents
    )
    return build_filter_from_table(
        materialize(repeated_hashes.select("item"), "repeated-hashes"),
        rule.filter_bytes,
    )


def _index_long_lines(
    batch: pa.RecordBatch, min_length: int
) -> dict[tuple[int, bytes], list[int]]:
    """Map each (row index, line key) to its line numbers, for keys of at least ``min_length`` code points."""
    lines = defaultdict(list)
    for row_index, text in enumerate(batch["text"].to_pylist()):
        for line_number, line in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            if len(line.decode(errors="replace")) >= min_length:
                lines[row_index, line].append(line_number)
    return lines


def _hash_lines(lines: dict[tuple[int, bytes], list[int]]) -> np.ndarray:
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(line) for _, line in lines), np.uint64, len(lines)
    )
