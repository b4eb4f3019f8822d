"""Per-document perplexity, computed by a sharded join between document n-grams and a distributed language model.

N-grams of every order are hash-partitioned into shards. For each block of documents, tasks send sorted, compressed
hash codes to the shards, which return partial sums. N-grams are pre-aggregated into counts per document, so frequent
words do not skew the shards. If the model is small relative to the corpus, shards are replicated across more tasks.

The n-gram hashes are several times larger than the stored text, so the join runs in multiple passes. Each pass
rescans the text and deletes its shuffle files before the next one starts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricebook.llm.batches import (
    Batches,
    limit_buffer_sizes,
    run_starts,
    broadcast_object,
    split_batches,
)
from pricebook.llm.documents import KEY, key, utf8
from pricebook.llm.kneser_ney import (
    UNITS_PER_NAT,
    KneserNey,
    Smoothing,
    assign_fold,
    iter_partition_weights,
    shuffles_removed_at_once,
)
from pricebook.llm.ngrams import FOLDS, MEASURES, NgramHasher
from pricebook.llm.packing import (
    delta_encode,
    pack,
    hash_range_index,
    iter_runs,
    sorted_hashes,
    unpack,
)
from pricebook.workspace import materialize

NGRAMS_PER_SHARD = 4_000_000
_MIN_SHARDS = 8
# Shards may shrink to this size to make use of the session's shuffle partitions.
_SMALL_SHARD_NGRAMS = 300_000
# An extra shard replica is only worthwhile if it serves this many bytes of text per stored n-gram.
_TEXT_BYTES_PER_NGRAM = 80
# Minimum amount of text that justifies an extra pass.
_TEXT_BYTES_PER_PASS = 16 << 20
_MAX_PASSES = 3
_SLICE_BYTES = 256 << 10
_BLOCK_OCCURRENCES = 1_500_000
_BLOCK_DOCUMENTS = 8192

# Shard weight messages have a null block. Each block has one manifest message listing its documents; its other
# messages carry postings or partial sums.
_MESSAGE_SCHEMA = pa.schema(
    {"task": pa.int32(), "block": pa.int64(), "data": pa.binary()}
    | dict.fromkeys(KEY, pa.list_(pa.int64()))
)
_SUMS_SCHEMA = ", ".join(f"{name} long" for name in [*KEY, "predicted", *MEASURES])

# N-gram hash codes and the rows they occur in. A block has one row per document and measure.
_Occurrences = tuple[np.ndarray, np.ndarray]


def perplexities(
    docs: DataFrame,
    model: KneserNey,
    *,
    grams_per_shard: int = NGRAMS_PER_SHARD,
    text_bytes: int | None = None,
    passes: int | None = None,
) -> DataFrame:
    """Return ``doc_id, text_hash, perplexity, class_perplexity`` for each distinct document.

    Perplexity covers the document's tokens and end marker. ``class_perplexity`` scores its symbols and word shapes
    under a model trained on those classes. A model with only one fold scores only the texts in the other fold.

    Pass ``text_bytes``, the approximate total text size, to skip the scan that measures it. More ``passes`` reduce
    disk usage but increase runtime, without changing the result; the default is at most three. Partial sums are
    materialized eagerly, so the result does not depend on the model's tables.
    """
    spark = docs.sparkSession
    limit_buffer_sizes(spark)
    fold_bytes = (
        text_bytes or docs.agg(F.sum(F.length(utf8()))).first()[0] or 0
    ) // FOLDS
    passes = passes or min(fold_bytes // _TEXT_BYTES_PER_PASS + 1, _MAX_PASSES)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partial_sums = []
    for fold, parts in model.parts.items():
        smoothing = {
            model_id: params
            for model_id, params in sorted(model.smoothing.items())
            if model_id % FOLDS == fold
        }
        num_ngrams = sum(params.gram_count for params in smoothing.values())
        num_small_shards = min(
            num_ngrams // passes // _SMALL_SHARD_NGRAMS, num_partitions
        )
        num_shards = max(
            num_ngrams // passes // grams_per_shard + 1, num_small_shards, _MIN_SHARDS
        )
        num_replicas = max(
            min(
                fold_bytes // _TEXT_BYTES_PER_NGRAM // (num_ngrams + 1),
                num_partitions // num_shards,
            ),
            1,
        )
        # Sort so that a retried task produces the same blocks.
        texts = (
            docs.where((assign_fold() + 1) % FOLDS == fold)
            .select(*key(), utf8())
            .sortWithinPartitions(*KEY)
        )
        for pass_index in range(passes):
            join = _ShardedJoin(
                model.code,
                fold,
                smoothing,
                passes,
                pass_index,
                num_shards,
                num_replicas,
            )
            with shuffles_removed_at_once(spark):
                partial_sums.append(
                    materialize(_partial_sums(texts, parts, join), "sums")
                )
    scores = (
        F.exp(-F.sum(name) / F.sum("predicted") / UNITS_PER_NAT).alias(name)
        for name in MEASURES
    )
    return reduce(DataFrame.union, partial_sums).groupBy(*KEY).agg(*scores)


@dataclass(frozen=True)
class _ShardedJoin:
    """Executor-side logic for join pass ``number``. Each shard is replicated across ``copies`` consecutive tasks."""

    code: NgramHasher
    fold: int
    smoothing: dict[int, Smoothing]
    passes: int
    number: int
    shard_count: int
    copies: int

    def offer(self, parts: Batches) -> Batches:
        """Emit each model partition's weights by shard, routed to the shard's first task."""
        return starmap(
            self._offers, iter_partition_weights(parts, self.smoothing, self._in_pass)
        )

    def ask(self, texts: Batches) -> Batches:
        """Emit each block's document manifest and a lookup request for every shard it needs."""
        partition_id = TaskContext.get().partitionId()
        for index, (documents, occurrences) in enumerate(self._blocks(texts)):
            block_id = partition_id << 32 | index
            token_counts = documents["predicted"].to_numpy() * (self.number == 0)
            base_sums = np.outer(
                token_counts,
                [params.token_weight for params in self.smoothing.values()],
            ).ravel()
            manifest = {
                "task": (partition_id + index) % self.shard_count,
                "block": block_id,
                "data": pack(base_sums, token_counts),
            }
            messages = [manifest | documents.select(KEY).to_pydict()]
            for task_id, data in self._requests(occurrences, len(base_sums)):
                messages.append(
                    {
                        "task": task_id + partition_id % self.copies,
                        "block": block_id,
                        "data": data,
                    }
                )
            yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)

    def _offers(self, codes: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
        codes, indices = sorted_hashes(codes)
        weights = weights[indices]
        messages = [
            {"task": task_id, "data": pack(delta_encode(codes[run]), weights[run])}
            for task_id, run in self._dealt(codes)
        ]
        return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)

    def _requests(
        self, occurrences: list[_Occurrences], num_rows: int
    ) -> Iterator[tuple[int, bytes]]:
        """Yield the first task id and postings for each shard a block needs. Clears ``occurrences`` to free memory."""
        codes, rows = map(np.concatenate, zip(*occurrences))
        occurrences.clear()
        codes, indices = sorted_hashes(codes)
        for task_id, run in self._dealt(codes):
            yield task_id, _encode_postings(codes[run], rows[indices[run]], num_rows)

    def _blocks(
        self, texts: Batches
    ) -> Iterator[tuple[pa.RecordBatch, list[_Occurrences]]]:
        documents, occurrences, num_docs = [], [], 0
        for batch in split_batches(texts, limit=_SLICE_BYTES):
            for measure_index, ngrams in enumerate(
                self.code.grams(batch["text"], self.fold)
            ):
                rows = (num_docs + ngrams.rows.astype(np.int32)) * len(
                    MEASURES
                ) + measure_index
                for codes in ngrams.codes:
                    indices = self._in_pass(codes)
                    occurrences.append((codes[indices], rows[indices]))
            documents.append(
                batch.select(KEY).append_column(
                    "predicted", pa.array(np.bincount(ngrams.rows) - 1)
                )
            )
            num_docs += len(batch)
            if (
                num_docs >= _BLOCK_DOCUMENTS
                or sum(len(codes) for codes, _ in occurrences) >= _BLOCK_OCCURRENCES
            ):
                yield pa.concat_batches(documents), occurrences
                documents, occurrences, num_docs = [], [], 0
        if documents:
            yield pa.concat_batches(documents), occurrences

    def _in_pass(self, codes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(hash_range_index(codes, self.passes) == self.number)

    def _dealt(self, codes: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Partition this pass's sorted hash codes by shard, yielding each shard's first task id and slice."""
        for shard, run in iter_runs(
            hash_range_index(codes, self.passes * self.shard_count)
        ):
            yield shard % self.shard_count * self.copies, run


def _partial_sums(texts: DataFrame, parts: DataFrame, join: _ShardedJoin) -> DataFrame:
    """Sum each text's n-gram weights for one pass. The first pass also reports the number of predicted tokens."""
    join_bc = broadcast_object(texts.sparkSession, join)
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    return (
        parts.mapInArrow(lambda batches: join_bc.value.offer(batches), schema)
        .withColumn(
            "task", F.explode(F.sequence("task", F.col("task") + join.copies - 1))
        )
        .unionByName(
            texts.mapInArrow(lambda batches: join_bc.value.ask(batches), schema)
        )
        .repartitionById(join.shard_count * join.copies, "task")
        .sortWithinPartitions(F.isnotnull("block"))
        .mapInArrow(_lookup_weights, schema)
        .groupBy("block")
        .applyInArrow(_block_sums, _SUMS_SCHEMA)
    )


def _lookup_weights(batches: Batches) -> Batches:
    """Replace each request's postings with per-row weight sums. The shard's weight messages must come first."""
    shard_codes = np.array([0])
    weights = np.array([0])
    messages = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for has_block, group in groupby(messages, lambda msg: msg["block"][0].is_valid):
        if not has_block:
            shard_codes, weights = _build_shard(
                [unpack(msg["data"][0]) for msg in group]
            )
            continue
        for message in group:
            if not message["doc_id"][0].is_valid:
                query_codes, doc_freqs, row_deltas, term_freqs, (num_rows,) = unpack(
                    message["data"][0]
                )
                query_codes = query_codes.cumsum()
                indices = np.minimum(
                    np.searchsorted(shard_codes, query_codes), len(shard_codes) - 1
                )
                query_weights = np.where(
                    shard_codes[indices] == query_codes, weights[indices], 0
                )
                sums = np.bincount(
                    row_deltas.cumsum() % num_rows,
                    np.repeat(query_weights, doc_freqs) * term_freqs,
                    num_rows,
                )
                message = message.set_column(
                    _MESSAGE_SCHEMA.get_field_index("data"),
                    "data",
                    pa.array([pack(sums)]),
                )
            yield message


def _build_shard(chunks: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's sorted hash codes and the sum of each code's n-gram and context weights."""
    codes, indices = sorted_hashes(
        np.concatenate([deltas.cumsum() for deltas, _ in chunks])
    )
    starts = run_starts(codes)
    return codes[starts], np.add.reduceat(
        np.concatenate([weights for _, weights in chunks])[indices], starts
    )


def _block_sums(answers: pa.Table) -> pa.Table:
    manifest = answers.filter(answers["doc_id"].is_valid())
    sums = sum(unpack(payload)[0] for payload in answers["data"]).reshape(
        -1, len(MEASURES)
    )
    documents = {name: manifest[name][0].values for name in KEY} | {
        "predicted": unpack(manifest["data"][0])[1]
    }
    return pa.table(documents | dict(zip(MEASURES, sums.T)))


def _encode_postings(codes: np.ndarray, rows: np.ndarray, num_rows: int) -> bytes:
    """Pack sorted hash codes as posting lists: distinct codes, document frequencies, rows and term frequencies."""
    is_first = np.ones(len(codes), bool)
    is_first[1:] = (codes[1:] != codes[:-1]) | (rows[1:] != rows[:-1])
    posting_starts = np.flatnonzero(is_first)
    code_starts = run_starts(codes[posting_starts])
    doc_freqs = np.diff(code_starts, append=len(posting_starts))
    term_freqs = np.diff(posting_starts, append=len(rows))
    return pack(
        delta_encode(codes[posting_starts[code_starts]]),
        doc_freqs,
        delta_encode(rows[posting_starts]) % num_rows,
        term_freqs,
        [num_rows],
    )
