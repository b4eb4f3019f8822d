"""Train an interpolated modified Kneser-Ney model (Chen and Goodman, 1998) using three shuffles of packed counts.

The model assigns one *weight* to each n-gram, such that a text's log probability is the sum of the weights of its
n-grams across all orders. An n-gram's weight is its log-probability gain over backing off, plus the log of its
backoff mass as the context of the next token. Unseen n-grams have zero weight.

Every training n-gram is counted, with no frequency cutoff, and is identified by a 64-bit hash. There are two
*measures*: one tokenises a text into words, the other into word classes.

Each measure has two models, each trained on the half of the texts that hashes to its *fold*. A text is scored by
the other fold's model, so a trusted text, or a duplicate of one, is never scored by a model trained on it.

The first shuffle partitions n-grams by their last two tokens, co-locating each with the n-grams it backs off to.
Unigram counts and context follower counts span partitions: the second shuffle aggregates them, and the third joins
the sums back. Only counts and sums are persisted, since they are much smaller than hashes and weights.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm.batches import (
    Batches,
    limit_buffer_sizes,
    sizes_to_offsets,
    run_starts,
    broadcast_object,
    split_batches,
)
from pricebook.llm.documents import utf8, text_or_empty
from pricebook.llm.ngrams import (
    FOLDS,
    MEASURES,
    NgramHasher,
    GramCounts,
    Ngrams,
    NgramLevel,
)
from pricebook.llm.packing import (
    distinct_hashes,
    delta_encode,
    pack,
    hash_range_index,
    iter_runs,
    sorted_hashes,
    unpack,
)
from pricebook.llm.vocabulary import BEGIN, UNKNOWN, Vocabulary
from pricebook.workspace import Store, materialize, short_lived_tables

# Weights are fixed-point integers so that sums do not depend on summation order.
UNITS_PER_NAT = 1 << 20
NGRAMS_PER_PARTITION = 600_000
_PARTITIONS_PER_RANGE = 2
_COUNT_BATCH_BYTES = 2 << 20
# N-grams per batch, chosen so that the working arrays fit in one core's cache.
_WEIGHT_BATCH_SIZE = 1 << 15
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
# Each order's tally holds its total count, then the number of n-grams with a count of 1, 2, 3, 4 and 5+.
_TALLY_SIZE = 6
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_TOKEN_SCHEMA = "measure long, token long, grams long"
_COUNTS_SCHEMA = "model long, part long, counts binary"
_SUMS_SCHEMA = "model long, part long, range long, sums binary"
_PARTITION_SCHEMA = "model long, counts binary, sums binary, tallies array<long>"


class CorpusStats(NamedTuple):
    """Per-measure statistics over both folds: the distinct ``tokens`` count and an upper bound on distinct ``grams``."""

    tokens: list[int]
    grams: list[int]


@dataclass(frozen=True)
class Smoothing:
    """Parameters shared by a model's partitions: per-order tallies and the uniform backoff probability for unigrams."""

    tallies: np.ndarray
    uniform: float

    @property
    def gram_count(self) -> int:
        """The number of distinct n-grams across all orders."""
        return int(self.tallies[:, 1:].sum())

    @property
    def token_weight(self) -> int:
        """The base weight of every predicted token."""
        total, discounted_mass = self._empty_context()
        return int(
            _to_fixed_point(
                np.log([self.uniform, discounted_mass / total if total else 1])
            ).sum()
        )

    def weights(
        self, partition: pa.StructScalar
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hashes and weights: gains for the partition's n-grams and backoff weights for the contexts it owns."""
        levels = GramCounts.unpacked(partition["counts"]).levels(
            partition["model"].as_py()
        )
        keys, key_indices = _cross_partition_keys(levels)
        is_owner, *follower_counts, totals = unpack(partition["sums"])
        totals += sum(count * n for count, n in enumerate(follower_counts, 1))
        is_owner, follower_counts = is_owner > 0, list(
            map(_downcast_counts, follower_counts)
        )
        (total, discounted_mass), owns_unigram = (
            self._empty_context(),
            is_owner[key_indices[0]],
        )
        probs, gains = _interpolate_probabilities(
            totals[key_indices[0]],
            self._discounts(1),
            discounted_mass * self.uniform,
            total,
        )
        yield levels[0].codes[owns_unigram], gains[owns_unigram]
        for order, (level, context_idx) in enumerate(
            zip(levels[1:], key_indices[1:]), 2
        ):
            discount = self._discounts(order)
            backoff_mass = sum(d * n for d, n in zip(discount, follower_counts))
            owned_contexts = np.flatnonzero(
                is_owner & (np.bincount(context_idx, minlength=len(keys)) > 0)
            )
            for idx in (
                owned_contexts[chunk] for chunk in _batch_slices(len(owned_contexts))
            ):
                yield keys[idx], _to_fixed_point(
                    np.log(backoff_mass[idx] / totals[idx])
                )
            lower_order_probs = probs
            probs = np.empty(len(context_idx))
            for chunk in _batch_slices(len(context_idx)):
                backoff = (
                    backoff_mass[context_idx[chunk]]
                    * lower_order_probs[level.suffixes[chunk]]
                )
                probs[chunk], gains = _interpolate_probabilities(
                    level.counts[chunk], discount, backoff, totals[context_idx[chunk]]
                )
                yield level.codes[chunk], gains

    def _discounts(self, order: int) -> np.ndarray:
        return np.array(
            discounts(
                Counter(dict(enumerate(self.tallies[order - 1, 1:5].tolist(), 1)))
            )
        )

    def _empty_context(self) -> tuple[int, float]:
        total, n1, n2, *n3_plus = self.tallies[0].tolist()
        return total, (self._discounts(1) * [n1, n2, sum(n3_plus)]).sum()


@dataclass(frozen=True)
class KneserNey:
    """Trained models: ``parts`` holds a materialized table per trained fold, and ``smoothing`` an entry per model."""

    code: NgramHasher
    parts: dict[int, DataFrame]
    smoothing: dict[int, Smoothing]

    @property
    def weights(self) -> DataFrame:
        """Rows of ``gram, weight``: one for each n-gram's gain, plus one for its backoff weight if it is a context."""
        smoothing = self.smoothing

        def compute_weights(batches: Batches) -> Batches:
            return (
                pa.record_batch(list(arrays), ["gram", "weight"])
                for arrays in iter_partition_weights(batches, smoothing)
            )

        return reduce(DataFrame.union, self.parts.values()).mapInArrow(
            compute_weights, "gram long, weight long"
        )


def iter_partition_weights(
    parts: Batches,
    smoothing: dict[int, Smoothing],
    selector: Callable[[np.ndarray], np.ndarray | slice] = lambda _: slice(None),
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and weights of each stored partition. ``selector`` returns the indices of the hashes to keep."""

    def select_weights(
        hashes: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = selector(hashes)
        return hashes[indices], weights[indices]

    for partition in _rows(parts):
        yield tuple(
            map(
                np.concatenate,
                zip(
                    *starmap(
                        select_weights,
                        smoothing[partition["model"].as_py()].weights(partition),
                    )
                ),
            )
        )


def assign_fold() -> Column:
    """Assign a fold by hashing the text. A trusted text is used to train that fold's models."""
    return F.pmod(F.xxhash64(text_or_empty()), F.lit(FOLDS))


def compute_corpus_stats(trusted_df: DataFrame, order: int = 3) -> CorpusStats:
    """Compute the statistics over all of ``trusted_df.text`` that are needed to train either fold."""
    limit_buffer_sizes(trusted_df.sparkSession)
    hasher_bc = broadcast_object(trusted_df.sparkSession, _get_ngram_hasher(order))

    def count_ngrams_per_token(batches: Batches) -> Batches:
        for batch in split_batches(batches, limit=_COUNT_BATCH_BYTES):
            for measure, ngrams in enumerate(hasher_bc.value.grams(batch["text"], 0)):
                tokens, counts = np.unique(
                    ngrams.tokens[0][_count_distinct_ngrams(ngrams)[0]],
                    return_counts=True,
                )
                yield pa.record_batch(
                    {
                        "measure": np.full(len(tokens), measure),
                        "token": tokens,
                        "grams": counts,
                    }
                )

    by_token = (
        trusted_df.select(utf8())
        .mapInArrow(count_ngrams_per_token, _TOKEN_SCHEMA)
        .groupBy("measure", "token")
    )
    stats_df = (
        by_token.agg(F.sum("grams").alias("grams"))
        .groupBy("measure")
        .agg(F.count("*"), F.sum("grams"))
    )
    stats = CorpusStats([0] * len(MEASURES), [0] * len(MEASURES))
    with shuffles_removed_at_once(trusted_df.sparkSession):
        for measure, *sizes in stats_df.collect():
            stats.tokens[measure], stats.grams[measure] = sizes
    return stats


def train_kneser_ney(
    trusted_df: DataFrame,
    *,
    order: int = 3,
    store: Store = materialize,
    folds: Sequence[int] = range(FOLDS),
    census: CorpusStats | None = None,
    grams_per_part: int = NGRAMS_PER_PARTITION,
) -> KneserNey:
    """Train a model on all of ``trusted_df.text``, treating null as empty. Empty input gives a uniform model.

    Unigrams back off to a uniform distribution over the tokens of both folds, plus one entry for unseen tokens and
    ``UNKNOWN``. ``store`` persists the model, which is valid as long as its tables exist. To keep only half of it on
    disk at a time, train and use the ``folds`` one by one; they can share corpus statistics through ``census``.
    """
    spark = trusted_df.sparkSession
    hasher = _get_ngram_hasher(order)
    limit_buffer_sizes(spark)
    census = census or compute_corpus_stats(trusted_df, order)
    partitioner_bc = broadcast_object(
        spark,
        _NgramPartitioner(
            hasher, [n // FOLDS // grams_per_part + 1 for n in census.grams]
        ),
    )
    fold_tables, smoothing = {}, {}
    for fold in folds:
        texts_df = trusted_df.filter(assign_fold() == fold).select(utf8())
        with shuffles_removed_at_once(spark), short_lived_tables(spark) as store_temp:
            partial_counts_df = texts_df.mapInArrow(
                lambda batches: partitioner_bc.value.counts(batches, fold),
                _COUNTS_SCHEMA,
            )
            counts_df = store_temp(
                partial_counts_df.groupBy("model", "part").applyInArrow(
                    _merge_counts, _COUNTS_SCHEMA
                ),
                "n-grams",
            )
            partial_sums_df = counts_df.mapInArrow(
                lambda batches: map(partitioner_bc.value.shares, _rows(batches)),
                _SUMS_SCHEMA,
            )
            sums_df = partial_sums_df.groupBy("model", "range").applyInArrow(
                _merge_partial_sums, _SUMS_SCHEMA
            )
            cogrouped = counts_df.groupBy("model", "part").cogroup(
                sums_df.groupBy("model", "part")
            )
            fold_tables[fold] = store(
                cogrouped.applyInArrow(_assemble_partition, _PARTITION_SCHEMA), "model"
            )
        tallies = defaultdict(lambda: np.zeros((order, _TALLY_SIZE), np.int64))
        tallies_df = (
            fold_tables[fold]
            .select("model", F.posexplode("tallies"))
            .groupBy("model", "pos")
            .sum("col")
        )
        for model, pos, total in tallies_df.collect():
            tallies[model].flat[pos] = total
        for measure, vocab_size in enumerate(census.tokens):
            model = measure * FOLDS + fold
            smoothing[model] = Smoothing(tallies[model], 1 / (vocab_size + 1))
    return KneserNey(hasher, fold_tables, smoothing)


@contextmanager
def shuffles_removed_at_once(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup. Each step persists its output, so there is no need to wait for a GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def discounts(counts_of_counts: Counter) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    n = counts_of_counts
    if not all(n[count] for count in (1, 2, 3, 4)):
        return _FALLBACK_DISCOUNTS
    estimates = [
        count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _NgramPartitioner:
    """Map-side logic for the first two shuffles. Each model of a measure has ``part_counts[measure]`` partitions."""

    code: NgramHasher
    part_counts: list[int]

    def counts(self, batches: Batches, fold: int) -> Batches:
        """Yield the distinct n-grams and their counts for each batch of training text and each partition."""
        for batch in split_batches(batches, limit=_COUNT_BATCH_BYTES):
            for ngrams, num_partitions in zip(
                self.code.grams(batch["text"], fold), self.part_counts
            ):
                positions, counts = _count_distinct_ngrams(ngrams)
                partition_ids = hash_range_index(
                    ngrams.codes[1][positions], num_partitions
                ).astype(np.min_scalar_type(num_partitions))
                sort_idx, rows = np.argsort(partition_ids, kind="stable"), []
                for partition_id, run in iter_runs(partition_ids[sort_idx]):
                    tokens = np.array(
                        [column[positions[sort_idx[run]]] for column in ngrams.tokens]
                    )
                    token_indices = np.arange(tokens.size).reshape(tokens.shape)
                    partial_counts = GramCounts.of(
                        tokens.ravel(), token_indices, counts[sort_idx[run]]
                    )
                    rows.append(
                        {
                            "model": ngrams.model,
                            "part": partition_id,
                            "counts": partial_counts.packed(),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows)

    def shares(self, partition: pa.StructScalar) -> pa.RecordBatch:
        """Return the partition's partial sums for the cross-partition aggregation, one row per key range.

        For each context, these are the number of followers with a count of 1, 2 and 3+, and the total by which
        their counts exceed three. A unigram's entire count is stored as excess.
        """
        partition_key = {name: partition[name].as_py() for name in ("model", "part")}
        unigrams, *higher_orders = levels = GramCounts.unpacked(
            partition["counts"]
        ).levels(partition_key["model"])
        keys, key_indices = _cross_partition_keys(levels)
        sums = [np.zeros(len(keys), np.int32) for _ in range(3)] + [np.zeros(len(keys))]
        for level, context_idx in zip(higher_orders, key_indices[1:]):
            capped = _downcast_counts(np.minimum(level.counts, 3))
            for count, follower_counts in enumerate(sums[:-1], 1):
                follower_counts += np.bincount(
                    context_idx[capped == count], minlength=len(keys)
                )
            sums[-1] += np.bincount(
                context_idx[capped == 3], level.counts[capped == 3] - 3, len(keys)
            )
        sums[-1][key_indices[0]] = unigrams.counts
        num_ranges = (
            self.part_counts[partition_key["model"] // FOLDS] // _PARTITIONS_PER_RANGE
            + 1
        )
        return pa.RecordBatch.from_pylist(
            [
                partition_key
                | {
                    "range": range_id,
                    "sums": pack(
                        delta_encode(keys[run]), *(column[run] for column in sums)
                    ),
                }
                for range_id, run in iter_runs(hash_range_index(keys, num_ranges))
            ]
        )


def _merge_counts(pieces: pa.Table) -> pa.Table:
    """Merge a partition's partial counts, incrementally so that n-grams repeated across batches do not accumulate."""
    pending, num_buffered = [], 0
    for packed_counts in pieces["counts"]:
        if num_buffered > 2 * NGRAMS_PER_PARTITION:
            pending = [GramCounts.merged(pending)]
            num_buffered = 0
        pending.append(GramCounts.unpacked(packed_counts))
        num_buffered += len(pending[-1].counts)
    return pieces.select(["model", "part"])[:1].append_column(
        "counts", [[GramCounts.merged(pending).packed()]]
    )


def _merge_partial_sums(shares: pa.Table) -> pa.Table:
    """Return ownership flags followed by global sums for each partition's keys. A key's first partition owns it."""
    shares = shares.sort_by("part")
    keys, *columns = zip(
        *(
            (deltas.cumsum(), *map(_downcast_counts, rest))
            for deltas, *rest in map(unpack, shares["sums"])
        )
    )
    offsets, keys = sizes_to_offsets(
        [len(partition_keys) for partition_keys in keys]
    ), np.concatenate(keys)
    distinct_keys, key_indices = distinct_hashes(keys)
    sums = [
        _downcast_counts(np.bincount(key_indices, np.concatenate(column)))
        for column in columns
    ]
    is_new = np.ones(len(distinct_keys), bool)
    packed_sums = []
    for idx in np.split(key_indices, offsets[1:-1]):
        packed_sums.append(pack(is_new[idx], *(column[idx] for column in sums)))
        is_new[idx] = False
    return shares.drop_columns("sums").append_column("sums", [packed_sums])


def _assemble_partition(counts: pa.Table, sums: pa.Table) -> pa.Table:
    """Build a partition's row from its counts, its sums in key order, and its contribution to each order's tally."""
    levels = GramCounts.unpacked(counts["counts"][0]).levels(counts["model"][0].as_py())
    columns = [
        np.concatenate(chunks)
        for chunks in zip(*map(unpack, sums.sort_by("range")["sums"]))
    ]
    is_owner, *follower_counts, excess = columns
    counts_by_order = [
        excess[(is_owner > 0) & (sum(follower_counts) == 0)],
        *(level.counts for level in levels[1:]),
    ]
    tallies = [
        [
            c.sum(),
            *np.bincount(np.minimum(c, _TALLY_SIZE - 1), minlength=_TALLY_SIZE)[1:],
        ]
        for c in counts_by_order
    ]
    partition = counts.select(["model", "counts"]).append_column(
        "sums", [[pack(*columns)]]
    )
    return partition.append_column("tallies", [[np.ravel(tallies)]])


def _cross_partition_keys(
    levels: list[NgramLevel],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted cross-partition aggregation keys and, for each order, the index of each n-gram's key.

    The key is the hash of the n-gram's context. A unigram uses its own hash, inverted because it may also be a context.
    """
    keys_by_order = [~levels[0].codes, *(level.contexts for level in levels[1:])]
    keys, key_indices = distinct_hashes(np.concatenate(keys_by_order))
    return keys, np.split(
        key_indices,
        sizes_to_offsets([len(level_keys) for level_keys in keys_by_order])[1:-1],
    )


def _interpolate_probabilities(
    counts: np.ndarray,
    discount: np.ndarray,
    backoff: np.ndarray | float,
    context_total: np.ndarray | int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interpolated n-gram probabilities and their fixed-point log gains over backing off."""
    discounted = counts - discount[np.minimum(counts, 3) - 1]
    return (discounted + backoff) / context_total, _to_fixed_point(
        np.log1p(discounted / backoff)
    )


def _batch_slices(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _WEIGHT_BATCH_SIZE)
        for start in range(0, count, _WEIGHT_BATCH_SIZE)
    )


def _count_distinct_ngrams(ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
    """Return one position and the occurrence count for each distinct highest-order n-gram used in training."""
    valid_positions = np.flatnonzero(
        (ngrams.tokens[0] != BEGIN) & (ngrams.tokens[0] != UNKNOWN)
    )
    hashes, sort_idx = sorted_hashes(ngrams.codes[-1][valid_positions])
    starts = run_starts(hashes)
    return valid_positions[sort_idx[starts]], np.diff(starts, append=len(hashes))


def _get_ngram_hasher(order: int) -> NgramHasher:
    if order < 2:
        raise ValueError("The order is at least 2.")
    return NgramHasher(Vocabulary(), order)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max())))


def _to_fixed_point(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * UNITS_PER_NAT).astype(np.int64)
