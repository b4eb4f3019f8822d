"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its document fingerprints into runs. In each round, groups of ``fan_in`` partitions (the
``team`` column) exchange and merge their runs, keeping one entry per text with its minimum id and count. Groups
grow as in a binomial tree, but are range-partitioned by digest (the ``part`` column). As a result, no merge is
larger than a partition, and a text takes one entry per run regardless of how many duplicates it has.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.batches import Batches, run_starts
from pricebook.llm.documents import (
    KEY,
    key,
    might_contain_doc_id,
    packed,
    text_or_empty,
    join_annotations,
)
from pricebook.operators.joins import lookup_join
from pricebook.workspace import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_DIGEST_BYTES, _FINGERPRINT_BYTES = 32, 44
_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", f"S{_FINGERPRINT_BYTES}"),
        ("keep_id", "<i8"),
        ("group_size", "<i8"),
    ]
)
_RUN_SCHEMA = "team long, part long, run binary"
_ENTRIES_PER_MERGE = 500_000


class DigestCollision(RuntimeError):
    """Raised when two different texts have the same fingerprint."""


def find_exact_duplicates(
    docs: DataFrame, *, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest`` for each row. Each duplicate group keeps its smallest id.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space;
    ``digest`` is the SHA-256 of the normalised text. Each merge verifies matching digests using the length and a
    second, independent hash. With ``compare_texts``, duplicates are also compared byte for byte at the end, and
    a mismatch raises ``DigestCollision``.

    Null text is treated as empty. A row with a null id forms its own group. Rows that share an id are each
    returned and counted, and identical rows get the same result.
    """
    return _group_duplicates(docs, fan_in, compare_texts).drop("text_hash")


def drop_exact_duplicates(
    docs: DataFrame, *, fan_in: int = 8, compare_texts: bool = True
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, deduplicating any repeated kept rows."""
    duplicates_df = _group_duplicates(docs, fan_in, compare_texts).filter(
        "group_size > 1"
    )
    annotated_df = join_annotations(
        packed(docs), duplicates_df.select(*KEY, "kept", "digest").distinct()
    )
    canonical_df = annotated_df.filter("kept").dropDuplicates(["doc_id", "digest"])
    return annotated_df.filter("kept IS NULL").unionByName(canonical_df).select("row.*")


def _normalise_text() -> Column:
    return F.regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
        "text"
    )


def _fingerprint(text: str) -> Column:
    length = F.lpad(F.hex(F.octet_length(text)), 8, "0")
    checksum = F.lpad(F.hex(F.xxhash64(text)), 16, "0")
    return F.unhex(F.concat(F.sha2(text, 256), length, checksum)).alias("fingerprint")


def _group_duplicates(docs: DataFrame, fan_in: int, compare_texts: bool) -> DataFrame:
    if fan_in < 2:
        raise ValueError("A merge takes at least two runs.")
    texts_df = docs.select(*key(), _normalise_text())
    fingerprints_df = materialize(
        texts_df.select(
            *KEY, _fingerprint("text"), F.spark_partition_id().alias("team")
        ),
        "digests",
    )
    has_id = F.isnotnull("doc_id")
    grouped_df = lookup_join(
        fingerprints_df,
        _tree_aggregate_fingerprints(fingerprints_df.filter(has_id), fan_in),
        ["fingerprint"],
    ).select(
        *KEY,
        F.when(has_id, F.col("keep_id")).alias("keep_id"),
        F.when(has_id, F.col("group_size")).otherwise(1).alias("group_size"),
        (~has_id | (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
        F.substring("fingerprint", 1, _DIGEST_BYTES).alias("digest"),
    )
    if compare_texts:
        grouped_df = materialize(grouped_df, "copies")
        texts_df = (
            docs.filter(might_contain_doc_id(grouped_df.filter("group_size > 1")))
            .select(_normalise_text())
            .distinct()
        )
        if (
            num_collisions := texts_df.groupBy(_fingerprint("text"))
            .count()
            .filter("count > 1")
            .count()
        ):
            raise DigestCollision(
                f"{num_collisions} fingerprints belong to more than one text."
            )
    return grouped_df


def _tree_aggregate_fingerprints(fingerprints_df: DataFrame, fan_in: int) -> DataFrame:
    """Return ``fingerprint, keep_id, group_size`` for each distinct fingerprint."""
    num_entries, num_groups = fingerprints_df.agg(
        F.count("*"), F.zeroifnull(F.max("team")) + 1
    ).first()
    num_merges = max(num_groups, math.ceil(num_entries / _ENTRIES_PER_MERGE))
    parts_by_round = []
    while num_groups > 1 or not parts_by_round:
        num_groups = math.ceil(num_groups / fan_in)
        parts_by_round.append(math.ceil(num_merges / num_groups))
    leaves_df = fingerprints_df.select("team", "fingerprint", "doc_id")
    runs_df = leaves_df.mapInArrow(
        partial(_build_initial_runs, fan_in=fan_in, parts=parts_by_round[0]),
        _RUN_SCHEMA,
    )
    for parts in parts_by_round[1:]:
        runs_df = _shuffle_and_merge_runs(runs_df, fan_in, parts)
    return runs_df.groupBy("team", "part").applyInArrow(
        _runs_to_group_table, "fingerprint binary, keep_id long, group_size long"
    )


def _build_initial_runs(batches: Batches, fan_in: int, parts: int) -> Batches:
    for batch in batches:
        entries = np.ones(len(batch), _ENTRY_DTYPE)
        partition_ids = batch["team"].to_numpy()
        entries["fingerprint"] = batch["fingerprint"].to_numpy(zero_copy_only=False)
        entries["keep_id"] = batch["doc_id"].to_numpy()
        for partition_id in np.unique(partition_ids).tolist():
            yield from _dealt(
                _merge_runs([entries[partition_ids == partition_id]]),
                partition_id // fan_in,
                parts,
            ).to_batches()


def _shuffle_and_merge_runs(runs_df: DataFrame, fan_in: int, parts: int) -> DataFrame:
    def merge(received: pa.Table) -> pa.Table:
        return _dealt(
            _merge_runs(_deserialise_runs(received)),
            received["team"][0].as_py() // fan_in,
            parts,
        )

    return runs_df.groupBy("team", "part").applyInArrow(merge, _RUN_SCHEMA)


def _runs_to_group_table(received: pa.Table) -> pa.Table:
    run = _merge_runs(_deserialise_runs(received))
    fingerprints = pa.array(
        np.ascontiguousarray(run["fingerprint"]), pa.binary(_FINGERPRINT_BYTES)
    )
    return pa.table(
        [
            fingerprints.cast(pa.binary()),
            run["keep_id"].copy(),
            run["group_size"].copy(),
        ],
        _ENTRY_DTYPE.names,
    )


def _deserialise_runs(received: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(run, _ENTRY_DTYPE) for run in received["run"].to_pylist()]


def _merge_runs(runs: list[np.ndarray]) -> np.ndarray:
    """Merge runs into one sorted run with one entry per fingerprint. NumPy's stable sort exploits presorted runs."""
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["fingerprint"], kind="stable")]
    group_starts = run_starts(entries["fingerprint"])
    merged = entries[group_starts]
    merged["keep_id"] = np.minimum.reduceat(entries["keep_id"], group_starts)
    merged["group_size"] = np.add.reduceat(entries["group_size"], group_starts)
    return merged


def _dealt(run: np.ndarray, team: int, parts: int) -> pa.Table:
    """Partition a sorted run into ``parts`` equal digest ranges for its next merge group, ``team``."""
    part_ids = (
        run["fingerprint"].astype("S4").view(">u4").astype(np.int64) * parts
    ) >> 32
    part_starts = run_starts(part_ids)
    segments = [
        run[start:end].tobytes() for start, end in pairwise([*part_starts, len(run)])
    ]
    return pa.table(
        {
            "team": np.full(len(part_starts), team),
            "part": part_ids[part_starts],
            "run": segments,
        }
    )
