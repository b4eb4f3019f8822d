"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents with identical word sequences are deduplicated first. Those that share an LSH bucket become candidate
pairs. Signatures are compared batch by batch, and a pair is pruned as soon as its posterior rules out the threshold.
The remaining pairs form candidate clusters. Only their texts are fetched, once each, and every edge is verified
against the full shingle sets.

A widely quoted passage creates hot buckets of dissimilar documents. Documents with enough rare shingles are removed
from those buckets and regrouped by rare shingle instead (prefix filtering), with no loss of recall.
"""

from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.llm.batches import (
    Batches,
    limit_buffer_sizes,
    count_items,
    broadcast_object,
    split_batches,
)
from pricebook.llm.documents import (
    KEY,
    key,
    might_contain_doc_id,
    utf8,
    exclude_documents,
)
from pricebook.llm.linking import link_within_groups
from pricebook.llm.minhash import (
    SKETCH_SCHEMA,
    ExactTest,
    SignatureTest,
    SimilarityConfig,
    hashed_shingles,
    rare_prefix,
    compute_sketches,
)
from pricebook.operators.joins import lookup_join
from pricebook.workspace import materialize

# Approximate number of documents per tile. Verification tiles hold fewer if documents have more shingles than usual.
TILE_SIZE = 2048
_TYPICAL_SHINGLE_COUNT = 256
# A bucket is hot, and a shingle is common, when its document count exceeds this fraction of the tile size.
_HOT_BUCKET_FRACTION = 1 / 8
# Caps the broadcast size. The choice of common shingles affects performance only, never the result.
_MAX_COMMON_SHINGLES = 2_000_000
_PREFIX_SCHEMA = "node long, buckets array<long>, all_rare boolean"


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that document is kept.
    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms one shingle.
    ``tile_size`` limits the work per task and does not affect recall.

    Rows with null text, no words or a null id are never matched and are always kept. A null id yields a null
    ``component_id``. Rows that share an id are all returned, and a match with any of them is a match with that id.
    """
    return _find_components(docs, similarity, tile_size).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Drop near duplicates, retaining all rows of the id that ``find_near_duplicates`` keeps for each component."""
    return exclude_documents(
        docs, _find_components(docs, similarity, tile_size).where("NOT kept")
    )


def _find_components(
    docs: DataFrame, similarity: SimilarityConfig, tile_size: int
) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            yield pa.record_batch(
                {name: batch[name] for name in KEY}
                | compute_sketches(batch["text"].to_pylist(), similarity)
            )

    limit_buffer_sizes(docs.sparkSession)
    texts = docs.select(*key(), utf8())
    sketches = materialize(
        texts.mapInArrow(
            sketch_batches, f"doc_id long, text_hash long, {SKETCH_SCHEMA}"
        ),
        "sketches",
    )
    is_linkable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    canonical = F.min_by(
        F.struct(F.col("doc_id").alias("node"), *sketches.columns[1:]), "doc_id"
    )
    unique_sketches = materialize(
        sketches.where(is_linkable)
        .groupBy("digest")
        .agg(canonical.alias("it"))
        .select("it.*"),
        "texts",
    )

    candidates = _split_hot_buckets(
        _find_candidate_buckets(unique_sketches),
        texts,
        similarity,
        tile_size * _HOT_BUCKET_FRACTION,
    )
    signature_test = partial(SignatureTest, least_matches=similarity.least_matches())
    clusters = link_within_groups(
        candidates,
        unique_sketches.select("node", "signature"),
        signature_test,
        tile_size,
    )
    roots = _verify_candidates(clusters, unique_sketches, texts, similarity, tile_size)
    roots_by_digest = lookup_join(
        unique_sketches.select("digest", "node"), roots, ["node"]
    )
    component_id = F.when(is_linkable, F.coalesce("root", "node")).otherwise(
        F.col("doc_id")
    )
    return lookup_join(sketches, roots_by_digest, ["digest"]).select(
        *KEY,
        "n_shingles",
        component_id.alias("component_id"),
        F.equal_null("doc_id", component_id).alias("kept"),
    )


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``group, node, weight`` for each member of a multi-node bucket, with the bucket size as ``count``."""
    members = nodes.select(F.explode("buckets").alias("group"), "node")
    candidates = lookup_join(
        members, members.groupBy("group").count().where("count > 1"), ["group"], "inner"
    )
    return materialize(candidates, "buckets").withColumn("weight", F.lit(1))


def _split_hot_buckets(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    hot_threshold: float,
) -> DataFrame:
    """Split hot buckets by prefix filtering, preserving every similar pair that shares a bucket in ``members``.

    If either of two similar documents has an entirely rare prefix, they must share one of its shingles. Only
    documents made up almost entirely of common shingles therefore need to stay in a hot bucket.
    """
    hot_members = members.where(F.col("count") > hot_threshold)
    if hot_members.isEmpty():
        return members
    hot_ids = materialize(hot_members.selectExpr("node AS doc_id").distinct(), "crowd")
    texts = materialize(
        texts.where(might_contain_doc_id(hot_ids)).join(hot_ids, "doc_id", "left_semi"),
        "crowd",
    )
    doc_freqs = count_items(
        texts,
        lambda batch: np.concatenate(
            hashed_shingles(batch["text"].to_pylist(), similarity)
        ),
    )
    top_shingles = (
        doc_freqs.where(F.col("count") > hot_threshold)
        .orderBy(F.desc("count"), "item")
        .limit(_MAX_COMMON_SHINGLES)
    )
    common_shingles_bc = broadcast_object(
        texts.sparkSession,
        pd.Index(top_shingles.select("item").toArrow()[0].to_numpy()),
    )

    def compute_prefixes(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingle_sets = hashed_shingles(batch["text"].to_pylist(), similarity)
            rare_prefixes, all_rare = zip(
                *(
                    rare_prefix(shingles, common_shingles_bc.value, similarity)
                    for shingles in shingle_sets
                )
            )
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "buckets": list(rare_prefixes),
                    "all_rare": list(all_rare),
                }
            )

    prefixes = materialize(
        texts.mapInArrow(compute_prefixes, _PREFIX_SCHEMA), "prefixes"
    )
    remaining_hot = hot_members.join(
        prefixes.where("NOT all_rare"), "node", "left_semi"
    )
    bucket_dfs = (
        members.where(F.col("count") <= hot_threshold),
        remaining_hot,
        _find_candidate_buckets(prefixes),
    )
    return materialize(reduce(DataFrame.unionByName, bucket_dfs), "buckets")


def _verify_candidates(
    clusters: DataFrame,
    unique_sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_size: int,
) -> DataFrame:
    """Verify pairs in each cluster by exact Jaccard similarity and return the components as ``(node, root)``."""
    nodes = clusters.selectExpr(
        "stack(2, root, node, root, root) AS (group, node)"
    ).distinct()
    weight = F.greatest("n_shingles", F.lit(_TYPICAL_SHINGLE_COUNT)).alias("weight")
    members = materialize(
        nodes.join(
            unique_sketches.select("node", "text_hash", "signature", weight), "node"
        ),
        "families",
    )
    candidates = members.selectExpr("node AS doc_id", "text_hash", "signature")
    candidate_texts = lookup_join(
        texts.where(might_contain_doc_id(candidates)), candidates, KEY, "inner"
    ).dropDuplicates(KEY)
    candidate_texts = materialize(
        candidate_texts.selectExpr("doc_id AS node", "signature", "text"), "evidence"
    )
    exact_test = partial(
        ExactTest, least_matches=similarity.least_matches(), similarity=similarity
    )
    return link_within_groups(
        members.select("group", "node", "weight"),
        candidate_texts,
        exact_test,
        tile_size * _TYPICAL_SHINGLE_COUNT,
    )
