"""Find connected components under a pairwise predicate within groups of any size, without enumerating all pairs.

Members are compared in *tiles* of bounded weight. Within a tile, each member is compared only with those it is not
yet connected to, so a tile of mutual near-duplicates needs one comparison per member. A group within the weight
limit forms a single tile. Larger groups take two passes:

1. Randomly hash-partition the group into tiles twice, which connects most of any large cluster.
2. Compare members outside the largest component with all other members, block by block. No link is missed, and only
   members of a large group that match nothing else in it incur more than a constant cost.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.llm.batches import (
    Batches,
    offsets_to_segment_ids,
    run_starts,
    split_batches,
    rebatch_by_key,
)
from pricebook.operators.graphs import connected_components
from pricebook.operators.joins import lookup_join
from pricebook.workspace import materialize

# Takes the left and right row indices of candidate pairs and returns the indices of the pairs that match.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]


def link_within_groups(
    members_df: DataFrame,
    features_df: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], PairTest],
    tile_weight: int,
) -> DataFrame:
    """Return ``(node, root)`` for each node connected to a smaller one, where ``root`` is the component's minimum.

    ``members_df`` is a materialized table of ``group, node, weight``. ``features_df`` holds ``node`` and the binary
    columns, largest last, from which ``make_predicate`` builds the pairwise predicate for a batch of rows.
    """

    def find_edges(assignments_df: DataFrame) -> DataFrame:
        tiles_df = lookup_join(
            assignments_df, features_df, ["node"], "inner"
        ).repartition("tile")
        largest_col = features_df.columns[-1]

        def link_batches(batches: Batches) -> Batches:
            return (
                _link_tiles(batch, make_predicate(batch))
                for batch in rebatch_by_key(split_batches(batches, largest_col), "tile")
            )

        return tiles_df.sortWithinPartitions("tile", "inside", "node").mapInArrow(
            link_batches, "node long, root long"
        )

    tile_counts_df = members_df.groupBy("group").agg(
        F.ceil(F.sum("weight") / tile_weight).alias("tiles")
    )
    large_groups_df = materialize(tile_counts_df.filter("tiles > 1"), "large-groups")
    if large_groups_df.isEmpty():
        return connected_components(
            find_edges(_assign_initial_tiles(members_df.withColumn("tiles", F.lit(1))))
        )
    components_df = connected_components(
        find_edges(
            _assign_initial_tiles(lookup_join(members_df, large_groups_df, ["group"]))
        )
    )
    labelled_df = lookup_join(
        lookup_join(members_df, large_groups_df, ["group"], "left_semi"),
        components_df,
        ["node"],
    )
    labelled_df = materialize(
        labelled_df.selectExpr(
            "group", "node", "weight", "coalesce(root, node) AS label"
        ),
        "labelled",
    )
    assignments_df = materialize(
        _assign_remaining_tiles(labelled_df, tile_weight), "seats"
    )
    return (
        components_df
        if assignments_df.isEmpty()
        else connected_components(components_df.union(find_edges(assignments_df)))
    )


def _hash_bucket(num_buckets_col: str, salt: int) -> Column:
    return F.pmod(F.xxhash64("group", "node", F.lit(salt)), F.col(num_buckets_col))


def _assign_initial_tiles(members_df: DataFrame) -> DataFrame:
    salted_tiles = F.array(
        *(
            F.xxhash64("group", F.lit(salt), _hash_bucket("tiles", salt))
            for salt in (0, 1)
        )
    )
    tiles = F.when(F.col("tiles") > 1, salted_tiles).otherwise(F.array("group"))
    return members_df.select(
        F.explode(tiles).alias("tile"),
        "node",
        F.col("node").alias("label"),
        F.lit(False).alias("inside"),
    )


def _assign_remaining_tiles(members_df: DataFrame, tile_weight: int) -> DataFrame:
    """Assign a tile to each pair of blocks in a group, unless both are ``inside`` its largest component."""
    layouts_df = (
        members_df.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "label")).getField("label").alias("largest"),
            F.ceil(F.max("weight") / tile_weight).alias("inner_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / tile_weight).alias(
                "outer_blocks"
            ),
        )
        .filter("outer_blocks > 0")
    )
    in_largest = F.col("label") == F.col("largest")
    outer_blocks = F.col("outer_blocks")
    block = F.when(
        in_largest, outer_blocks + _hash_bucket("inner_blocks", 2)
    ).otherwise(_hash_bucket("outer_blocks", 2))
    partner_blocks = F.sequence(
        F.lit(0),
        outer_blocks - 1 + F.when(in_largest, 0).otherwise(F.col("inner_blocks")),
    )
    tile = F.xxhash64(
        "group", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        lookup_join(members_df, layouts_df, ["group"], "inner")
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .filter("block <> partner")
        .select(tile.alias("tile"), "node", "label", in_largest.alias("inside"))
    )


def _link_tiles(batch: pa.RecordBatch, predicate: PairTest) -> pa.RecordBatch:
    """Link each label to the smallest connected label in its tile, using union-find vectorised across all tiles."""
    tiles = batch["tile"].to_numpy()
    labels = batch["label"].to_numpy()
    tile_indices = offsets_to_segment_ids(np.append(run_starts(tiles), len(batch)))
    _, first_rows, components = np.unique(
        tile_indices * len(batch) + np.unique(labels, return_inverse=True)[1],
        return_index=True,
        return_inverse=True,
    )
    parents = np.arange(len(first_rows))
    pending = np.arange(len(batch))
    while len(pending):
        tile_starts = run_starts(tiles[pending])
        tile_sizes = np.diff(tile_starts, append=len(pending))
        pivots = np.repeat(pending[tile_starts], tile_sizes)
        candidates = np.flatnonzero(components[pivots] != components[pending])
        matched = candidates[predicate(pivots[candidates], pending[candidates])]
        parents[components[pending[matched]]] = components[pivots[matched]]
        components[pending] = parents[components[pending]]
        is_unresolved = np.repeat(
            np.logical_or.reduceat(
                components[pivots] != components[pending], tile_starts
            ),
            tile_sizes,
        )
        pending = pending[is_unresolved & (pending != pivots)]

    while (parents != parents[parents]).any():
        parents = parents[parents]
    nodes = labels[first_rows]
    min_labels = labels[first_rows]
    np.minimum.at(min_labels, parents, nodes)
    return pa.record_batch({"node": nodes, "root": min_labels[parents]}).filter(
        nodes != min_labels[parents]
    )
