"""Graph algorithms whose iteration count grows only logarithmically with path length.

Each iteration is materialized, which truncates the lineage and limits recomputation after executor loss to one pass.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.operators.joins import lookup_join
from pricebook.workspace import materialize

_JUMPS_PER_PASS = 3
_MAX_NODES_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``edges`` is undirected and has two columns of the same type. This is the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A node's
    neighbours are only aggregated to their minimum, never collected, so high-degree nodes are safe.
    """
    edges = edges.toDF("node", "root").filter("node <> root")
    while True:
        edges = materialize(
            _compress_paths_within_partitions(edges.distinct()), "links"
        )
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, root)"
        )
        node_stats = symmetric_edges.groupBy("node").agg(
            F.least("node", F.min("root")).alias("smallest"),
            F.count("*").alias("degree"),
        )
        if node_stats.filter("smallest < node AND degree > 1").isEmpty():
            return edges
        large_stars = lookup_join(edges.toDF("larger", "node"), node_stats, ["node"])
        edges = _small_stars(
            large_stars.selectExpr("larger AS node", "smallest AS root")
        )


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of those neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return lookup_join(edges, min_roots, ["node"]).selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _compress_paths_within_partitions(edges: DataFrame) -> DataFrame:
    """Run union-find within each partition to connect every node directly to its smallest reachable node.

    Like a combiner, this only saves iterations and does not affect the result. Memory usage is bounded.
    """

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(node):
            while node in parents:
                parent = parents[node]
                parents[node] = parents.get(parent, parent)
                node = parent
            return node

        def build_edge_batch(schema: pa.Schema) -> pa.RecordBatch:
            return pa.record_batch(
                [list(parents), [find_root(node) for node in parents]], schema=schema
            )

        for batch in batches:
            for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                smaller, larger = sorted(map(find_root, edge))
                if smaller != larger:
                    parents[larger] = smaller
            if len(parents) > _MAX_NODES_IN_MEMORY:
                yield build_edge_batch(batch.schema)
                parents.clear()
        if parents:
            yield build_edge_batch(batch.schema)

    return edges.mapInArrow(compress_paths, edges.schema)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Find the terminal node of each chain of ``(node, next)`` edges by pointer jumping.

    Returns ``(node, next, last, hops)``. The graph must be acyclic, with at most one outgoing edge per node.
    """
    paths = edges.toDF("node", "next").selectExpr(
        "*", "next AS last", "1 AS hops", "false AS arrived"
    )
    while True:
        paths = materialize(paths, "paths")
        if paths.filter("NOT arrived").isEmpty():
            return paths.drop("arrived")
        path_lookup = paths.selectExpr(
            "node AS last", "struct(last, hops, arrived) AS onward"
        )
        for _ in range(_JUMPS_PER_PASS):
            paths = lookup_join(paths, path_lookup, ["last"]).selectExpr(
                "node",
                "next",
                "coalesce(onward.last, last) AS last",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.arrived, true) AS arrived",
            )
