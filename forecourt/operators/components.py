"""Connected components by iterative graph contraction.

Each iteration maps every node to the node with the lowest hash among itself and its neighbors. Edges are relabeled and
self-loops are dropped. The hash seed changes with each iteration, so the graph is expected to shrink by a constant
factor regardless of its topology, and a path of length n takes O(log n) iterations. See Bögeholz, Brand and
Todor, "In-database connected component analysis" (2020).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from forecourt.operators.joins import join_lookup
from forecourt.workspace import materialize, materialize_with_count

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` and its ``component``, given an edge list with string columns ``node`` and ``other``.

    ``component`` is a representative node of the component. Self-loops are ignored. Contraction stops once at most
    ``edges_per_task`` edges remain, and a single task resolves the rest.
    """
    mappings = []
    edges, n_edges = _deduplicate_edges(edges)
    while n_edges > edges_per_task:
        mapping = materialize(_map_to_min_neighbor(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges, n_edges = _deduplicate_edges(
            _relabel_nodes(_relabel_nodes(edges, "node", mapping), "other", mapping)
        )

    components = edges.repartition(1).mapInArrow(
        _run_union_find, "node string, component string"
    )
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and put the smaller endpoint first, then deduplicate, checkpoint and count the edges."""
    normalized = edges.filter("node <> other").selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return materialize_with_count(normalized.distinct())


def _map_to_min_neighbor(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its lowest-hash ``component``. Map-side aggregation avoids skew from high-degree nodes."""
    min_endpoint = least(
        *[
            struct(
                xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("end")
            )
            for endpoint in ("node", "other")
        ]
    )
    candidates = edges.select(
        min_endpoint.alias("offer"), explode(array("node", "other")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["end"].alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component from ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        col("node").alias(node_col), col("component").alias("_target")
    )
    joined = join_lookup(df, targets, [node_col], "left")
    return joined.withColumn(node_col, coalesce("_target", node_col)).drop("_target")


def _run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on the bounded set of edges that remain after contraction."""
    parents = {}

    def find_root(node: str) -> str:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["node"].to_pylist(), batch["other"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": [find_root(node) for node in parents]}
        )
