"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.operators.lookup import Lookup
from cabstand.scratch import materialize, materialize_with_metric

MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES, seed: int = 0
) -> DataFrame:
    """Return each ``node`` and its ``component`` ID, given edges between long IDs ``a`` and ``b``.

    Every node with an edge to another node is included. Random-mate contraction shrinks the graph
    until it fits in a single task: nodes are hashed to heads or tails, and each tail merges into
    an adjacent head. Each round removes about a quarter of the nodes or more, on both path and
    star graphs.
    """
    edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges, edge_count = materialize_with_metric(edges, F.count("*"))
    if edge_count <= max_local_edges:
        return materialize(
            edges.coalesce(1).mapInArrow(
                _compute_local_components, "node long, component long"
            )
        )

    merge_map = materialize(
        symmetrize_edges(edges)
        .filter(f"xxhash64(a, {seed}) < 0 AND xxhash64(b, {seed}) >= 0")
        .groupBy(F.col("a").alias("node"))
        .agg(F.min("b").alias("component"))
    )
    components = connected_components(
        relabel(edges, merge_map, "a", "b"), max_local_edges, seed + 1
    )
    merged_nodes = merge_map.unionByName(
        merge_map.withColumn("node", F.col("component"))
    )
    return materialize(
        relabel(merged_nodes, components, "component")
        .unionByName(components)
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions."""
    return edges.unionByName(edges.withColumns({"a": F.col("b"), "b": F.col("a")}))


def relabel(df: DataFrame, components: DataFrame, *columns: str) -> DataFrame:
    """Replace node IDs in ``columns`` with their component IDs. Unmatched nodes are unchanged."""
    id_lookup = Lookup.stored(
        components.selectExpr("node AS _old", "component AS _new")
    )
    for name in columns:
        joined_df = id_lookup.join_to(
            df.withColumn("_old", F.col(name)), ["_old"], "left"
        )
        df = joined_df.withColumn(name, F.coalesce("_new", name)).select(*df.columns)
    return df


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Find each node's root by pointer jumping, in a forest where roots are their own parents."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def spanning_forest(
    a: np.ndarray, b: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a minimum spanning forest with Boruvka's algorithm.

    Edges must be sorted by ascending weight. Return a mask of the edges in the forest and each
    node's component.
    """
    nodes = np.arange(size)
    component = nodes
    in_forest = np.zeros(len(a), dtype=bool)
    active = np.arange(len(a))
    while len(active := active[component[a[active]] != component[b[active]]]):
        min_edge = np.full(size, len(a))
        np.minimum.at(min_edge, component[a[active]], active)
        np.minimum.at(min_edge, component[b[active]], active)
        to_merge = np.flatnonzero(min_edge < len(a))
        edges = min_edge[to_merge]
        in_forest[edges] = True
        parent = nodes.copy()
        parent[to_merge] = component[a[edges]] + component[b[edges]] - to_merge
        # Two components that select each other form a cycle; break it by making the lower ID the root.
        parent = np.where(parent[parent] == nodes, np.minimum(nodes, parent), parent)
        component = find_roots(parent)[component]
    return in_forest, component


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, (a, b) = np.unique(np.hstack(endpoints), return_inverse=True)
        _, component = spanning_forest(a, b, len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[component]})
