"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the component size, and the edge list never grows. Each node's minimum
neighbour is aggregated and joined back, so a high-degree node is not confined to a single task.
Each iteration also contracts the edges within each Arrow batch, which speeds up convergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    posexplode,
    when,
    zeroifnull,
)

from logtally.storage import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, its component's minimum node.

    Root nodes have no row of their own in the result.
    """
    current_edges = _contract_edges(edges.toDF("node", "root").distinct())
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = _contract_edges(_small_star(_large_star(current_edges)))
        release(previous_edges)
    return current_edges


def with_component(nodes: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add ``component``: the root of the node in ``node_col``, defaulting to the node itself."""
    roots = components.select(
        col("node").alias(node_col), col("root").alias("component")
    )
    return nodes.join(roots, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def with_component_and_size(
    nodes: DataFrame, node_col: str, components: DataFrame
) -> DataFrame:
    """Add ``component`` as in ``with_component``, and its node count as ``component_size``."""
    leaf_counts = components.groupBy("root").count().toDF("component", "leaves")
    members = with_component(nodes, node_col, components).join(
        leaf_counts, "component", "left"
    )
    size = zeroifnull("leaves") + 1
    return members.select(*nodes.columns, "component", size.alias("component_size"))


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.mapInArrow(_contract_batches, edges.schema))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch of edges, linking nodes to their minimum reachable node."""
    for batch in batches:
        parents: dict = {}
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(
                _find_root(parents, endpoint) for endpoint in edge
            )
            if min_root != max_root:
                parents[max_root] = min_root
        nodes = list(parents)
        roots = [_find_root(parents, node) for node in nodes]
        yield pa.record_batch([nodes, roots], schema=batch.schema)


def _find_root(parents: dict, node: str | int) -> str | int:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(source_node, "least")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return degrees.filter((col("side") == 0) & (col("links") > 1)).isEmpty()
