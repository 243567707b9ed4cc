"""Weighted PageRank over many independent graphs of very different sizes.

All graphs are iterated together using joins on numeric node IDs, so even the largest is distributed
across the cluster. Scores are partially aggregated before each shuffle to avoid skew from
high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, zeroifnull

from logtally.functions.columns import alias_columns, sum_if
from logtally.storage import materialize, release


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` per ``graph`` and ``node``; each graph's scores sum to 1.

    ``edges`` has the string columns ``graph``, ``node`` and ``target`` and a positive ``weight``.
    Every node must appear in ``node``, with a null target if necessary. A sink node (one with no
    outgoing edges) distributes its score uniformly across its graph.
    """
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy("graph", "node")
        .agg(sum_if(col("target").isNotNull(), "weight").alias("outgoing"))
        .withColumn("id", monotonically_increasing_id())
    )
    normalized_edges = materialize(_normalize_edges(edges, nodes))
    node_counts = nodes.groupBy("graph").count()
    initial_cols = alias_columns(
        {"is_sink": col("outgoing") == 0, "score": 1 / col("count")}
    )
    scores = materialize(
        nodes.join(node_counts, "graph").select("id", "graph", *initial_cols)
    )
    for _ in range(iterations):
        previous_scores = scores
        scores = materialize(_next_scores(scores, normalized_edges, damping))
        release(previous_scores)
    release(edges, normalized_edges)
    return nodes.join(scores.select("id", "score"), "id").select(
        "graph", "node", "score"
    )


def _normalize_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute ``share``, the transition probability from node ``id`` to ``target_id``."""
    targets = nodes.select("graph", "node", "id").toDF("graph", "target", "target_id")
    return (
        edges.join(nodes, ["graph", "node"])
        .join(targets, ["graph", "target"])
        .select("id", "target_id", (col("weight") / col("outgoing")).alias("share"))
    )


def _next_scores(
    scores: DataFrame, normalized_edges: DataFrame, damping: float
) -> DataFrame:
    base_score = (1 - damping + damping * sum_if(col("is_sink"), "score")) / count("*")
    base_scores = scores.groupBy("graph").agg(base_score.alias("base"))
    contributions = (
        normalized_edges.join(scores, "id")
        .groupBy(col("target_id").alias("id"))
        .agg(F.sum(col("score") * col("share")).alias("received"))
    )
    score = col("base") + damping * zeroifnull("received")
    return (
        scores.join(contributions, "id", "left")
        .join(base_scores, "graph")
        .select("id", "graph", "is_sink", score.alias("score"))
    )
