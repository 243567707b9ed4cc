"""Tests for large-group operators, with low limits so small inputs exercise skew handling."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    first,
    lag,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from logtally.operators.components import connected_components
from logtally.operators.ordered import with_neighbours, with_next_match
from logtally.operators.pagerank import pagerank
from logtally.operators.similarity import SimilarityThreshold, cluster_similar_items
from tests.support import assert_same_rows, reference_pagerank


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half the rows share a key and half of those share a time."""
    rng = Random(0)
    keys = [rng.choice(("hot", f"key{rng.randrange(40)}")) for _ in range(1500)]
    rows = [
        (key, rng.choice((7, rng.randint(-50, 50))), n) for n, key in enumerate(keys)
    ]
    df = spark.createDataFrame(rows, "key string, time long, id long")
    return df.withColumn("note", when(col("id") % 97 == 0, "match"))


@pytest.fixture
def tiny_arrow_batches(spark):
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "4")
    yield
    spark.conf.unset(config_key)


@pytest.mark.parametrize(
    ("keys", "block_rows"), [(["key"], 10**9), (["key"], 9), ([], 50)]
)
def test_neighbours_match_window_lag_and_lead(skewed, keys, block_rows):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected = skewed.select(
        "id", row_number().over(window), lag("id").over(window), lead("id").over(window)
    )
    result = with_neighbours(skewed, keys, ["time", "id"], block_rows)
    assert_same_rows(
        result.select("id", "position", "previous.id", "following.id"), expected
    )


@pytest.mark.parametrize("block_rows", [10**9, 9])
def test_next_match_skips_blocks_without_matches(skewed, block_rows):
    is_match = col("note").isNotNull()
    window = Window.partitionBy("key").orderBy("time", "id")
    lookahead = window.rowsBetween(1, Window.unboundedFollowing)
    expected = skewed.select(
        "id", first(when(is_match, col("id")), True).over(lookahead)
    )
    result = with_next_match(skewed, ["key"], ["time", "id"], is_match, block_rows)
    assert_same_rows(result.select("id", "next_match.id"), expected)


def test_hot_key_with_tied_times_is_split_across_partitions(spark, skewed):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    try:
        result = with_neighbours(
            skewed.filter("key = 'hot' AND time = 7"), ["key"], ["time", "id"], 9
        )
        partitions = (
            result.groupBy(spark_partition_id())
            .agg(count("previous").alias("rows"))
            .collect()
        )
    finally:
        spark.conf.unset(config_key)
    assert max(part.rows for part in partitions) < 0.6 * sum(
        part.rows for part in partitions
    )


@pytest.mark.usefixtures("tiny_arrow_batches")
def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(0)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((350, leaf) for leaf in range(300, 400)),
        (500, 500),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    rng.shuffle(edges)
    components = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_same_rows(components, reference_connected_components(edges))


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "one string, other string")
    ).isEmpty()


@pytest.mark.parametrize("crowded_list", [1000, 4])
def test_similarity_clusters_match_all_pairs_comparison(spark, crowded_list):
    rng = Random(1)
    patterns = [rng.sample(range(40), rng.randint(2, 9)) for _ in range(8)]
    token_sets = {
        f"host{i}": {
            *(
                token
                for token in rng.choice(patterns[:1] * 4 + patterns)
                if rng.random() < 0.85
            ),
            *rng.sample(range(40), rng.randrange(4)),
            99,
        }
        for i in range(250)
    }
    for size in range(3, 80):
        tokens = range(100 * size, 101 * size)
        token_sets[f"whole{size}"], token_sets[f"part{size}"] = set(tokens), set(
            tokens[2 * size // 5 :]
        )
    similar_pairs = [
        (a, b)
        for a, b in combinations(token_sets, 2)
        if len(token_sets[a] & token_sets[b]) * 5
        >= 3 * max(5, len(token_sets[a] | token_sets[b]))
    ]
    memberships = [
        (item, token) for item, tokens in token_sets.items() for token in tokens
    ]
    clusters = cluster_similar_items(
        spark.createDataFrame(memberships), SimilarityThreshold(3, 60), crowded_list
    )
    assert_same_rows(clusters, reference_connected_components(similar_pairs))


def test_pagerank_matches_reference_implementation(spark):
    rng = Random(0)
    edges = []
    for graph, size in (("large", 30), ("small", 4), ("single", 1)):
        nodes = [f"/{i}" for i in range(size)]
        pairs = {tuple(rng.sample(nodes, 2)) for _ in range(size - 1)}
        edges += [(graph, node, None, 1) for node in nodes]
        edges += [(graph, *pair, rng.randint(1, 5)) for pair in sorted(pairs)]
    edges_df = spark.createDataFrame(
        edges, "graph string, node string, target string, weight long"
    )
    assert_same_rows(pagerank(edges_df, 4, 0.85), reference_pagerank(edges, 4))
