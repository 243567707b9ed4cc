"""Exact clustering of items by token-set similarity, without an all-pairs comparison.

Two similar sets must share one of their rarest tokens (prefix filtering; Bayardo et al.,
"Scaling Up All Pairs Similarity Search", 2007), and one more for each token that extends those
prefixes (Wang et al., "Can We Beat the Prefix Filtering?", 2012). Small sets are therefore indexed
by triples of their rarest tokens and larger ones by pairs. Combinations far outnumber tokens,
which keeps posting lists short even for a small vocabulary, such as the hours of a month.

Only the connected components are needed, not every edge. When posting lists are long, their items
are first compared with one pivot per list, in linear time, until that stops merging components.
Items in the same component need no further comparison. The remaining pairs are pruned inside the
join by small bitmaps, which produce no false negatives (Sandes et al., "Bitmap Filter", 2020).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from logtally.functions.columns import floor_div, alias_columns, union_all
from logtally.operators.components import connected_components, with_component
from logtally.storage import materialize, release

LONG_POSTING_LIST_SIZE = 256

# Another pivot pass pays off only if the last one pruned at least this fraction of the comparisons.
_MIN_PRUNING_GAIN = 0.25

# Maps the number of tokens in a join key to the maximum size of the smaller set in a pair. Larger
# sets have too many triples or pairs to index.
_MAX_SET_SIZE_BY_WIDTH = {3: 10, 2: 40, 1: 2**31}

_COMPARISONS_PER_TASK = 10**8
_LISTS_PER_TILE = 4
_BITMAP = ("bits_0", "bits_1", "bits_2", "bits_3")


@dataclass(frozen=True)
class SimilarityThreshold:
    """Minimum overlap (``min_shared``) and Jaccard similarity (``min_percent``) for a match."""

    min_shared: int
    min_percent: int

    def __post_init__(self) -> None:
        if self.min_shared < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "sets must share at least one token and 1 to 100 percent of them"
            )

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether sets of these sizes that share ``overlap`` tokens meet the threshold."""
        union = size + other_size - overlap
        return (overlap >= self.min_shared) & (
            overlap * 100 >= union * self.min_percent
        )

    def least_shared(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return greatest(
            floor_div(size * self.min_percent + 99, 100), lit(self.min_shared)
        )


def cluster_similar_items(
    memberships: DataFrame,
    threshold: SimilarityThreshold,
    long_list_size: int = LONG_POSTING_LIST_SIZE,
) -> DataFrame:
    """Cluster items with similar token sets, in the output format of ``connected_components``.

    ``memberships`` has one row for each item and token. An item's tokens must fit in one row.
    """
    sets = materialize(
        _build_token_sets(memberships).filter(col("size") >= threshold.min_shared)
    )
    prefix_index = materialize(_build_prefix_index(sets, threshold))
    components = sets.select(
        col("item").alias("node"), col("item").alias("root")
    ).limit(0)
    cost = float("inf")
    while True:
        postings = materialize(
            _with_posting_list_stats(with_component(prefix_index, "item", components))
        )
        previous_cost = cost
        cost = _count_long_list_comparisons(postings, long_list_size)
        if cost == 0 or cost > (1 - _MIN_PRUNING_GAIN) * previous_cost:
            break
        edges = _verify_candidates(
            _pivot_candidates(postings, seed=cost), sets, threshold
        )
        components = connected_components(
            components.union(_find_duplicate_sets(sets)).union(edges)
        )
        release(postings)
    release(prefix_index)
    num_partitions = (
        cost // _COMPARISONS_PER_TASK
        + sets.sparkSession.sparkContext.defaultParallelism
    )
    candidates = _remaining_candidates(
        postings, threshold, _LISTS_PER_TILE * long_list_size, num_partitions
    )
    return connected_components(
        components.union(_verify_candidates(candidates, sets, threshold))
    )


def _build_token_sets(memberships: DataFrame) -> DataFrame:
    """Return each item's ``size``, its ``tokens`` (rarest first) and a hashed token bitmap."""
    memberships = memberships.toDF("item", "token")
    rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
    bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(F.hash("token"), lit(64))
    )
    word = pmod(xxhash64("token"), lit(len(_BITMAP)))
    bitmap = {
        name: bit_or(when(word == index, bit).otherwise(0))
        for index, name in enumerate(_BITMAP)
    }
    return (
        memberships.join(memberships.groupBy("token").count(), "token")
        .groupBy("item")
        .agg(
            count("*").alias("size"),
            rarest_first.alias("tokens"),
            *alias_columns(bitmap),
        )
    )


def _build_prefix_index(sets: DataFrame, threshold: SimilarityThreshold) -> DataFrame:
    """Build an inverted index keyed by ``token``, the hash of a combination of prefix tokens.

    ``place`` is the number of the set's tokens that the combination skips.
    """
    size, offset = col("size"), col("place")
    min_overlap = threshold.least_shared(size)
    parts, covered_size = [], 0
    for width, max_size in _MAX_SET_SIZE_BY_WIDTH.items():
        if width <= threshold.min_shared:
            postings = sets.filter((size > covered_size) & (min_overlap <= max_size))
            postings = postings.withColumns({"place": lit(0), "token": lit(width)})
            for position in range(width):
                offsets = sequence(offset, (size - min_overlap).cast("int"))
                token = xxhash64("token", get("tokens", offset + position))
                postings = postings.withColumn("place", explode(offsets)).withColumn(
                    "token", token
                )
            parts.append(postings.drop("tokens"))
            covered_size = max_size
    return union_all(parts)


def _with_posting_list_stats(postings: DataFrame) -> DataFrame:
    """Add each posting list's ``length`` and whether an item is ``outside`` its largest component.

    Posting lists that contain only one component are dropped.
    """
    list_stats = (
        postings.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("length"),
            F.max(struct("count", "component")).alias("largest"),
        )
        .filter(col("length") > col("largest.count"))
    )
    is_outside = col("component") != col("largest.component")
    return (
        postings.join(list_stats, "token")
        .withColumn("outside", is_outside)
        .drop("largest")
    )


def _count_long_list_comparisons(postings: DataFrame, long_list_size: int) -> int:
    """Count the comparisons still required by long posting lists."""
    long_list_postings = postings.filter(
        col("outside") & (col("length") > long_list_size)
    )
    return long_list_postings.agg(F.sum("length")).first()[0] or 0


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    representatives = sets.groupBy("tokens").agg(F.min("item").alias("other"))
    return sets.join(representatives, "tokens").select("item", "other")


def _pivot_candidates(postings: DataFrame, seed: int) -> DataFrame:
    """Pair each item with a pivot sampled by ``seed`` from outside its list's largest component."""
    pivot = min_by("item", xxhash64("item", "token", lit(seed))).alias("other")
    pivots = postings.filter("outside").groupBy("token").agg(pivot)
    return postings.join(pivots, "token").select("item", "other")


def _remaining_candidates(
    postings: DataFrame,
    threshold: SimilarityThreshold,
    tile_size: int,
    num_partitions: int,
) -> DataFrame:
    """Return cross-component pairs that share a posting list and could still meet the threshold.

    Each list is split into tiles, and items outside its largest component are replicated to every
    tile. The planner cannot estimate that fan-out, so a merge hint prevents a broadcast join.
    """
    num_tiles = ceil(col("length") / tile_size)
    tiled = postings.withColumn("tile", pmod(xxhash64("item"), num_tiles))
    replicated = postings.filter("outside").withColumn(
        "tile", explode(sequence(lit(0), num_tiles - 1))
    )
    left, right = (
        df.repartition(num_partitions, "token", "tile").alias(name)
        for name, df in (("one", replicated), ("other", tiled))
    )
    size = col("one.size")
    other_size = col("other.size")
    hamming_distance = sum(
        bit_count(expr(f"one.{name} ^ other.{name}")) for name in _BITMAP
    )
    max_overlap = least(
        size - col("one.place"),
        other_size - col("other.place"),
        shiftright(size + other_size - hamming_distance, 1),
    )
    is_canonical_pair = ~col("other.outside") | (
        col("other.component") < col("one.component")
    )
    return (
        left.join(right.hint("merge"), ["token", "tile"])
        .filter(threshold.holds(max_overlap, size, other_size) & is_canonical_pair)
        .select("one.item", col("other.item").alias("other"))
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: SimilarityThreshold
) -> DataFrame:
    tokens = sets.select("item", "tokens")
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    return (
        candidates.distinct()
        .join(tokens, "item")
        .join(tokens.toDF("other", "other_tokens"), "other")
        .filter(threshold.holds(overlap, F.size("tokens"), F.size("other_tokens")))
        .select("item", "other")
    )
