"""Exact Jaccard similarity self-join on word shingles: connected components and match counts.

Matches are found and verified using R-trees over count vectors (``count_tree``). A corpus does not
fit in one tree, so the shingle sets are partitioned into bounded *tiles*, each with its own tree:

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is assigned to *cells*, using its rarest signatures (``Similarity.signatures``) across
   the corpus as blocking keys. Matching nodes always share a cell, and a widely quoted passage only
   groups documents that contain little else.
3. Nodes that share cells are usually assigned to the same tile. Each node probes its own tile and
   the first tile of each of its cells.
4. If a cell still has multiple components, nodes outside the largest one probe all of its tiles.

A cluster of near-duplicates therefore takes linear work, and a pair is only emitted if it merges
two components. Only clusters that are similar but below the threshold cost more: the cluster size
times its number of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from logtally.functions.columns import union_all
from logtally.llm.count_tree import find_connecting_edges, count_similar_copies
from logtally.llm.shingles import Similarity
from logtally.llm.tables import text_bytes, select_text_bytes
from logtally.llm.tasks import to_list_array, slice_batches
from logtally.operators.components import connected_components, with_component
from logtally.storage import materialize, release

TILE_WEIGHT = 2**18

# A node's weight is its shingle count plus this overhead, which also bounds the nodes per tile.
_NODE_WEIGHT = 256
_PROFILE_SCHEMA = (
    "doc_id long, row_key string, n_shingles long, digest binary, "
    "lists array<struct<signatures: array<long>, spare: int>>"
)


def similarity_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per document.

    Each connected component of the similarity graph is identified by its smallest ``doc_id``. Text
    that is null or has no words never matches, even if identical. Every row counts as a document,
    including duplicates and null IDs; a component with only null IDs has a null ``component_id``.
    """
    components = _assign_components(documents, similarity, tile_weight)
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, with all columns unchanged.

    Documents without words are only deduplicated when both their ID and text are equal.
    """
    canonical_keys = (
        _assign_components(documents, similarity, tile_weight)
        .filter("is_first")
        .select("row_key")
    )
    keyed = documents.select(_row_key().alias("row_key"), struct("*").alias("document"))
    deduplicated = keyed.dropDuplicates(["row_key"]).join(
        canonical_keys.distinct(), "row_key", "left_semi"
    )
    return deduplicated.select("document.*")


def count_links(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id`` and ``n_links``, the number of other rows that each row directly matches.

    Exact duplicates are counted without comparison, and pairs are never materialized. Every match
    between distinct texts is verified, so unlike ``similarity_classes`` the cost is quadratic in
    the size of a near-duplicate cluster, although task size stays bounded. Nulls, empty texts and
    duplicate rows are handled as in ``similarity_classes``.
    """
    texts, profiles, nodes = _collapse_exact_duplicates(documents, similarity)
    node_cells = _assign_cells(profiles, nodes)
    tiles = _Tiles(
        _assign_tiles(node_cells, nodes, texts, tile_weight), similarity, tile_weight
    )
    assignments = tiles.locate(node_cells)
    match_counts = tiles.count(
        materialize(_route_probes(assignments, assignments)),
        nodes.select("node", "copies"),
    )
    by_digest = nodes.join(match_counts, "node", "left").select(
        "digest", "copies", "found"
    )
    n_links = coalesce("found", "copies", lit(1)) - 1
    return profiles.join(by_digest, "digest", "left").select(
        "doc_id", n_links.alias("n_links")
    )


def _row_key() -> Column:
    """Build a join key that identifies a row even if its ``doc_id`` is null or not unique."""
    return concat_ws(":", col("doc_id").cast("long"), xxhash64(text_bytes()))


def _collapse_exact_duplicates(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, ...]:
    """Return texts, profiles, and one node per distinct shingle set with its ``copies`` count."""
    texts = select_text_bytes(documents).withColumn("row_key", _row_key())
    profiles = materialize(_compute_profiles(texts, similarity))
    sort_key = struct(isnull("doc_id").alias("nameless"), "doc_id", "row_key", "node")
    nodes = materialize(
        profiles.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .withColumn("node", col("first.node"))
    )
    return texts, profiles, nodes


def _assign_components(
    documents: DataFrame, similarity: Similarity, tile_weight: int
) -> DataFrame:
    texts, profiles, nodes = _collapse_exact_duplicates(documents, similarity)
    node_cells = _assign_cells(profiles, nodes)
    labeled_nodes = with_component(
        nodes,
        "node",
        _find_components(node_cells, nodes, texts, similarity, tile_weight),
    )
    components = labeled_nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("size")
    )
    by_digest = labeled_nodes.select("digest", "component").join(
        components, "component"
    )
    has_no_component = col("component").isNull()
    return profiles.join(by_digest, "digest", "left").withColumns(
        {
            "component_id": coalesce("first.doc_id", "doc_id"),
            "component_size": coalesce("size", lit(1)),
            "is_first": has_no_component | (col("row_key") == col("first.row_key")),
        }
    )


def _compute_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's ``node`` ID and its shingle set's size, digest and signature ``lists``."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sets = [similarity.shingles(text) for text in batch["text"].tolist()]
            signature_lists = [
                list(similarity.signatures(s)) if len(s) else [] for s in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                    "lists": _build_signature_array(signature_lists),
                }
            )

    profiles = texts.mapInArrow(profile_batches, _PROFILE_SCHEMA)
    return profiles.withColumn("node", monotonically_increasing_id())


def _build_signature_array(rows: list[list[tuple[np.ndarray, int]]]) -> pa.ListArray:
    signatures = to_list_array(
        [signatures for row in rows for signatures, _ in row], np.int64
    )
    suffix_lengths = pa.array([length for row in rows for _, length in row], pa.int32())
    structs = pa.StructArray.from_arrays(
        [signatures, suffix_lengths], ["signatures", "spare"]
    )
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]), structs)


def _assign_cells(profiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``node`` and ``cell`` per signature, excluding the most frequent and unique ones."""
    signature_lists = profiles.select(
        "node", posexplode("lists").alias("number", "list")
    )
    cell = explode("list.signatures").alias("cell")
    signatures = signature_lists.select("node", "number", "list.spare", cell)
    shared_cells = materialize(
        signatures.groupBy("cell").count().filter(col("count") > 1)
    )
    rarest_first = sort_array(collect_list(struct("count", "cell")))["cell"]
    prefix = F.slice("cells", 1, greatest(size("cells") - col("spare"), lit(0)))
    node_cells = materialize(
        signatures.join(shared_cells, "cell")
        .groupBy("node", "number", "spare")
        .agg(rarest_first.alias("cells"))
        # Use an inner join: a semi join would be pushed down and reshuffle every signature.
        .join(nodes.select("node"), "node")
        .select("node", explode(prefix).alias("cell"))
    )
    release(shared_cells)
    return node_cells


def _find_components(
    node_cells: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    tile_weight: int,
) -> DataFrame:
    """Return the components of the similarity graph in the ``connected_components`` format."""
    tiles = _Tiles(
        _assign_tiles(node_cells, nodes, texts, tile_weight), similarity, tile_weight
    )
    assignments = tiles.locate(node_cells)
    first_tiles = assignments.groupBy("cell").agg(F.min("tile").alias("first_tile"))
    cross_tile_nodes = materialize(
        assignments.join(first_tiles, "cell").filter(col("tile") != col("first_tile"))
    )
    initial_probes = cross_tile_nodes.select(
        "node", col("first_tile").alias("tile"), "weight"
    ).distinct()
    components = connected_components(tiles.search(initial_probes))
    probes = materialize(
        _route_minority_probes(with_component(cross_tile_nodes, "node", components))
    )
    if not probes.isEmpty():
        components = connected_components(
            components.union(tiles.search(probes, components))
        )
    release(node_cells, tiles.residents, cross_tile_nodes, probes)
    return components


def _assign_tiles(
    node_cells: DataFrame, nodes: DataFrame, texts: DataFrame, tile_weight: int
) -> DataFrame:
    """Return ``node``, ``tile``, ``weight`` and ``text`` for nodes that share a cell with another.

    Nodes are grouped by the smallest node ID they share a cell with. Groups that exceed
    ``tile_weight`` are split by salting, and small groups are combined.
    """
    cells = node_cells.groupBy("cell").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    weight = (col("n_shingles") + _NODE_WEIGHT).alias("weight")
    node_groups = materialize(
        node_cells.join(cells.filter(col("size") > 1), "cell")
        .groupBy("node")
        .agg(F.min("least").alias("leader"))
        .join(nodes.select("node", "first.row_key", weight), "node")
    )
    total_weight = node_groups.agg(F.sum("weight")).first()[0] or 1
    n_splits = ceil(F.sum("weight") / tile_weight).alias("splits")
    salt = pmod(xxhash64("node"), col("splits"))
    tile = pmod(xxhash64("leader", salt), math.ceil(total_weight / tile_weight))
    tiled_nodes = materialize(
        node_groups.join(node_groups.groupBy("leader").agg(n_splits), "leader")
        .join(texts.dropDuplicates(["row_key"]), "row_key")
        .select("node", tile.alias("tile"), "weight", "text")
    )
    release(node_groups)
    return tiled_nodes


def _route_minority_probes(cross_tile_nodes: DataFrame) -> DataFrame:
    """Route each node outside a cell's largest component to every other tile of that cell."""
    component_sizes = cross_tile_nodes.groupBy("cell", "component").count()
    largest = F.max(struct("count", "component"))["component"].alias("component")
    largest_by_cell = component_sizes.groupBy("cell").agg(largest)
    return _route_probes(
        cross_tile_nodes.join(largest_by_cell, ["cell", "component"], "left_anti"),
        cross_tile_nodes,
    )


def _route_probes(probe_nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    """Route each probe node to every other tile that its cells span in ``assignments``."""
    target_tiles = assignments.select("cell", col("tile").alias("host")).distinct()
    probes = probe_nodes.join(target_tiles, "cell").filter(col("host") != col("tile"))
    return probes.select("node", col("host").alias("tile"), "weight").distinct()


class _Tiles:
    """Nodes partitioned by tile. Probes of a hot tile are split by ``shift``, one task each."""

    def __init__(
        self, tiled_nodes: DataFrame, similarity: Similarity, tile_weight: int
    ) -> None:
        self.residents = tiled_nodes
        self._similarity = similarity
        self._tile_weight = tile_weight

    def locate(self, node_cells: DataFrame) -> DataFrame:
        """Add the ``tile`` and ``weight`` of each ``node``, dropping nodes without a tile."""
        return node_cells.join(self.residents.select("node", "tile", "weight"), "node")

    def count(self, probes: DataFrame, copy_counts: DataFrame) -> DataFrame:
        """Count matching rows per ``node`` in its own and probed tiles, including self-matches."""
        similarity = self._similarity

        def count_in_tile(tile: pa.Table) -> pa.Table:
            sets, build_indices, probe_indices = _unpack_tile(tile, similarity)
            match_counts = count_similar_copies(
                sets,
                tile["copies"].to_numpy(),
                build_indices,
                probe_indices,
                similarity,
            )
            return pa.table(
                {"node": tile["node"].take(probe_indices), "found": match_counts}
            )

        task_rows = self._seats(probes, at_home=True).join(copy_counts, "node")
        counts = self._in_shifts(task_rows).applyInArrow(
            count_in_tile, "node long, found long"
        )
        return counts.groupBy("node").agg(F.sum("found").alias("found"))

    def search(
        self, probes: DataFrame, components: DataFrame | None = None
    ) -> DataFrame:
        """Match probes against each tile's nodes and return edges between known ``components``.

        If ``components`` is None, each tile's nodes are also matched against each other.
        """
        task_rows = self._seats(probes, at_home=components is None)
        if components is None:
            task_rows = task_rows.withColumn("component", col("node"))
        else:
            task_rows = with_component(task_rows, "node", components)
        similarity = self._similarity

        def search_tile(tile: pa.Table) -> pa.Table:
            sets, build_indices, probe_indices = _unpack_tile(tile, similarity)
            edges = find_connecting_edges(
                sets,
                tile["component"].to_numpy(),
                build_indices,
                probe_indices,
                similarity,
            )
            endpoints = np.array(list(edges), np.int64).reshape(-1, 2)
            return pa.table(list(endpoints.T), ["node", "root"])

        return self._in_shifts(task_rows).applyInArrow(
            search_tile, "node long, root long"
        )

    def _in_shifts(self, task_rows: DataFrame) -> GroupedData:
        return task_rows.join(self.residents.select("node", "text"), "node").groupBy(
            "tile", "shift"
        )

    def _seats(self, probes: DataFrame, at_home: bool) -> DataFrame:
        n_tasks = ceil(F.sum("weight") / self._tile_weight).alias("shifts")
        tasks_per_tile = probes.groupBy("tile").agg(n_tasks)
        probe_side = probes.join(tasks_per_tile, "tile").withColumns(
            {
                "shift": pmod(F.hash("node"), col("shifts")),
                "indexed": lit(False),
                "probing": lit(True),
            }
        )
        build_side = (
            self.residents.select("node", "tile")
            .join(tasks_per_tile, "tile", "left" if at_home else "inner")
            .fillna({"shifts": 1})
            .withColumn("shift", explode(sequence(lit(0), col("shifts") - 1)))
            .withColumns(
                {"indexed": lit(True), "probing": (col("shift") == 0) & at_home}
            )
        )
        return union_all([build_side, probe_side]).select(
            "node", "tile", "shift", "indexed", "probing"
        )


def _unpack_tile(
    tile: pa.Table, similarity: Similarity
) -> tuple[list, np.ndarray, np.ndarray]:
    """Return the shingle sets, build indices and probe indices of one ``(tile, shift)`` group."""
    sets = [similarity.shingles(text) for text in tile["text"].to_pylist()]
    return sets, np.flatnonzero(tile["indexed"]), np.flatnonzero(tile["probing"])
