"""Exact top-k inner product search with pivot-based candidate pruning.

By the triangle inequality, a query q and a candidate x are at least ``|d(q, p) - d(x, p)|`` apart
for every pivot p. The largest of these lower bounds gives an upper bound on the score, because
``2 * dot(q, x) = |q|^2 + |x|^2 - d(q, x)^2``. Candidates are scored in descending order of upper
bound until none can reach the k-th best score. The pruning rate depends on how clustered the
vectors are.

Queries and candidates are both split into blocks, and each task processes one block of each, so
neither side has to fit on one machine.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from logtally.operators.ranking import top_per_group
from logtally.storage import materialize

PIVOTS = 32
BLOCK_ROWS = 8192

# Tolerance for rounding error in a bound, relative to the squared norms used to compute it.
_ROUNDING_TOLERANCE = 1e-5
# Candidates are scored in batches that grow up to this size, which still fits in a core's cache.
_MAX_STEP_SIZE = 1024
# A float64 inner product is exact while the product of the two squared norms is below this limit.
_FLOAT64_EXACT_LIMIT = 2.0**104
_SCORE_LIMITS = np.iinfo(np.int64)


def nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs need ``vec_id`` and an integer-valued ``vector``. Self-matches are excluded, ties
    go to the smaller id, and a query with fewer than ``k`` candidates returns all of them.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the lexicographically largest vector. Shorter vectors are
    zero-padded, and scores are clamped to the int64 range.
    """
    if min(k, pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be positive")
    queries = materialize(_clean_vectors(queries))
    candidates = materialize(_clean_vectors(candidates))
    n_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_candidate_blocks = max(1, math.ceil(candidates.count() / block_rows))

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k, pivots)

    query_groups = _replicate_across_blocks(
        queries, n_query_blocks, n_candidate_blocks
    ).groupBy("block", "other_block")
    candidate_groups = _replicate_across_blocks(
        candidates, n_candidate_blocks, n_query_blocks
    ).groupBy("other_block", "block")
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    ranked = top_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class PivotTable:
    """An index of candidate-to-pivot distances, with pivots chosen by farthest-first traversal."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int) -> None:
        self.scored = 0
        self._ids, self._vectors = ids, vectors
        self._squares = np.einsum("ij,ij->i", vectors, vectors)
        pivot_indices = []
        distances = []
        min_distances = np.full(len(ids), np.inf)
        for _ in range(min(pivots, len(ids))):
            pivot_indices.append(np.argmax(min_distances))
            distances.append(
                np.linalg.norm(vectors - vectors[pivot_indices[-1]], axis=1)
            )
            min_distances = np.minimum(min_distances, distances[-1])
        self._pivots = vectors[pivot_indices]
        self._distances = np.array(distances, np.float32)
        self._gaps = np.empty_like(self._distances)
        self._pivot_square = self._squares[pivot_indices].max()

    def top(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` candidates, excluding ``query_id``."""
        upper_bounds = self._bounds(query)
        pending = np.argsort(-upper_bounds)
        pending = pending[self._ids[pending] != query_id]
        ids = scores = np.empty(0, np.int64)
        batch_size, threshold = 4 * k, -np.inf
        while len(pending) and upper_bounds[pending[0]] >= threshold:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = min(2 * batch_size, _MAX_STEP_SIZE)
            batch = batch[upper_bounds[batch] >= threshold]
            batch_scores = self._scores(batch, query)
            if (meets_threshold := batch_scores >= threshold).any():
                ids = np.append(ids, self._ids[batch[meets_threshold]])
                scores = np.append(scores, batch_scores[meets_threshold])
                top_indices = np.lexsort((ids, ~scores))[:k]
                ids = ids[top_indices]
                scores = scores[top_indices]
                threshold = scores[-1] if len(scores) == k else threshold
        return ids, scores

    def _bounds(self, query: np.ndarray) -> np.ndarray:
        pivot_distances = np.linalg.norm(self._pivots - query, axis=1).astype(
            np.float32
        )
        deltas = np.subtract(self._distances, pivot_distances[:, None], out=self._gaps)
        min_distances = np.abs(deltas, out=deltas).max(axis=0)
        squared_norm_sums = query @ query + self._squares
        bounds = (squared_norm_sums - min_distances**2) / 2 + _ROUNDING_TOLERANCE * (
            squared_norm_sums + self._pivot_square
        )
        return np.where(
            np.isfinite(bounds), np.maximum(bounds, _SCORE_LIMITS.min), np.inf
        )

    def _scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        self.scored += len(indices)
        is_exact = self._squares[indices] * (query @ query) < _FLOAT64_EXACT_LIMIT
        scores = np.where(
            is_exact, self._vectors.take(indices, axis=0) @ query, 0
        ).astype(np.int64)
        for i in np.flatnonzero(~is_exact):
            score = sum(
                int(x) * int(q) for x, q in zip(self._vectors[indices[i]], query)
            )
            scores[i] = min(max(score, _SCORE_LIMITS.min), _SCORE_LIMITS.max)
        return scores


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("long"), col("vector").cast("array<double>"))
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid = typed.filter(col("vec_id").isNotNull() & is_finite)
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _replicate_across_blocks(
    df: DataFrame, n_blocks: int, n_other_blocks: int
) -> DataFrame:
    """Hash each row to a ``block`` and replicate it for every ``other_block``."""
    with_block = df.withColumn("block", pmod(xxhash64("vec_id"), n_blocks).cast("int"))
    return with_block.withColumn(
        "other_block", explode(sequence(lit(0), lit(n_other_blocks - 1)))
    )


def _search_block(
    queries: pa.Table, candidates: pa.Table, k: int, pivots: int
) -> pa.Table:
    matches = [np.empty((0, 3), np.int64)]
    if len(queries) and len(candidates):
        vectors = _to_matrix(
            pa.concat_arrays(queries["vector"].chunks + candidates["vector"].chunks)
        )
        with np.errstate(over="ignore", invalid="ignore"):
            index = PivotTable(
                candidates["vec_id"].to_numpy(), vectors[len(queries) :], pivots
            )
            for query_id, query in zip(queries["vec_id"].to_numpy(), vectors):
                ids, scores = index.top(query_id, query, k)
                matches.append(
                    np.column_stack([np.full(len(ids), query_id), ids, scores])
                )
    return pa.table(list(np.concatenate(matches).T), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
