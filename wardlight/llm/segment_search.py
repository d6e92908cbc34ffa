"""Exact top-k inner product search, pruned using segment means and standard deviations.

Split two vectors into segments of length l. Their squared distance is at least the sum over the
segments of l * ((mean - mean')^2 + (std - std')^2), as shown by Hwang, Han and Ahn in
"A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding" (2012). The statistics preserve a
vector's norm, so this lower bound on the distance gives an upper bound on the inner product: the
sum of l * (mean * mean' + std * std'). Shorter segments cost more but give tighter bounds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.rows import materialize_with_shuffle_cleanup
from wardlight.llm.vectors import (
    VectorBlock,
    TileSize,
    top_k_indices,
    search_tiles,
    filter_valid_vectors,
)

_INT64_LIMITS = np.iinfo(np.int64)
# Each bound is increased by this fraction of the product of the norms to cover rounding error.
_BOUND_TOLERANCE = 1e-10
_QUERY_BATCH_SIZE = 256
_INITIAL_CANDIDATE_COUNT = 256


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: float = 1.0,
    segment_lengths: Sequence[int] = (16, 4, 2),
    tile: TileSize = TileSize(),
) -> DataFrame:
    """Find each query's top ``k`` inner products after quantizing with ``floor(scale * x)``.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``,
    ``vec_id`` and ``score``. Ties go to the smaller id, and a query's own id is excluded. A query
    with fewer than ``k`` candidates returns them all. Scores are clamped to the int64 range.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. Identical rows are deduplicated, but distinct vectors with the same id are
    kept. Other columns are ignored. If either input is empty, so is the result.
    """

    def prepare_vectors(df: DataFrame) -> DataFrame:
        quantized = F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * scale)
        )
        distinct_df = filter_valid_vectors(df).distinct()
        return materialize_with_shuffle_cleanup(
            distinct_df.withColumns({"embedding": quantized, "cell": F.lit(0)}),
            "vectors",
        )

    search = partial(search_block, segment_lengths=tuple(segment_lengths))
    return search_tiles(
        prepare_vectors(queries), prepare_vectors(candidates), k, search, "long", tile
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment summaries whose inner products upper-bound those of the original vectors."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    tolerance = np.linalg.norm(padded, axis=1, keepdims=True) * np.sqrt(
        _BOUND_TOLERANCE / length
    )
    return np.hstack(
        [segments.mean(axis=2), segments.std(axis=2), tolerance]
    ) * np.sqrt(length)


def search_block(
    queries: VectorBlock,
    candidates: VectorBlock,
    k: int,
    segment_lengths: Sequence[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan candidates in growing batches, pruning those whose bound is below the k-th best score."""
    stats_by_level = [
        (
            segment_statistics(queries.vectors, n),
            segment_statistics(candidates.vectors, n),
        )
        for n in segment_lengths
    ]
    max_abs = [
        np.abs(block.vectors.astype(float)).max(initial=0)
        for block in (queries, candidates)
    ]
    may_overflow = (
        max_abs[0] * max_abs[1] * queries.vectors.shape[1] >= _INT64_LIMITS.max / 2
    )
    for batch_start in range(0, len(queries.ids), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        query_vectors = queries.vectors[batch].astype(
            object if may_overflow else np.int64
        )
        top_results = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(
            query_vectors
        )
        thresholds = np.full(len(query_vectors), -np.inf)
        start = 0
        while start < len(candidates.ids):
            stop = min(len(candidates.ids), max(_INITIAL_CANDIDATE_COUNT, 4 * start))
            candidate_indices = np.arange(start, stop)
            pair_mask = queries.ids[batch, None] != candidates.ids[candidate_indices]
            for query_stats, candidate_stats in stats_by_level:
                pair_mask &= (
                    query_stats[batch] @ candidate_stats[candidate_indices].T
                    >= thresholds[:, None]
                )
                candidate_mask = pair_mask.any(axis=0)
                candidate_indices = candidate_indices[candidate_mask]
                pair_mask = pair_mask.compress(candidate_mask, axis=1)
            for query_index in np.flatnonzero(pair_mask.any(axis=1)):
                unpruned_indices = candidate_indices[pair_mask[query_index]]
                exact_scores = _inner_products(
                    candidates.vectors[unpruned_indices], query_vectors[query_index]
                )
                indices, scores = map(
                    np.concatenate,
                    zip(top_results[query_index], (unpruned_indices, exact_scores)),
                )
                top_indices = top_k_indices(scores, k)
                top_results[query_index] = indices[top_indices], scores[top_indices]
                if len(top_indices) == k:
                    thresholds[query_index] = scores[top_indices].min()
            start = stop
        yield from top_results


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if query.dtype == object:
        return (
            (vectors.astype(object) @ query)
            .clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
            .astype(np.int64)
        )
    return np.einsum("ij,j->i", vectors, query)
