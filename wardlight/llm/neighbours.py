"""Approximate nearest neighbour search by cosine similarity, using a learned partition index."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import lengths_to_offsets
from wardlight.llm.routing import Router, train_router
from wardlight.llm.rows import (
    bounded_sample,
    deterministic_uniform,
    materialize_with_shuffle_cleanup,
)
from wardlight.llm.vectors import (
    VectorBlock,
    TileSize,
    top_k_indices,
    cell_sizes,
    to_matrix,
    search_tiles,
    filter_valid_vectors,
)
from wardlight.sources.scratch import release

# Maximum rows held out of training to tune the probe count, also capped at 25% of the sample.
VALIDATION_QUERY_COUNT = 400
# Upper bound on how much summation order can change a cosine similarity.
_ROUNDING_TOLERANCE = 1e-12
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class PartitionIndex:
    """An index of all valid ``rows``, each assigned to the router's most probable ``cell``."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    probes: int
    tile: TileSize = TileSize()

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours in its ``probes`` most probable partitions.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine similarity of
        the original vectors. Ties go to the smaller id, and a query's own id is excluded. More
        partitions are probed if the selected ones hold too few rows. Queries are filtered and
        deduplicated as in ``build_index``.
        """
        sizes, probes = self.sizes, self.probes

        def count_probes(ranked_cells: np.ndarray) -> np.ndarray:
            return np.maximum(
                probes, (np.cumsum(sizes[ranked_cells], axis=1) <= k).sum(axis=1) + 1
            )

        cells = F.explode(_top_partitions(self.router, count_probes))
        routed_queries = materialize_with_shuffle_cleanup(
            _distinct_nonzero_vectors(queries).withColumn("cell", cells), "queries"
        )
        return search_tiles(routed_queries, self.rows, k, rerank, "double", self.tile)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run a brute-force ``search`` over all rows, giving the ground truth for recall."""
        routed_queries = materialize_with_shuffle_cleanup(
            _distinct_nonzero_vectors(queries).withColumn("cell", F.lit(0)), "queries"
        )
        candidates = self.rows.withColumn("cell", F.lit(0))
        return search_tiles(routed_queries, candidates, k, rerank, "double", self.tile)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    partitions: int = 128,
    sample_size: int = 10_000,
    seed: int = 0,
    tile: TileSize = TileSize(),
) -> PartitionIndex:
    """Index all (``vec_id``, ``embedding``) rows, training on at most ``sample_size`` of them.

    Some sampled rows are held out as validation queries and searched by brute force over all rows.
    The probe count is tuned to reach the target ``recall`` of their ``k`` true neighbours, so
    well-clustered vectors need few probes and unclustered vectors need many.

    Rows are dropped if the id or vector is null, the vector is zero or empty, or a component is
    null or not finite. Shorter vectors are zero-padded. Duplicate rows are indexed once, while
    different vectors with the same id are all indexed. Other columns are ignored. Empty input
    produces an index that returns no results.
    """
    valid_vectors = materialize_with_shuffle_cleanup(
        _distinct_nonzero_vectors(vectors), "vectors"
    )
    sample = bounded_sample(
        valid_vectors, sample_size, deterministic_uniform(seed, "vec_id", "embedding")
    ).toArrow()
    validation_size = min(VALIDATION_QUERY_COUNT, len(sample) // 4)
    training_vectors = np.unique(
        _l2_normalize(to_matrix(sample["embedding"]))[validation_size:], axis=0
    )
    router = train_router(training_vectors, partitions, seed)
    top_cell = _top_partitions(
        router, lambda ranked_cells: np.ones(len(ranked_cells), int)
    )[0]
    indexed_rows = materialize_with_shuffle_cleanup(
        valid_vectors.withColumn("cell", top_cell), "index"
    )
    release(valid_vectors)
    sizes_by_cell = cell_sizes(indexed_rows)
    sizes = np.array([sizes_by_cell.get(cell, 0) for cell in range(len(router.bias))])
    index = PartitionIndex(indexed_rows, router, sizes, len(sizes), tile)
    if len(sizes) == 1:
        return index
    validation_queries = vectors.sparkSession.createDataFrame(sample[:validation_size])
    return replace(
        index, probes=_estimate_probe_count(index, validation_queries, k, recall)
    )


def _estimate_probe_count(
    index: PartitionIndex, validation_queries: DataFrame, k: int, recall: float
) -> int:
    """Estimate how many partitions to probe to reach ``recall`` on the validation queries."""
    all_cells = _top_partitions(
        index.router, lambda ranked_cells: np.full(*ranked_cells.shape)
    )
    rankings = validation_queries.select(
        F.col("vec_id").alias("query_id"), all_cells.alias("ranking")
    )
    # Safe to broadcast: at most VALIDATION_QUERY_COUNT rankings and k times as many neighbours.
    ground_truth = index.search_exactly(validation_queries, k).join(
        F.broadcast(rankings), "query_id"
    )
    neighbour_cells = index.rows.join(F.broadcast(ground_truth), "vec_id")
    [required_probes] = neighbour_cells.selectExpr(
        f"percentile(array_position(ranking, cell), {recall})"
    ).first()
    return int(np.ceil(required_probes or index.probes))


def _distinct_nonzero_vectors(df: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(df)
        .filter(F.exists("embedding", lambda x: x != 0))
        .distinct()
    )


def _top_partitions(
    router: Router, count_probes: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return each ``embedding``'s top N partitions; ``count_probes`` maps its ranking to N."""

    @F.arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        ranked_cells = router.ranked(_l2_normalize(to_matrix(embeddings, router.width)))
        probe_mask = (
            np.arange(ranked_cells.shape[1]) < count_probes(ranked_cells)[:, None]
        )
        cells = ranked_cells[probe_mask].astype(np.int32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)), cells
        )

    return route("embedding")


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two, preserving cosines so squares cannot overflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(vectors, -exponents)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.maximum(_norms(vectors), np.finfo(float).tiny)[:, None]


def rerank(
    queries: VectorBlock, candidates: VectorBlock, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and cosine similarities of each query's top ``k`` candidates.

    Rounding in a matrix product varies by position, so the product is only used to build a
    shortlist. Rescoring it pair by pair ensures that equal vectors tie exactly, even across tiles.
    """
    query_vectors = _rescale(queries.vectors)
    candidate_vectors = _rescale(candidates.vectors)
    query_norms = _norms(query_vectors)
    candidate_norms = _norms(candidate_vectors)
    normalized_candidates = candidate_vectors / candidate_norms[:, None]
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        approx_scores = (
            query_vectors[chunk] / query_norms[chunk, None]
        ) @ normalized_candidates.T
        approx_scores[queries.ids[chunk, None] == candidates.ids] = -np.inf
        for query_idx, cosines in enumerate(approx_scores, start):
            shortlist = np.flatnonzero(
                cosines > cosines[top_k_indices(cosines, k)].min() - _ROUNDING_TOLERANCE
            )
            dot_products = (
                candidate_vectors[shortlist] * query_vectors[query_idx]
            ).sum(axis=1)
            scores = dot_products / (
                query_norms[query_idx] * candidate_norms[shortlist]
            )
            top_indices = top_k_indices(scores, k)
            yield shortlist[top_indices], scores[top_indices]
