"""Shared vector search utilities: input validation and tiled top-k search.

Queries and candidates may both be of any size. Within each ``cell`` they are hash-partitioned into
blocks, and each pair of a query block and a candidate block is searched as one tile. Nothing is
broadcast, and a skewed cell just produces more tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.llm.batches import concat_ranges

_MIN_BLOCK_ROWS = 128


@dataclass(frozen=True)
class VectorBlock:
    """A matrix of vectors with one row per entry in ``ids``."""

    ids: np.ndarray
    vectors: np.ndarray


# Takes queries, candidates and k, and yields the indices and scores of each query's top candidates.
TileSearch = Callable[
    [VectorBlock, VectorBlock, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class TileSize:
    queries: int = 2_048
    candidates: int = 8_192


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` where both are non-null and all components are finite."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_rows = df.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_rows.select(F.col("vec_id").cast("long"), "embedding")


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert numeric lists to the rows of a matrix, zero-padded or truncated to ``width``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    max_length = int(lengths.max(initial=0))
    matrix = np.zeros((len(lists), max(max_length, width or 0)), values.dtype)
    matrix.flat[concat_ranges(np.arange(len(lists)) * matrix.shape[1], lengths)] = (
        values
    )
    return matrix[:, :width]


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above = np.flatnonzero(scores > threshold)
    return np.sort(
        np.concatenate([above, np.flatnonzero(scores == threshold)[: k - len(above)]])
    )


def cell_sizes(df: DataFrame) -> dict[int, int]:
    """Count the rows in each ``cell``. Safe to collect, as an index has a fixed number of cells."""
    return dict(df.groupBy("cell").count().collect())


def search_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    search_fn: TileSearch,
    score_type: str,
    tile_size: TileSize,
) -> DataFrame:
    """Return each query's top ``k`` candidates in its cells, as query_id, rank, vec_id and score.

    Both inputs must be materialized and deduplicated, with ``vec_id``, ``embedding`` and ``cell``.
    """
    if k < 1:
        raise ValueError("k must be positive")
    block_count = _block_counts(cell_sizes(queries), tile_size.queries)
    shard_count = _block_counts(cell_sizes(candidates), tile_size.candidates)

    def group_by_tile(
        df: DataFrame,
        hash_column: str,
        bucket_count: Column,
        replica_column: str,
        replica_count: Column,
    ):
        return (
            df.filter(replica_count.isNotNull())
            .withColumn(
                hash_column, F.pmod(F.hash("vec_id", "embedding"), bucket_count)
            )
            .withColumn(
                replica_column, F.explode(F.sequence(F.lit(0), replica_count - 1))
            )
            .groupBy("cell", "block", "shard")
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return pa.table({})
        combined = pa.concat_tables(
            [query_table, candidate_table.sort_by("vec_id")],
            promote_options="permissive",
        )
        ids = combined["vec_id"].to_numpy()
        vectors = to_matrix(combined["embedding"])
        query_count = len(query_table)
        results = search_fn(
            VectorBlock(ids[:query_count], vectors[:query_count]),
            VectorBlock(ids[query_count:], vectors[query_count:]),
            k,
        )
        candidate_indices, scores = zip(*results)
        query_indices = np.repeat(
            np.arange(query_count), [len(indices) for indices in candidate_indices]
        )
        return pa.table(
            {
                "query_id": ids[query_indices],
                "variant": query_table["variant"].take(query_indices),
                "vec_id": ids[query_count:][np.concatenate(candidate_indices)],
                "score": np.concatenate(scores),
            }
        )

    hashed_queries = queries.withColumn("variant", F.xxhash64("embedding"))
    matches = (
        group_by_tile(hashed_queries, "block", block_count, "shard", shard_count)
        .cogroup(group_by_tile(candidates, "shard", shard_count, "block", block_count))
        .applyInArrow(
            search_tile, f"query_id long, variant long, vec_id long, score {score_type}"
        )
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def _block_counts(sizes: dict[int, int], rows_per_block: int) -> Column:
    """Return the number of blocks for a row's cell, or null if the cell is empty.

    A cell over twice the average size is split even if it fits in one block, to avoid stragglers.
    """
    max_rows = min(
        rows_per_block,
        max(_MIN_BLOCK_ROWS, 2 * sum(sizes.values()) / (len(sizes) or 1)),
    )
    map_entries = ",".join(
        f"{cell}:{math.ceil(size / max_rows)}" for cell, size in sizes.items()
    )
    counts_by_cell = F.str_to_map(F.lit(map_entries or None).cast("string")).cast(
        "map<int,int>"
    )
    return F.try_element_at(counts_by_cell, "cell")
