from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import table, vectors, with_conflicting_columns
from wardlight.llm import queries, segment_search
from wardlight.llm.neighbours import build_index
from wardlight.llm.routing import partition_graph, build_knn_graph
from wardlight.llm.segment_search import exact_top_k, search_block, segment_statistics
from wardlight.llm.vectors import VectorBlock, TileSize
from wardlight.specs import spec_sql

INVALID_VECTORS = [
    (901, None),
    (902, [1.0, None, 0.0]),
    (903, [math.nan, 1.0, 1.0]),
    (904, [-math.inf, 1.0, 1.0]),
    (None, [1.0, 1.0, 1.0]),
]


def brute_force(query_rows, corpus_rows, k, score_fn) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-score_fn(query, vector), vec_id)
            for vec_id, vector in corpus_rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def cosine(a, b) -> float:
    return math.fsum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b))


def product(a, b) -> int:
    exact = sum(math.floor(4 * x) * math.floor(4 * y) for x, y in zip(a, b))
    return max(-(2**63), min(2**63 - 1, exact))


def make_clustered_vectors(count: int, dim: int = 16) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((16, dim))
    points = centroids[np.arange(count) % 16] + 0.3 * rng.standard_normal((count, dim))
    return points.astype(np.float32)


def recall(retrieved, ground_truth) -> float:
    pairs = {(row[0], row[2]) for row in retrieved}
    return sum((row[0], row[2]) in pairs for row in ground_truth) / len(ground_truth)


def test_exact_search_matches_brute_force_across_tiles(spark):
    rng = np.random.default_rng(1)
    rows = [
        (n, [1.0] * 7 if n % 3 == 0 else rng.normal(size=7).tolist())
        for n in range(900)
    ]
    rows += [
        (-30, [0.0] * 7),
        (-60, []),
        (-90, [-2.0]),
        (930, [1e12] * 7),
        (931, [-1e12] * 7),
    ]
    rows += [(30, [3.0, -1.0])]
    corpus_df = with_conflicting_columns(
        vectors(spark, [*rows, *rows[:40], *INVALID_VECTORS], pa.float64())
    )
    query_df = corpus_df.filter("vec_id % 30 = 0 OR vec_id BETWEEN 901 AND 904")
    actual = exact_top_k(
        query_df, corpus_df, 5, scale=4, tile=TileSize(16, 400)
    ).collect()
    assert sorted(actual) == brute_force(
        [row for row in rows if row[0] % 30 == 0], rows, 5, product
    )


def test_shorter_segments_give_tighter_upper_bounds():
    points = np.random.default_rng(2).integers(-50, 50, (40, 37))
    exact, previous_bound = points @ points.T, np.inf
    for length in (16, 4, 2):
        statistics = segment_statistics(points, length)
        bound = statistics @ statistics.T
        assert (exact <= bound).all() and (bound <= previous_bound + 1e-6).all()
        previous_bound = bound


def test_bounds_prune_most_candidates_on_clustered_vectors(monkeypatch):
    points = (64 * make_clustered_vectors(16_000, 64)).astype(np.int64)
    product_counts = []
    inner_products = segment_search._inner_products
    monkeypatch.setattr(
        segment_search,
        "_inner_products",
        lambda v, q: product_counts.append(len(v)) or inner_products(v, q),
    )
    ids = np.arange(len(points))
    actual = list(
        search_block(
            VectorBlock(ids[:20], points[:20]), VectorBlock(ids, points), 3, (16, 4, 2)
        )
    )
    assert sum(product_counts) < 0.1 * 20 * len(points)
    assert sorted(actual[0][1]) == sorted(points[1:] @ points[0])[-3:]


def test_inner_product_query_matches_spec_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(str(medium_dir / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = connection.execute(spec_sql("top_inner_products")).fetchall()
    assert sorted(queries.top_inner_products(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1_603)
    neighbours = build_knn_graph(points / np.linalg.norm(points, axis=1, keepdims=True))
    partition_ids = partition_graph(neighbours, halvings=3)
    assert set(np.bincount(partition_ids)) == {200, 201}
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.15


def test_index_probes_few_partitions_on_skewed_clustered_vectors(spark):
    points = make_clustered_vectors(3_000).tolist()
    rows = [(n, points[n if n % 3 else 0]) for n in range(len(points))]
    corpus_df = vectors(spark, rows)
    index = build_index(
        corpus_df, k=5, partitions=16, sample_size=2_000, tile=TileSize(500, 500)
    )
    actual = sorted(index.search(corpus_df.filter("vec_id % 100 = 0"), 5).collect())
    assert (
        index.sizes.sum() == len(rows) and len(index.sizes) == 16 and index.probes <= 4
    )
    assert recall(actual, brute_force(rows[::100], rows, 5, cosine)) >= 0.9
    assert [row.vec_id for row in actual if row.query_id == 300] == [0, 3, 6, 9, 12]


def test_small_index_matches_brute_force_on_edge_cases(spark):
    rows = [
        (1, [1.0, 0.0, 0.0]),
        (2, [2.0]),
        (3, [1.0, 1.0, 0.0]),
        (4, [-4.0, 0.0, 3.0]),
    ]
    corpus_df = with_conflicting_columns(
        vectors(spark, [*rows, rows[0], (5, [0.0] * 3), (6, []), *INVALID_VECTORS])
    )
    actual = sorted(build_index(corpus_df).search(corpus_df, 5).collect())
    assert actual == [pytest.approx(row) for row in brute_force(rows, rows, 5, cosine)]


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert build_index(empty_df).search(single_row_df, 3).count() == 0
    assert build_index(single_row_df).search(single_row_df, 3).count() == 0
    assert (
        exact_top_k(empty_df, single_row_df, 3).count()
        == exact_top_k(single_row_df, single_row_df, 3).count()
        == 0
    )


def test_neighbour_query_meets_recall_target_with_exact_scores(spark, large_dir):
    rows = [(row["vec_id"], row["embedding"]) for row in table(large_dir, "embeddings")]
    ground_truth = brute_force(
        [row for row in rows if row[0] % 50 == 0], rows, 5, cosine
    )
    actual = queries.nearest_neighbours(spark, large_dir).collect()
    vectors_by_id = dict(rows)
    assert len(actual) == len(ground_truth) and recall(actual, ground_truth) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            cosine(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]), abs=1e-14
        )
