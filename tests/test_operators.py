"""Tests comparing operators with brute-force references on small tables with hot keys and nulls."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    settings,
    without_broadcasts,
)
from wardlight.operators import skew
from wardlight.operators.asof import with_next_event
from wardlight.operators.graphs import connected_components, page_rank
from wardlight.operators.intervals import daily_coverage, merge_intervals
from wardlight.operators.matrices import gram_matrix, solve
from wardlight.operators.ordered import (
    accumulate,
    group_sum,
    position,
    lag_value,
    running_min,
    running_sum,
)
from wardlight.operators.quantiles import exact_percentiles
from wardlight.operators.skew import (
    HOT_KEY_ROWS,
    find_hot_keys,
    lookup,
    repeated_lookup,
)
from wardlight.sources.scratch import materialize

# Disable AQE and fix the shuffle partition count so that rows per task can be measured.
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}
DAY = date(2024, 1, 1)


def make_materialized_df(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema), "test")


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module", params=["dense", "scattered", "outlier"])
def skewed(request):
    """Return skewed (key, day, id, value) rows.

    Keys 7 and null each account for a third of the rows. All null-key rows share the same day.
    """
    rng = random.Random(0)
    row_count = 3 * HOT_KEY_ROWS + 300
    id_bound = 2**61 if request.param == "scattered" else row_count // 2
    ids = rng.sample(range(-id_bound, id_bound), row_count)
    if request.param == "outlier":
        ids[:2] = -(2**63), 2**63 - 1
    keys = [(7, None, rng.randrange(500))[i % 3] for i in range(len(ids))]
    return [
        (
            key,
            0 if key is None else rng.randrange(40),
            row_id,
            rng.choice([None, *range(-5, 5)]),
        )
        for key, row_id in zip(keys, ids)
    ]


@pytest.fixture(scope="module")
def skewed_frame(spark, skewed):
    return make_materialized_df(
        spark, skewed, "key bigint, day int, id bigint, value bigint"
    )


def test_detects_only_hot_keys(skewed_frame):
    hot_keys = find_hot_keys(skewed_frame, ["key"], "id")
    assert {row.key for row in skewed_frame.filter(hot_keys.test).collect()} == {
        7,
        None,
    }
    assert find_hot_keys(skewed_frame.filter("key != 7"), ["key"], "id") is None


def test_key_above_absolute_row_limit_is_hot_despite_small_share(spark, monkeypatch):
    df = spark.range(6_000_000).selectExpr("id", "IF(id < 2500, -1, id) AS key")
    assert find_hot_keys(df, ["key"], "id") is None
    monkeypatch.setattr(skew, "MAX_KEY_ROWS", 2_000)
    hot_keys = find_hot_keys(df, ["key"], "id")
    assert df.filter("key = -1").selectExpr(hot_keys.salts).first()[0] > 1
    assert len(hot_keys.sizes) == 1 and hot_keys.total_rows / hot_keys.slices <= 2_000


def test_split_windows_match_unsplit_windows_and_reduce_skew(
    spark, skewed, skewed_frame
):
    expected = []
    sorted_rows = sorted(skewed, key=lambda row: (str(row[0]), *row[1:3]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        total = None
        min_value = None
        prev_value = None
        for row_number, row in enumerate(group, 1):
            value = row[3]
            if value is not None:
                total = (total or 0) + value
                min_value = value if min_value is None else min(min_value, value)
            expected.append(
                (*row, row_number, total, min_value, prev_value, len(group))
            )
            prev_value = value
    outputs = {
        "place": position(),
        "total": running_sum("value"),
        "lowest": running_min("value"),
        "before": lag_value("value"),
        "size": group_sum("1"),
    }
    with settings(spark, FIXED_PARTITIONS_CONF):
        result_df = accumulate(skewed_frame, ["key"], ["day", "id"], outputs)
        rows = collect_rows(result_df.withColumn("task", F.spark_partition_id()))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert max(Counter(row[-1] for row in rows).values()) < 0.15 * len(rows)


@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_lookup_matches_left_join(spark, skewed, skewed_frame, match_nulls):
    names = {key: f"name {key}" for key in [None, *range(0, 600, 7)]}
    lookup_df = make_materialized_df(spark, list(names.items()), "key int, name string")
    if not match_nulls:
        del names[None]
    with settings(spark, FIXED_PARTITIONS_CONF), without_broadcasts(spark):
        result_df = lookup(skewed_frame, lookup_df, ["key"], "id", match_nulls)
        assert_same_rows(
            collect_rows(result_df), [(*row, names.get(row[0])) for row in skewed]
        )
        assert largest_partition_fraction(result_df) < 0.15


@pytest.mark.parametrize("condition", ["true", "key != 7"], ids=["hot", "even"])
def test_repeated_lookup_shuffles_only_lookup_table(spark, skewed_frame, condition):
    df = skewed_frame.filter(condition)
    lookup_df = make_materialized_df(
        spark, [(7, "seven"), (14, "fourteen")], "key bigint, name string"
    )
    expected = collect_rows(df.join(lookup_df, "key", "left"))
    with settings(spark, FIXED_PARTITIONS_CONF), without_broadcasts(spark):
        with repeated_lookup(df, ["key"], "id", sized_like=lookup_df) as join:
            assert physical_plan(join(lookup_df)).count("ENSURE_REQUIREMENTS") == 1
            assert_same_rows(collect_rows(join(lookup_df)), expected)


def test_next_event(spark, skewed, skewed_frame):
    dated_df = skewed_frame.selectExpr(
        "key", "id", "value", f"DATE '{DAY}' + day AS day"
    )
    result_df = with_next_event(
        dated_df,
        key="key",
        row_id="id",
        on_or_after="IF(value > 0, day, NULL)",
        event_day="IF(value = 0 AND day(day) % 4 = 1, day, NULL)",
        name="next_day",
    ).drop("value")
    rows = [
        (key, row_id, value, DAY + timedelta(day)) for key, day, row_id, value in skewed
    ]
    events = {
        (key, day) for key, _, value, day in rows if value == 0 and day.day % 4 == 1
    }
    expected = [
        (
            key,
            row_id,
            day,
            min(
                (event_day for k, event_day in events if k == key and event_day >= day),
                default=None,
            ),
        )
        for key, row_id, value, day in rows
        if value is not None and value > 0
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_percentiles_are_exact_across_blocks(spark):
    rng = random.Random(0)
    values = {
        "wide": [rng.randrange(-(2**20), 2**20) for _ in range(1_001)],
        None: [5, 5, 5, 9],
        "single": [-(2**32)],
    }
    rows = [(key, value) for key, group in values.items() for value in group]
    percentiles = {"low": 25, "middle": 50, "high": 75, "top": 100}
    result_df = exact_percentiles(
        make_materialized_df(spark, rows, "key string, x bigint"),
        ["key"],
        "x",
        percentiles,
    )
    expected = [
        (
            key,
            *np.percentile(
                group, list(percentiles.values()), method="inverted_cdf"
            ).tolist(),
        )
        for key, group in values.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


def intervals(spark, rows):
    dated_rows = [
        (member, DAY + timedelta(start), DAY + timedelta(end))
        for member, start, end in rows
    ]
    return make_materialized_df(
        spark, dated_rows, "member bigint, start date, end date"
    )


def test_intervals_merge_when_they_share_a_day(spark):
    rows = [
        (1, 0, 10),
        (1, 2, 3),
        (1, 5, 6),
        (1, 10, 12),
        (1, 13, 13),
        (1, 13, 13),
        (2, 11, 14),
    ]
    merged_df = merge_intervals(
        intervals(spark, rows), ["member"], "start", "end", {"n": "count(*)"}
    )
    offsets = [
        (member, (start - DAY).days, (end - DAY).days, count)
        for member, start, end, count in collect_rows(merged_df)
    ]
    assert sorted(offsets) == [(1, 0, 12, 4), (1, 13, 13, 2), (2, 11, 14, 1)]


def test_coverage_counts_overlaps_once_per_member(spark):
    rows = [
        (1, 0, 3),
        (1, 1, 2),
        (1, 3, 4),
        (None, 1, 2),
        (2, 3, 3),
        (2, 9, 5),
        (None, 6, 7),
    ]
    coverage_df = daily_coverage(intervals(spark, rows), [], "member", "start", "end")
    offsets = [
        ((day - DAY).days, *counts) for day, *counts in collect_rows(coverage_df)
    ]
    assert sorted(offsets) == [(0, 1, 1), (1, 3, 1), (2, 1, 1), (3, 1, 1), (6, 1, 0)]


def test_connected_components_on_chain_cycle_and_star_graphs(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-5_000, 5_000), HOT_KEY_ROWS + 700)
    chain, cycle, (isolated, hub, *spokes) = (
        nodes[:400],
        sorted(nodes[400:600]),
        nodes[600:],
    )
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1])]
    edges += [(hub, spoke) for spoke in spokes]
    edges_df = make_materialized_df(
        spark, [sorted(edge) for edge in edges], "low bigint, high bigint"
    )
    with without_broadcasts(spark):
        result_df = connected_components(
            make_materialized_df(spark, list(zip(nodes)), "node bigint"), edges_df
        )
    components = {
        min(group): group for group in (chain, cycle, [isolated], [hub, *spokes])
    }
    assert dict(collect_rows(result_df)) == {
        node: min_id for min_id, group in components.items() for node in group
    }


def test_graph_algorithms_keep_only_latest_checkpoint(spark):
    chain_df = make_materialized_df(
        spark, [(n, n + 1, 1) for n in range(9)], "low long, high long, weight long"
    )
    nodes_df = spark.range(10).toDF("node")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    assert (
        connected_components(nodes_df, chain_df).filter("component = 0").count() == 10
    )
    assert (
        page_rank(nodes_df, chain_df.toDF("source", "target", "weight"), 6, 0.8).count()
        == 10
    )
    checkpoint_counts = Counter(
        folder.name.partition("-")[0]
        for folder in set(checkpoint_dir.glob("*/*")) - existing_paths
    )
    assert checkpoint_counts["links"] == checkpoint_counts["scores"] == 1


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_with_dangling_and_isolated_nodes(spark, iterations):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 2), (2, 3, 5), (4, 3, 1)]
    adjacency = np.zeros((6, 6))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(6, 1 / 6)
    for _ in range(iterations):
        scores = 0.2 / 6 + 0.8 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    edges_df = make_materialized_df(
        spark, edges, "source bigint, target bigint, weight bigint"
    )
    result_df = page_rank(
        spark.range(6).toDF("node"), edges_df, iterations, damping=0.8
    )
    assert_same_rows(collect_rows(result_df), enumerate(scores.tolist()))


@pytest.mark.parametrize("chunk_entries", [1, 10**6])
def test_gram_matrix_matches_sum_of_outer_products(spark, chunk_entries):
    rng = random.Random(0)
    vectors = [
        {
            item: rng.random()
            for item in rng.sample([None, -(2**63), 2**63 - 1, *range(9)], size)
        }
        for size in [0, 1, 12, *(rng.randrange(6) for _ in range(200))]
    ]
    expected = Counter()
    for vector in vectors:
        expected.update({(a, b): vector[a] * vector[b] for a in vector for b in vector})
    rows = [(list(vector), list(vector.values())) for vector in vectors]
    vectors_df = make_materialized_df(
        spark, rows, "items array<bigint>, weights array<double>"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result = collect_rows(gram_matrix(vectors_df, chunk_entries))
    assert_same_rows(result, [(*pair, value) for pair, value in expected.items()])


@pytest.mark.parametrize("max_direct", [0, 100], ids=["iterative", "direct"])
def test_solvers_recover_known_solution(spark, max_direct):
    items = [None, -3, 2**60, 5, 6]
    rng = np.random.default_rng(0)
    sparse = rng.normal(size=(7, 5)) * [1, 1, 0, 1, 1]
    diagonal = (sparse**2).sum() + rng.random(5)
    solution = rng.normal(size=5)
    rhs = (np.diag(diagonal) - sparse.T @ sparse) @ solution
    entries = [
        (row, items[col], float(value))
        for (row, col), value in np.ndenumerate(sparse)
        if value
    ]
    result_df = solve(
        make_materialized_df(
            spark,
            list(zip(items, diagonal.tolist(), rhs.tolist())),
            "item bigint, diagonal double, constant double",
        ),
        make_materialized_df(spark, entries, "row bigint, item bigint, weight double"),
        max_direct,
    )
    assert_same_rows(collect_rows(result_df), zip(items, solution.tolist()))


def test_iterative_solver_raises_when_stalled(spark):
    equations_df = make_materialized_df(
        spark, [(1, 1.0, 1.0)], "item bigint, diagonal double, constant double"
    )
    singular_df = make_materialized_df(
        spark, [(0, 1, 1.0)], "row bigint, item bigint, weight double"
    )
    with pytest.raises(ArithmeticError, match="stalled"):
        solve(equations_df, singular_df, max_direct=0)
