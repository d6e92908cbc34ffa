from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import (
    clashes_survive,
    documents,
    records,
    uses_python_workers,
    table,
    with_conflicting_columns,
)
from wardlight.llm import queries
from wardlight.llm.mixing import mix_sources, plan_mixture
from wardlight.session import setting


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Sources Z, a, b, é and null have weights 3, 1, 2, 3 and 1, and the budget is 300 words.
    # At 30 per unit of weight, Z and é exceed their caps. Redistributing raises that to 70, so
    # b exceeds its cap too. The remaining 160 are split evenly between a and null.
    rows = [
        (1, "w " * 10, None, "Z"),
        (2, "w\tw\r\nw w " * 10, None, "a"),
        (2, "w\tw\r\nw w " * 10, None, "a"),
        (3, "w " * 60, None, "b"),
        (4, None, None, "é"),
        (5, "", None, "é"),
        (None, "w " * 70, None, None),
    ]
    plan = records(
        plan_mixture(
            with_conflicting_columns(documents(spark, rows)), **queries.MIXTURE_CONFIG
        )
    )
    assert {row["source"]: (row["source_size"], row["target"]) for row in plan} == {
        "Z": (10, 20),
        "a": (60, 80),
        "b": (60, 120),
        "é": (0, 0),
        None: (70, 80),
    }
    copies = Counter((row["doc_id"], row["size"], row["copies"]) for row in plan)
    assert (
        copies[1, 10, 2] == copies[3, 60, 2] == copies[4, 0, 0] == copies[5, 0, 0] == 1
    )
    assert 2 in (copies[2, 30, 1], copies[2, 30, 2])
    assert all(clashes_survive(row, but=["size", "rate", "copies"]) for row in plan)


def test_mix_meets_targets_with_skewed_source_and_broadcast_disabled(spark):
    rows = [
        (n, "w " * (1 + n % 7), "en", "hot" if n % 3 else f"s{n % 2}")
        for n in range(9_000)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (-1, "w " * 300_000, "en", "unwanted")])
    )
    weights, scale = {"hot": 1, "s0": 1}, 0.08
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        mixed_df = mix_sources(docs, weights, scale)
        sampled_rows = mixed_df.select("doc_id", "source", "n_chars").collect()
    assert mixed_df.columns == docs.columns
    assert {row.source for row in sampled_rows} == set(weights)
    for source in weights:
        word_count = sum(
            row.n_chars // 2 for row in sampled_rows if row.source == source
        )
        assert word_count == pytest.approx(336_000 * scale / 2, rel=0.04)
    copies = Counter(row.doc_id for row in sampled_rows)
    assert {copies[n] for n in range(0, 9_000, 6)} == {2, 3}
    repartitioned_rows = (
        mix_sources(docs.repartition(3), weights, scale).select("doc_id").collect()
    )
    assert Counter(row.doc_id for row in repartitioned_rows) == copies


def test_empty_table_and_invalid_weights(spark):
    assert mix_sources(documents(spark, []), [1]).count() == 0
    with pytest.raises(ValueError):
        plan_mixture(documents(spark, []), [1, -1])


def test_query_allocates_150_percent_of_corpus_without_python_workers(
    spark, medium_dir
):
    result_df = queries.source_mixture(spark, medium_dir)
    plan = records(result_df)
    sizes = {
        doc["doc_id"]: len(doc["text"].split())
        for doc in table(medium_dir, "documents")
    }
    assert not uses_python_workers(result_df)
    assert {row["doc_id"]: row["size"] for row in plan} == sizes
    budget = 1.5 * sum(sizes.values())
    assert sum(
        {row["source"]: row["target"] for row in plan}.values()
    ) == pytest.approx(budget)
    assert sum(row["taken"] for row in plan) == pytest.approx(budget, rel=0.03)
    assert all(row["taken"] <= 2 * row["size"] for row in plan)
