from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    clashes_survive,
    documents,
    prose,
    records,
    table,
    with_conflicting_columns,
    words,
)
from wardlight.llm import near_duplicates, queries
from wardlight.llm.batches import mix64
from wardlight.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wardlight.llm.rare_shingles import group_by_rare_shingles
from wardlight.llm.resemblance import SimilarityRule
from wardlight.llm.set_sketch import estimate_jaccard, merge, sketch
from wardlight.session import setting


def brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    sizes, inverted_index, components = {}, defaultdict(list), {}
    for doc_id, text in sorted(rows):
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles = {tuple(tokens[start : start + shingle_size]) for start in starts}
        sizes[doc_id], components[doc_id] = len(shingles), doc_id
        shared = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        matches = [
            id_
            for id_, n in shared.items()
            if 5 * n >= 4 * (sizes[id_] + len(shingles) - n)
        ]
        to_merge = {components[id_] for id_ in [doc_id, *matches]}
        components = {
            id_: min(to_merge) if c in to_merge else c for id_, c in components.items()
        }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (id_, sizes[id_], component, id_ == component)
        for id_, component in components.items()
    ]


def test_sketches_merge_and_estimate_jaccard():
    elements = mix64(np.arange(1, 3_001, dtype=np.uint64))
    sets = [
        elements[:1_000],
        elements[200:1_000],
        elements[500:1_500],
        elements[1_000:],
    ]
    sketches = sketch([*sets, elements, elements[:0]], 2_048)
    assert (merge(sketches[0], sketches[3]) == sketches[4]).all() and not sketches[
        5
    ].any()
    estimates = estimate_jaccard(
        sketches[0], 1_000, sketches[:4], np.array(list(map(len, sets)))
    )
    assert estimates == pytest.approx([1, 0.8, 1 / 3, 0], abs=0.03)


def test_lsh_false_negative_rate_at_threshold_is_at_most_one_in_a_million():
    for threshold in (0.3, 0.5, 0.8, 0.95, 1):
        rule = SimilarityRule(threshold=threshold)
        assert (1 - threshold**rule.rows) ** rule.bands <= 1e-6


@pytest.mark.parametrize("block_size", [256, 12])
def test_matches_brute_force_on_edge_cases_chains_and_large_clusters(spark, block_size):
    rng = random.Random(4)
    base = words(100, 1)
    chain = words(600, 2)
    texts = [
        None,
        "",
        " \n",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "a b c",
        "a\tb\r\nc ",
        "a b c",
    ]
    # A Jaccard similarity of 4/5 is exactly at the threshold, and 79/100 is just below it.
    texts += [prose(8, 3), prose(7, 3), prose(103, 4), prose(82, 4)]
    texts += [prose(60_000, 5), prose(59_000, 5), *[prose(50, 6)] * 100]
    texts += [" ".join(chain[start : start + 200]) for start in range(0, 400, 20)]
    for n in range(150):
        edited = list(base)
        for position in rng.sample(range(0, 100, 9), rng.randint(1, 4)):
            edited[position] = rng.choice(["x", f"y{n}"])
        texts.append(" ".join(edited))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs = with_conflicting_columns(documents(spark, rows))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        actual = near_duplicate_groups(
            docs, SimilarityRule(words=4), block_size
        ).collect()
    assert sorted(actual) == brute_force(rows, 4)


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of tile rows passed to each ``_links`` call."""
    original_links = near_duplicates._links
    counts = []

    def spy_links(tiles_df, rule):
        counts.append(tiles_df.count())
        return original_links(tiles_df, rule)

    monkeypatch.setattr(near_duplicates, "_links", spy_links)
    return counts


def test_large_cluster_takes_linear_work_even_when_original_is_last(spark, tile_rows):
    # Each variant is a near-duplicate of the original (the last row), but rarely of other variants.
    rng = random.Random(5)
    original = words(200, 1)
    rows = []
    for n in range(2_500):
        positions = rng.sample(range(0, 200, 5), 4)
        rows.append(
            (
                n,
                " ".join(
                    f"x{n}" if i in positions else w for i, w in enumerate(original)
                ),
            )
        )
    result_df = near_duplicate_groups(
        documents(spark, [*rows, (len(rows), " ".join(original))])
    )
    assert [row.component_id for row in result_df.collect()] == [0] * (len(rows) + 1)
    # No cross-block comparison was needed, and each text is in at most one tile per band.
    assert len(tile_rows) == 1 and tile_rows[0] < SimilarityRule().bands * len(rows)


def test_prunes_candidates_that_only_share_a_passage(spark, tile_rows, monkeypatch):
    # Split even candidate groups with few blocks, so only near-duplicate pairs are left to compare.
    monkeypatch.setattr(near_duplicates, "_FEW_BLOCKS", 0)
    passage = prose(100, 0)
    dup_ids = range(1, 1_000, 10)
    rows = [(n, f"{passage} {prose(20, n)}") for n in range(1, 1_001)]
    rows += [(-n, f"{passage} {prose(8, n)} {prose(12, 5_000 + n)}") for n in dup_ids]
    actual = near_duplicate_groups(documents(spark, rows), block_size=32).collect()
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {
        n: -n for n in dup_ids
    }
    assert 0 < tile_rows[1] <= 3 * len(dup_ids)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_rare_shingle_grouping_has_no_false_negatives(spark, threshold):
    rng = random.Random(6)
    rule = SimilarityRule(words=1, threshold=threshold)
    sets = []
    for n in range(400):
        base = words(5 + n % 20, n % 20)
        sampled_words = rng.sample(base, rng.randint(len(base) // 2, len(base)))
        sets.append(
            {*sampled_words, *rng.sample(["x", "y", "z", f"own{n}"], rng.randint(0, 2))}
        )
    rows = [
        (key, key // 2, len(shingles), " ".join(shingles))
        for key, shingles in enumerate(sets)
    ]
    texts_df = spark.createDataFrame(
        rows, "key long, label long, n_shingles long, text string"
    )
    groups = defaultdict(set)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        for row in group_by_rare_shingles(texts_df, rule).collect():
            groups[row.key].add(row.pivot)
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if a // 2 != b // 2
        and len(sets[a] & sets[b]) >= rule.fraction * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        groups[a] & groups[b] for a, b in similar_pairs
    )


def test_null_and_duplicate_ids(spark):
    first = prose(40, 1)
    second = prose(40, 2)
    third = prose(40, 3)
    rows = [
        (None, first),
        (7, first),
        (7, first),
        (7, second),
        (8, second),
        (None, third),
        (9, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == {
        (7, 36, 7, True): 3,
        (8, 36, 7, False): 1,
        (9, 0, 9, True): 1,
        (None, 36, 7, False): 1,
        (None, 36, None, True): 1,
    }
    deduped = records(drop_near_duplicates(docs))
    assert Counter((row["doc_id"], row["text"]) for row in deduped) == Counter(
        rows[2:4] + rows[5:]
    )
    assert all(map(clashes_survive, deduped))


def test_query_matches_brute_force(spark, medium_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in table(medium_dir, "documents")]
    assert sorted(queries.near_duplicates(spark, medium_dir).collect()) == brute_force(
        rows, 4
    )
